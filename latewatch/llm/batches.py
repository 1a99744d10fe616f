"""Utilities for transferring text between Spark and NumPy in size-limited slices."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays use a few dozen times as much memory as the input slice.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048
BATCH_BYTES = 4_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def prepare_workers() -> None:
    """Configure the active session for Python workers that process full texts.

    Adds the library root to the workers' PYTHONPATH in case the package is not installed. Unless already configured,
    also reduces the Arrow batch size, since a worker and its executor each buffer several batches, and makes Arrow
    use the same system allocator as NumPy instead of retaining freed memory in its own pool.
    """
    spark = SparkSession.active()
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of complete, non-null texts, returning a ``return_type`` column."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, max_rows)]
        )

    prepare_workers()
    return F.arrow_udf(apply_in_slices, return_type)(sanitize_text(text))


def iter_slices(
    texts: pa.Array, max_rows: int = SLICE_ROWS, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield contiguous slices within the row and byte limits. A text larger than ``max_bytes`` gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_to_numpy(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null string or binary values into one ``dtype`` array and return it with the row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    elements = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return elements, (offsets - offsets[0]) // elements.itemsize


def to_binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``elements`` at ``offsets`` into an Arrow binary array. Inverse of ``flatten_to_numpy``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * elements.itemsize),
        pa.py_buffer(elements),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64, so even similar inputs give seemingly independent outputs."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
