"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    prepare_workers,
    iter_slices,
    sanitize_text,
)
from latewatch.llm.columns import constant_array, row_as_struct
from latewatch.llm.packing_plan import Pattern, plan_sequences
from latewatch.llm.tokenizing import Vocabulary
from latewatch.session import create_local_df, materialize

CAPACITY = 2048

# Pieces of the same length are ranked in salt buckets. The total is capped at this many buckets, plus one per length.
MAX_SALT_BUCKETS = 1 << 16
MIN_SALT_BUCKET_SIZE = 64


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` so that every piece after the first is full.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text yields one piece containing only the end token. Rows
    with a null or duplicate ``doc_id`` are split like any other row.
    """
    prepare_workers()
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    split_batches = partial(_tokenize_and_split, vocabulary, capacity)
    return texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, packing pieces contiguously into few sequences.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any other length raises
    ``ValueError``. Input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Duplicate rows each get their own position, and empty input returns no rows.

    Only the length histogram is collected to the driver. The resulting plan maps the n-th piece of each length to a
    position, and its size depends only on the capacity.
    """
    payload = row_as_struct(pieces.drop("sequence_id", "offset"))
    materialized = materialize(
        pieces.select("doc_id", "piece", "length", payload.alias("carried")), "pieces"
    )
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in materialized.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have between 1 and {capacity} tokens"
            )
        histogram[length] = count

    placements = _build_placements(pieces.sparkSession, plan_sequences(histogram))
    joined = _rank_within_length(materialized, histogram).join(
        F.broadcast(placements), "length"
    )
    return joined.filter(
        "rank >= first_rank AND rank < first_rank + sequences * pieces"
    ).selectExpr(
        "carried.*",
        "first_sequence + (rank - first_rank) DIV pieces AS sequence_id",
        "first_offset + (rank - first_rank) % pieces * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids``, and its pieces' ``doc_ids`` and ``lengths``.

    A sequence has at most one piece per token, so every group is small.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            ids, offsets = vocabulary.encode(batch["text"][row_slice])
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices))
            pieces_after = piece_offsets[doc_indices + 1] - piece_indices - 1
            boundaries = np.append(
                0, offsets[doc_indices + 1] - pieces_after * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": (piece_indices - piece_offsets[doc_indices]).astype(
                        np.int32
                    ),
                    "start": boundaries[:-1] - offsets[doc_indices],
                    "length": np.diff(boundaries),
                    "ids": to_binary_array(ids, boundaries),
                }
            )


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Frequent lengths are salted into buckets to avoid skew."""
    bucket_size = max(
        MIN_SALT_BUCKET_SIZE, -(-int(histogram.sum()) // MAX_SALT_BUCKETS)
    )
    num_buckets = constant_array(np.maximum(-(-histogram // bucket_size), 1), "long")[
        F.col("length").cast("int")
    ]
    salted = pieces.withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), num_buckets)
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "part")
        .count()
        .select("length", "part", preceding_count.alias("earlier"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "part").orderBy("doc_id", "piece")
        )
        - 1
    )
    return salted.join(F.broadcast(bucket_offsets), ["length", "part"]).withColumn(
        "rank", F.col("earlier") + local_rank
    )


def _build_placements(
    spark: SparkSession, plan: list[tuple[Pattern, int]]
) -> DataFrame:
    """Build a lookup table with one row per pattern run, mapping a length's rank range to sequences and offsets."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, num_pieces in pattern:
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    num_sequences,
                    num_pieces,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += num_sequences * num_pieces
            offset += num_pieces * length
        first_sequence += num_sequences
    schema = "length long, first_rank long, sequences long, pieces long, first_sequence long, first_offset long"
    return create_local_df(spark, rows, schema)
