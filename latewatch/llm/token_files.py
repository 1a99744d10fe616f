"""Store a corpus as entropy-coded token ids, sorted by ascending ``doc_id``.

A token file directory contains:

``blocks/``
    One Parquet file per ``doc_id`` range, with one row per block of whole documents: ``start`` and ``stop`` (global
    token offsets), ``doc_ids``, ``lengths`` and the rANS-encoded ``block``.
``manifest.json``
    The frequency table shared by all blocks, and the totals. It is written last and acts as the commit marker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.batches import (
    to_binary_array,
    flatten_to_numpy,
    lengths_to_offsets,
    prepare_workers,
    iter_slices,
    sanitize_text,
)
from latewatch.llm.ranges import compute_range_bounds, range_partition_id
from latewatch.llm.rans import FrequencyTable, decode_block, encode_block
from latewatch.llm.tokenizing import Vocabulary
from latewatch.session import materialize
from latewatch.sources.files import Folder

BLOCK_TOKENS = 1 << 20

_MANIFEST = "manifest.json"
_BLOCK_SCHEMA = (
    "start long, stop long, doc_ids array<long>, lengths array<long>, block binary"
)
# Encoded blocks are incompressible, and large enough that the writer must check its size after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    files: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text once, count token frequencies, and write encoded blocks to the new directory ``path``.

    Only ids are shuffled, and only the frequency table and one total per file are collected to the driver. Writes
    at most ``files`` files, by default one per shuffle partition. A block is closed once it reaches
    ``block_tokens``. Documents are never split, so a very long text produces an oversized block.

    A null or empty text is encoded as just the end-of-document id. Rows are not deduplicated. Null ``doc_id``
    values sort first, and ties are broken by token ids. An empty input produces a directory with no blocks.
    """
    prepare_workers()
    dtype = "<u2" if vocabulary.size <= 1 << 16 else "<u4"
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    tokenized = texts.mapInArrow(
        partial(_tokenize_batches, vocabulary, dtype),
        "doc_id long, length long, ids binary",
    )
    tokenized = materialize(tokenized, "token-ids")

    counts = _count_token_ids(tokenized, vocabulary.size, dtype)
    table = FrequencyTable.from_counts(counts)
    bounds = compute_range_bounds(tokenized, files)
    with_file_id = tokenized.withColumn("file", range_partition_id(bounds))
    tokens_per_file = dict(with_file_id.groupBy("file").agg(F.sum("length")).collect())
    starts = lengths_to_offsets(
        [tokens_per_file.get(file_id, 0) for file_id in range(len(bounds) + 1)]
    )

    sorted_docs = with_file_id.repartitionById(
        len(bounds) + 1, "file"
    ).sortWithinPartitions("doc_id", "ids")
    blocks = sorted_docs.mapInArrow(
        partial(_encode_batches, table, dtype, starts, block_tokens), _BLOCK_SCHEMA
    )
    folder = Folder(docs.sparkSession, path)
    blocks.write.options(**_WRITER_OPTIONS).parquet(f"{folder.path}/blocks")
    manifest = {
        "tokens": int(counts.sum()),
        "end_id": vocabulary.end_id,
        "frequencies": table.frequencies.tolist(),
    }
    folder.create_record(_MANIFEST, manifest)


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Decode the documents whose first token offset is in ``[start, stop)``, by default all documents.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers). Blocks outside the range are pruned using Parquet statistics, and decoding within a
    block begins at the nearest checkpoint. A corrupt block fails the job.
    """
    prepare_workers()
    folder = Folder(spark, path)
    manifest = folder.read_record(_MANIFEST)
    stop = manifest["tokens"] if stop is None else stop
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder.path}/blocks")
    overlapping_blocks = blocks.filter(
        (F.col("start") < stop) & (F.col("stop") > start)
    )
    decode = partial(
        _decode_batches, FrequencyTable(manifest["frequencies"]), start, stop
    )
    return overlapping_blocks.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_batches(
    vocabulary: Vocabulary, dtype: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            ids, offsets = vocabulary.encode(batch["text"][rows])
            columns = [
                batch["doc_id"][rows],
                np.diff(offsets),
                to_binary_array(ids.astype(dtype), offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "length", "ids"])


def _count_token_ids(tokenized: DataFrame, vocab_size: int, dtype: str) -> np.ndarray:
    """Count occurrences of each token id. Each partition emits one partial count per distinct id."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows in iter_slices(batch["ids"]):
                histogram += np.bincount(
                    flatten_to_numpy(batch["ids"][rows], dtype)[0], minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(histogram), "count": histogram[histogram > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    counts = np.zeros(vocab_size, np.int64)
    for token_id, count in partial_counts.groupBy("id").sum("count").collect():
        counts[token_id] = count
    return counts


def _encode_batches(
    table: FrequencyTable,
    dtype: str,
    starts: np.ndarray,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    docs = (
        row
        for batch in batches
        for rows in iter_slices(batch["ids"])
        for row in batch[rows].to_pylist()
    )
    for file_id, file_docs in groupby(docs, key=lambda doc: doc["file"]):
        start = int(starts[file_id])
        for block_docs in _group_into_blocks(file_docs, block_tokens):
            ids = np.frombuffer(b"".join(doc["ids"] for doc in block_docs), dtype)
            yield pa.record_batch(
                {
                    "start": [start],
                    "stop": [start + len(ids)],
                    "doc_ids": pa.array(
                        [[doc["doc_id"] for doc in block_docs]], pa.list_(pa.int64())
                    ),
                    "lengths": [[doc["length"] for doc in block_docs]],
                    "block": [encode_block(ids, table)],
                }
            )
            start += len(ids)


def _group_into_blocks(docs: Iterable[dict], block_tokens: int) -> Iterator[list[dict]]:
    block_docs, token_count = [], 0
    for doc in docs:
        block_docs.append(doc)
        token_count += doc["length"]
        if token_count >= block_tokens:
            yield block_docs
            block_docs, token_count = [], 0
    if block_docs:
        yield block_docs


def _decode_batches(
    table: FrequencyTable, start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (
        row
        for batch in batches
        for rows in iter_slices(batch["block"])
        for row in batch[rows].to_pylist()
    ):
        offsets = lengths_to_offsets(row["lengths"])
        doc_start, doc_stop = np.searchsorted(
            row["start"] + offsets[:-1], [start, stop]
        )
        if doc_start < doc_stop:
            offsets = offsets[doc_start : doc_stop + 1]
            ids = decode_block(row["block"], table, int(offsets[0]), int(offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"][doc_start:doc_stop], pa.int64()),
                    "start": row["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets - offsets[0]),
                }
            )
