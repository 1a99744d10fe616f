"""Exact deduplication of documents with byte-identical text.

Documents are grouped by a 128-bit content hash, which costs 16 shuffle bytes per document. Full texts are shuffled for
comparison only when they share a hash. Both aggregations use map-side combining and both joins can split skewed keys,
so a text with millions of duplicates is never concentrated in a single task.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.columns import row_as_struct
from latewatch.operators.bloom import KeyBloomFilter
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.session import materialize


@dataclass(frozen=True)
class ExactDuplicates:
    """Deduplicates identical texts, keeping the smallest id in each group, or the largest with ``keep="largest"``.

    Null text is treated as empty. ``fold_ascii_case`` lowercases only A-Z before comparison. Rows with the same id and
    text are treated as one document, but each counts towards the group size. A null id is kept only if its group has
    no non-null id. Empty input produces an empty result.

    The content hash is SHA-256 truncated to ``hash_bytes``. Shorter hashes add comparisons but never affect results.
    """

    keep: Literal["smallest", "largest"] = "smallest"
    fold_ascii_case: bool = False
    hash_bytes: int = 16

    def __post_init__(self):
        if self.keep not in ("smallest", "largest"):
            raise ValueError(f"keep is 'smallest' or 'largest', not {self.keep!r}")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and content ``sha256``."""
        digests = self._digests(docs)
        candidate_filter = self._suspects(digests)
        unique = candidate_filter.ruled_out(digests).withColumns(
            {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
        )
        verified = self._compared(
            candidate_filter.possible(docs.select("doc_id", "text")), digests
        )
        grouped = verified.select(*unique.columns).distinct().unionByName(unique)
        return grouped.select(
            "doc_id", "keep_id", "group_size", _is_canonical().alias("kept"), "sha256"
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop duplicates, keeping one full row per group. Ties on id are broken by a hash of the row.

        Rows without duplicates are not shuffled. For the rest, each task emits only its top-ranked row per group.
        """
        candidate_filter = self._suspects(self._digests(docs))
        tiebreaker = F.xxhash64(F.col("row").cast("string"))
        if self.keep == "smallest":
            canonical = F.min_by(
                "row", F.struct(F.isnull("doc_id"), "doc_id", tiebreaker)
            )
        else:
            canonical = F.max_by("row", F.struct("doc_id", tiebreaker))
        deduped = (
            self._hashed(candidate_filter.possible(docs))
            .groupBy("hash", "content")
            .agg(canonical.alias("row"))
        )
        return candidate_filter.ruled_out(docs).unionByName(deduped.select("row.*"))

    def _content(self) -> Column:
        text = F.coalesce("text", F.lit(""))
        if self.fold_ascii_case:
            # `lower` is many times faster than `translate` and is equivalent for ASCII-only text.
            is_ascii = F.octet_length(text) == F.length(text)
            case_folded = F.translate(
                text, string.ascii_uppercase, string.ascii_lowercase
            )
            text = F.when(is_ascii, F.lower(text)).otherwise(case_folded)
        return text.cast("binary")

    def _hash(self) -> Column:
        return F.substring("sha256", 1, self.hash_bytes)

    def _digests(self, docs: DataFrame) -> DataFrame:
        digests = materialize(
            docs.select("doc_id", _sha256(self._content())), "content-hashes"
        )
        return digests.withColumn("hash", self._hash())

    def _suspects(self, digests: DataFrame) -> KeyBloomFilter:
        """Build a Bloom filter of document ids that share a hash. False positives end up in singleton groups."""
        duplicate_hashes = (
            digests.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidates = lookup_join(
            digests, duplicate_hashes, "hash", how="left_semi", hot=HotKeys(digests)
        )
        return KeyBloomFilter(
            materialize(candidates.select("doc_id"), "suspected-copies")
        )

    def _hashed(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(
            "doc_id", self._content().alias("content"), row_as_struct(docs).alias("row")
        )
        return rows.select("*", _sha256(F.col("content"))).withColumn(
            "hash", self._hash()
        )

    def _compared(self, docs: DataFrame, digests: DataFrame) -> DataFrame:
        """Resolve hash collisions by comparing content, and add the ``keep_id`` and ``group_size`` to each row."""
        rows = self._hashed(docs)
        keep_id = F.min("doc_id") if self.keep == "smallest" else F.max("doc_id")
        groups = rows.groupBy("hash", "content").agg(
            keep_id.alias("keep_id"), F.count("*").alias("group_size")
        )
        groups = groups.withColumnRenamed("content", "group_content")
        return lookup_join(
            rows, groups, "hash", how="inner", hot=HotKeys(digests)
        ).filter("content = group_content")


def _sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256)).alias("sha256")


def _is_canonical() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("keep_id"))
