"""Near-duplicate clustering with ProbMinHash signatures, LSH banding and full-text verification.

Buckets are neither capped nor expanded into all pairs:

1. Documents with identical shingles are collapsed into one representative.
2. Each representative is verified against one pivot, the minimum id in one of its buckets. This resolves most buckets,
   regardless of size, with one comparison per document.
3. In buckets that still contain multiple clusters, a document remains a candidate only if most of its registers also
   occur in other clusters. This prunes documents that only share a passage with many others.
4. Buckets with the same largest cluster are merged. Each bucket's candidates are then compared in bounded-size tiles,
   which emit only edges that connect two clusters.

Text is shuffled only for documents that share a bucket, and nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from latewatch.llm.batches import map_texts, iter_slices, sanitize_text
from latewatch.llm.components import connected_components
from latewatch.llm.probminhash import (
    extract_shingles,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from latewatch.llm.selection import resample_documents
from latewatch.operators.bloom import KeyBloomFilter
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.session import materialize

_REGISTER_BYTES = 4
# Allowed shortfall in a similar pair's matching registers, in standard deviations. Misses at most 1 pair in 30,000.
_REGISTER_MARGIN = 4.3
# Minimum weight of a text, in shingles. This also bounds the number of documents per tile.
_MIN_WEIGHT = 1000
_MAX_MERGED_BUCKETS = 100


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters documents by linking pairs whose probability Jaccard similarity is at least ``threshold``.

    Every edge is verified exactly. With the default bands, the false negative rate is about 1 in 12,000 for a pair at
    the threshold, and about 1 in two million at 0.85.

    Null, empty and blank texts match only each other. Texts shorter than ``shingle_words`` match only texts with the
    same words. Rows with the same id are treated as one document, linked to anything any of them matches. Rows with a
    null id cannot be linked: ``classes`` omits them and ``drop`` keeps them. Empty input produces an empty result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5
    chunk_shingles: int = 250_000

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with ``class_id`` (its cluster's minimum id) and ``kept`` (true for that id)."""
        ids = docs.select("doc_id").dropna().distinct()
        return _with_class_id(ids, self._members(docs)).withColumn(
            "kept", F.expr("doc_id = class_id")
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the rows with each cluster's minimum id and preserving all columns."""
        id_type = docs.schema["doc_id"].dataType
        duplicates = self._members(docs).select(
            F.col("doc_id").cast(id_type), F.lit(0).alias("copies")
        )
        return resample_documents(docs, duplicates)

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return the ``class_id`` of every document that does not have the minimum id in its cluster."""
        docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        signatures = docs.select(
            "doc_id",
            map_texts(self._sign, "text", "digest binary, signature binary").alias(
                "signed"
            ),
        )
        signatures = materialize(signatures.select("doc_id", "signed.*"), "signatures")
        exact_edges, representatives = _split_exact_duplicates(signatures)

        buckets = self._shared_buckets(representatives)
        texts = (
            KeyBloomFilter(buckets.select("doc_id"))
            .possible(docs)
            .select("doc_id", sanitize_text("text").alias("text"))
        )
        texts = materialize(texts.distinct(), "candidate-texts")
        clusters = connected_components(
            exact_edges.union(self._pivot_links(buckets, texts))
        )

        unresolved = materialize(
            _filter_multi_class_buckets(
                _with_class_id(buckets.drop("pivot"), clusters), HotKeys(buckets)
            ),
            "unsettled",
        )
        candidates = materialize(
            unresolved.join(
                self._suspects(unresolved, signatures), "doc_id", "left_semi"
            ),
            "suspects",
        )
        if candidates.isEmpty():
            return clusters
        tiles = (
            self._tiles(_merge_buckets(candidates), texts)
            .join(texts, "doc_id")
            .groupBy("bucket", "tile")
        )
        edges = tiles.applyInArrow(
            lambda tile: self._tile_links(tile), "one long, other long"
        )
        return connected_components(clusters.union(edges))

    def _sign(self, texts: pa.Array) -> pa.Array:
        shingles = extract_shingles(texts, self.shingle_words)
        digests = [
            xxh3_128_digest(hashes.tobytes() + weights.astype("<f4").tobytes())
            for hashes, weights in shingles
        ]
        signatures = [
            signature.tobytes()
            for signature in compute_signatures(shingles, self.registers)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(digests), pa.array(signatures)], ["digest", "signature"]
        )

    def _buckets(self, registers_per_band: int) -> Column:
        """Explode ``signature`` into one bucket key per band, hashing the band's offset and values."""
        width = registers_per_band * _REGISTER_BYTES
        starts = range(1, self.registers * _REGISTER_BYTES, width)
        hashes = ", ".join(
            f"xxhash64({start}, substring(signature, {start}, {width}))"
            for start in starts
        )
        return F.explode(F.expr(f"array({hashes})")).alias("bucket")

    def _shared_buckets(self, signatures: DataFrame) -> DataFrame:
        """Return ``bucket``, ``doc_id`` and ``pivot`` for buckets that contain more than one document."""
        members = signatures.select("doc_id", self._buckets(self.band_registers))
        buckets = members.groupBy("bucket").agg(
            F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
        )
        shared = materialize(
            buckets.filter("pivot < last").drop("last"), "shared-buckets"
        )
        members = KeyBloomFilter(shared.select("bucket")).possible(members)
        return materialize(
            lookup_join(members, shared, "bucket", how="inner", hot=HotKeys(members)),
            "bucket-members",
        )

    def _pivot_links(self, buckets: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify each document against the pivot with which it shares the most bands."""

        def compute_similarities(
            left_texts: pa.Array, right_texts: pa.Array
        ) -> pa.Array:
            scores = []
            for row_slice in iter_slices(left_texts):
                scores += map(
                    similarity,
                    *(
                        extract_shingles(side[row_slice], self.shingle_words)
                        for side in (left_texts, right_texts)
                    ),
                )
            return pa.array(scores, pa.float64())

        shared_bands = (
            buckets.filter("doc_id != pivot").groupBy("doc_id", "pivot").count()
        )
        pairs = shared_bands.groupBy("doc_id").agg(
            F.expr("min_by(pivot, struct(-count, pivot)) AS pivot")
        )
        pairs = lookup_join(
            pairs.join(texts, "doc_id"),
            texts.toDF("pivot", "pivot_text"),
            "pivot",
            hot=HotKeys(buckets),
        )
        is_similar = (
            F.arrow_udf(compute_similarities, "double")("text", "pivot_text")
            >= self.threshold
        )
        return pairs.select(
            "doc_id", F.when(is_similar, F.col("pivot")).otherwise(F.col("doc_id"))
        )

    def _suspects(self, unresolved: DataFrame, signatures: DataFrame) -> DataFrame:
        """Return documents that share enough registers with other clusters to be near-duplicate candidates."""
        members = unresolved.select("doc_id", "class_id").distinct()
        members = members.join(
            KeyBloomFilter(members.select("doc_id")).possible(signatures), "doc_id"
        )
        registers = members.select("doc_id", "class_id", self._buckets(1))

        stddev = sqrt(self.registers * self.threshold * (1 - self.threshold))
        shared_counts = (
            _filter_multi_class_buckets(registers, HotKeys(registers))
            .groupBy("doc_id")
            .count()
        )
        return shared_counts.filter(
            F.col("count")
            >= self.registers * self.threshold - _REGISTER_MARGIN * stddev
        )

    def _tiles(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Hash-partition each bucket into chunks and create a ``tile`` for each chunk pair that may span clusters.

        A bucket's largest cluster gets dedicated chunks, which are not compared with each other. The tile count
        therefore grows linearly for a cluster of millions that shares its bucket with a few other documents.
        """
        weight = F.greatest(F.octet_length("text") / 6, F.lit(_MIN_WEIGHT))
        weights = texts.groupBy("doc_id").agg(
            F.sum(weight.cast("long")).alias("weight")
        )
        cluster_weights = (
            candidates.join(weights, "doc_id")
            .groupBy("bucket", "class_id")
            .agg(F.sum("weight").alias("weight"))
        )
        layouts = cluster_weights.groupBy("bucket").agg(
            F.expr("max_by(class_id, struct(weight, class_id)) AS largest"),
            F.ceil(F.max("weight") / self.chunk_shingles).alias("pure_chunks"),
            F.ceil((F.sum("weight") - F.max("weight")) / self.chunk_shingles).alias(
                "mixed_chunks"
            ),
        )
        members = lookup_join(
            candidates,
            layouts.filter("mixed_chunks > 0"),
            "bucket",
            how="inner",
            hot=HotKeys(candidates),
        )
        chunk_assignments = members.selectExpr(
            "bucket",
            "doc_id",
            "class_id",
            "if(class_id = largest, mixed_chunks + pmod(xxhash64(doc_id), pure_chunks),"
            " pmod(xxhash64(doc_id), mixed_chunks)) AS chunk",
            "explode(sequence(0L, mixed_chunks + if(class_id = largest, 0, pure_chunks) - 1)) AS partner",
        )
        tile = F.sort_array(F.array("chunk", "partner")).alias("tile")
        return chunk_assignments.filter("chunk != partner").select(
            "bucket", tile, "doc_id", "class_id"
        )

    def _tile_links(self, tile: pa.Table) -> pa.Table:
        """Return spanning forest edges between the tile's clusters, skipping pairs that are already connected."""
        shingles = extract_shingles(tile["text"].combine_chunks(), self.shingle_words)
        candidate_mask = np.triu(similarity_upper_bounds(shingles) >= self.threshold, 1)
        cluster_ids = tile["class_id"].to_numpy().copy()
        edges = []
        for i in np.flatnonzero(candidate_mask.any(axis=1)):
            for j in np.flatnonzero(
                candidate_mask[i] & (cluster_ids != cluster_ids[i])
            ):
                if (
                    cluster_ids[i] != cluster_ids[j]
                    and similarity(shingles[i], shingles[j]) >= self.threshold
                ):
                    low, high = sorted((cluster_ids[i], cluster_ids[j]))
                    edges.append((low, high))
                    cluster_ids[cluster_ids == high] = low
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )


def _split_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from each duplicate to the minimum id with identical shingles, and the representatives' rows."""
    digest_groups = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    duplicates = lookup_join(
        signatures,
        digest_groups.filter("rows > 1"),
        "digest",
        how="inner",
        hot=HotKeys(signatures),
    )
    duplicates = materialize(
        duplicates.filter("doc_id != first").select("doc_id", "digest", "first"),
        "copies",
    )
    bloom_filter = KeyBloomFilter(duplicates.select("doc_id"))
    false_positives = bloom_filter.possible(signatures).join(
        duplicates, ["doc_id", "digest"], "left_anti"
    )
    return duplicates.drop("digest"), bloom_filter.ruled_out(signatures).unionByName(
        false_positives
    )


def _with_class_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return df.join(clusters, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )


def _merge_buckets(candidates: DataFrame) -> DataFrame:
    """Merge buckets with the same largest cluster to avoid shuffling its texts once per band.

    Buckets with only a small fraction of the cluster stay separate, so a cluster spread over many buckets does not
    pull all of their unrelated documents into one.
    """
    cluster_sizes = candidates.groupBy("bucket", "class_id").count()
    largest = (
        cluster_sizes.groupBy("bucket")
        .agg(F.max(F.struct("count", "class_id")).alias("top"))
        .select("bucket", "top.*")
    )
    totals = largest.groupBy("class_id").agg(F.sum("count").alias("total"))
    bucket_mapping = lookup_join(
        largest, totals, "class_id", hot=HotKeys(candidates)
    ).selectExpr(
        "bucket",
        f"if(count * {_MAX_MERGED_BUCKETS} >= total, xxhash64(class_id), bucket) AS merged",
    )
    remapped = lookup_join(
        candidates, bucket_mapping, "bucket", hot=HotKeys(candidates)
    )
    return materialize(
        remapped.selectExpr("merged AS bucket", "doc_id", "class_id").distinct(),
        "merged-buckets",
    )


def _filter_multi_class_buckets(members: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Filter to rows whose ``bucket`` contains more than one cluster."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(F.expr("min(class_id) < max(class_id) AS is_mixed"))
        .filter("is_mixed")
    )
    return lookup_join(
        members, mixed_buckets.select("bucket"), "bucket", how="left_semi", hot=hot_keys
    )
