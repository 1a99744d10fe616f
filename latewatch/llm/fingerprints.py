"""Bottom-k sketches of word shingles (Broder 1997; Beyer et al. 2007), using built-in Spark functions.

A sketch is an ascending array of the ``k`` smallest distinct shingle hashes of a text. Sketches with fewer than ``k``
hashes cover every shingle, so estimates based on them are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.columns import let, split_on_whitespace
from latewatch.operators.ranks import top_n_per_group

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class BottomK:
    """Builds and compares sketches of ``k`` hashes. Estimation error is about ``1 / sqrt(k)`` of the total.

    Text is lowercased and split on whitespace. A text shorter than ``shingle_words`` forms a single shingle, and null,
    empty or blank text yields an empty sketch. Identical texts have identical sketches regardless of length.
    """

    k: int = 128
    shingle_words: int = 5

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text."""

        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                return F.shiftrightunsigned(
                    F.xxhash64(F.slice(word_hashes, start, self.shingle_words)), 1
                )

            starts = F.sequence(
                F.lit(1),
                F.greatest(F.size(word_hashes) - self.shingle_words + 1, F.lit(1)),
            )
            return F.when(
                F.size(word_hashes) > 0, F.transform(starts, hash_shingle_at)
            ).otherwise(F.array())

        return self._smallest(
            let(
                F.transform(split_on_whitespace(text), lambda word: F.xxhash64(word)),
                hash_shingles,
            )
        )

    def merge(self, *sketches: Column | str) -> Column:
        """Union the sketches. Chunks that overlap by ``shingle_words - 1`` words merge into the full text's sketch."""
        return self._smallest(F.flatten(F.array_compact(F.array(*sketches))))

    def merge_groups(self, df: DataFrame, key: str, sketch: Column | str) -> DataFrame:
        """Return one merged ``sketch`` per ``key`` value (e.g. per document or source), including the null key.

        Hashes are deduplicated first, then each partition of a group emits only its ``k`` smallest, so memory use is
        bounded regardless of group size.
        """
        hashes = df.select(
            F.col(key).alias("key"), F.explode_outer(sketch).alias("hash")
        ).distinct()
        bottom_k = top_n_per_group(hashes, "key", [F.asc_nulls_last("hash")], self.k)
        return (
            bottom_k.groupBy("key")
            .agg(F.sort_array(F.collect_list("hash")))
            .toDF(key, "sketch")
        )

    def distinct_shingles(self, sketch: Column | str) -> Column:
        """Estimate the number of distinct shingles."""
        estimate = F.try_divide(
            F.lit((self.k - 1) * float(_MAX_HASH)), F.get(sketch, self.k - 1)
        )
        return F.coalesce(estimate, F.size(sketch).cast("double"))

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets. Two empty texts have similarity 1."""

        def jaccard(
            shared_count: Column, left_count: Column, right_count: Column
        ) -> Column:
            return F.coalesce(
                F.try_divide(shared_count, left_count + right_count - shared_count),
                F.lit(1.0),
            )

        return self._compared(left, right, jaccard)

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of shingles in ``query`` that also appear in ``reference``.

        Returns 1 for an empty query, and null if it is so much smaller than the reference that none of it was sampled.
        """

        def containment_ratio(
            shared_count: Column, query_count: Column, _: Column
        ) -> Column:
            return F.when(F.size(query) == 0, 1.0).otherwise(
                F.try_divide(shared_count, query_count)
            )

        return self._compared(query, reference, containment_ratio)

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)

    def _compared(
        self, left: Column | str, right: Column | str, metric: Callable[..., Column]
    ) -> Column:
        """Apply ``metric`` up to the smaller k-th hash, where both sketches are complete and form a common sample."""

        def count_sampled(sketch: Column | str, threshold: Column) -> Column:
            return F.size(F.filter(sketch, lambda value: value <= threshold))

        threshold = F.least(
            F.get(left, self.k - 1), F.get(right, self.k - 1), F.lit(_MAX_HASH)
        )
        stats = F.struct(
            F.size(F.array_intersect(left, right)).alias("shared"),
            threshold.alias("limit"),
        )
        return let(
            stats,
            lambda s: metric(
                s.shared, count_sampled(left, s.limit), count_sampled(right, s.limit)
            ),
        )


def to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_hex(fingerprint: Column | str) -> Column:
    """Deserialize a sketch from the output of ``to_hex``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))
