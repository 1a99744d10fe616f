"""Range-partition a table by id so that it can be processed in order without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.columns import constant_array


def compute_range_bounds(docs: DataFrame, num_ranges: int | None = None) -> list[int]:
    """Return sorted ``doc_id`` bounds for up to ``num_ranges`` balanced ranges (default: one per shuffle partition)."""
    num_ranges = num_ranges or int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if num_ranges == 1:
        return []
    quantiles = constant_array((i / num_ranges for i in range(1, num_ranges)), "double")
    bounds = docs.agg(
        F.percentile_approx("doc_id", quantiles, 20 * num_ranges)
    ).first()[0]
    return sorted(set(bounds or ()))


def range_partition_id(bounds: Sequence[int]) -> Column:
    """Return the number of bounds at or below ``doc_id``, using binary search. Null ids map to partition 0."""
    if not bounds:
        return F.lit(0)
    bounds_array = constant_array(bounds, "long")
    strides = constant_array(
        (1 << power for power in reversed(range(len(bounds).bit_length()))), "int"
    )

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride - 1) <= F.col("doc_id"), index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)
