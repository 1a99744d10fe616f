"""Exact ranks and quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.session import materialize

FRACTION_BINS = 4096
TOP_N_BUCKETS = 256


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit within each task before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default). For larger limits, each group
    is first salted into buckets and the limit is applied per bucket.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_window = Window.partitionBy(
            group_col, F.pmod(F.xxhash64(*df.columns), F.lit(TOP_N_BUCKETS))
        ).orderBy(*order_by)
        df = df.withColumn("rank", F.row_number().over(salted_window)).filter(
            F.col("rank") <= limit
        )
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def rank_by_fraction(
    df: DataFrame, group_col: str, fraction_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by a value between 0 and 1, descending. Ties share a rank, as in SQL ``RANK``.

    Null values get a null rank; a null group is treated as a regular group. Equal values are aggregated
    first, then ranked within narrow bins and offset by the row count of the higher bins.
    """
    keyed_df = df.withColumn("_group", F.struct(group_col))
    value_counts = (
        keyed_df.dropna(subset=[fraction_col])
        .groupBy("_group", fraction_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_bin", F.floor(F.col(fraction_col) * FRACTION_BINS))
    )
    bins = value_counts.groupBy("_group", "_bin").agg(F.sum("_rows").alias("_rows"))
    offsets = bins.select(
        "_group",
        "_bin",
        _count_preceding_rows(["_group"], F.desc("_bin")).alias("_offset"),
    )
    rank = (
        F.col("_offset")
        + _count_preceding_rows(["_group", "_bin"], F.desc(fraction_col))
        + 1
    )
    ranks = value_counts.join(offsets, ["_group", "_bin"]).select(
        "_group", fraction_col, rank.cast("int").alias(output_col)
    )
    return lookup_join(
        keyed_df, ranks, "_group", fraction_col, hot=HotKeys(keyed_df)
    ).drop("_group")


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    bin_widths: Sequence[int],
) -> DataFrame:
    """Find the integer ``value_col`` at position ``ceil(n * percent / 100)`` of each group.

    ``bin_widths`` must be decreasing, each a divisor of the previous one. Each pass builds a histogram
    of the remaining candidates at the next width and keeps only the bin containing the target position,
    so tasks sort bins rather than a group's rows. ``df`` is scanned once per pass, so it should be
    materialized. Returns the group columns, ``percent`` and the value; null values are ignored.
    """
    keys = ["_group", "percent"]
    candidates = df.dropna(subset=[value_col]).select(
        F.struct(*group_cols).alias("_group"),
        value_col,
        F.explode(F.lit(list(percents))).alias("percent"),
    )

    def bin_start(width: int) -> Column:
        return (F.col(value_col) - F.pmod(F.col(value_col), F.lit(width))).alias("_bin")

    def find_target_bins(remaining: DataFrame, width: int) -> DataFrame:
        bins = remaining.groupBy(*keys, "_position", bin_start(width)).agg(
            F.count("*").alias("_rows")
        )
        total = F.sum("_rows").over(Window.partitionBy(*keys))
        position = F.coalesce(
            "_position",
            F.call_function("div", total * F.col("percent") + 99, F.lit(100)),
        )
        position_in_bin = (position - _count_preceding_rows(keys, F.col("_bin"))).alias(
            "_position"
        )
        return bins.select(*keys, "_bin", "_rows", position_in_bin).filter(
            "_position BETWEEN 1 AND _rows"
        )

    remaining = candidates.withColumn("_position", F.lit(None).cast("bigint"))
    for width in bin_widths:
        target_bins = materialize(find_target_bins(remaining, width), "percentile-bins")
        remaining = lookup_join(
            candidates.select("*", bin_start(width)),
            target_bins,
            *keys,
            "_bin",
            how="inner",
        ).drop("_bin")
    return find_target_bins(remaining, 1).select(
        "_group.*", "percent", F.col("_bin").alias(value_col)
    )


def _count_preceding_rows(partition_by: Sequence[str], order_by: Column) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("_rows").over(preceding_window))
