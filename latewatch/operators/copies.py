"""Deduplication and change detection over successive versions of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest full row for each key by ``order_by``, with nulls sorting first.

    Ties are broken by the greatest remaining column values, so the result is deterministic. Partial
    aggregation reduces each key to one row per task before the shuffle, however many versions it has.
    ``aggregates`` are additional aggregations over all rows of the key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(F.struct(*order_by, *other_cols)).alias("_newest")
    latest_df = df.groupBy(*keys).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return latest_df.select(
        *(name if name in keys else f"_newest.{name}" for name in df.columns),
        *aggregates,
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns`` that is equal for duplicate rows."""
    # xxhash64 skips nulls, so without the null flags a value could move to an adjacent column and hash the same.
    return F.xxhash64(
        *(value for name in columns for value in (F.col(name).isNull(), F.col(name)))
    )


def number_consecutive_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    compare_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each key's runs of consecutive rows with equal ``compare_cols``, from 1. The comparison is null-safe.

    All rows of a key are shuffled to one task, so deduplicate first: at most one row per key and load.
    """
    window = Window.partitionBy(key).orderBy(*order_by)
    value = F.struct(*compare_cols)
    is_run_start = ~value.eqNullSafe(F.lag(value).over(window))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(output_col, is_run_start).withColumn(
        output_col, F.count_if(output_col).over(running_window).cast("int")
    )
