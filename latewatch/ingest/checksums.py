"""Reconcile source and lake tables using checksums instead of a join."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.operators.copies import row_hash
from latewatch.operators.joins import union_all, append_null_row
from latewatch.schemas import SOURCE_TABLES, Tables


def compare_tables(
    source: Tables, lake: Tables, table_names: Iterable[str] = SOURCE_TABLES
) -> DataFrame:
    """Return one row per table with the source and lake row counts and whether the contents match."""
    return union_all(
        append_null_row(_signed_hashes(source[name], lake[name])).agg(
            F.lit(name).alias("table_name"), *_comparison_aggregates()
        )
        for name in table_names
    )


def compare_parts(
    source: DataFrame, lake: DataFrame, **partition_exprs: Column
) -> DataFrame:
    """Compare a table's row counts and checksums per partition, such as a month, to find what needs reloading."""
    return (
        _signed_hashes(source, lake, **partition_exprs)
        .groupBy(*partition_exprs)
        .agg(*_comparison_aggregates())
    )


def _signed_hashes(
    source: DataFrame, lake: DataFrame, **partition_exprs: Column
) -> DataFrame:
    """Compute a 64-bit hash per row, negated for the lake.

    Matching rows cancel out regardless of order, so only partial sums are shuffled.
    """
    digest = row_hash(source.columns).cast("decimal(28,0)")
    return union_all(
        df.withColumns(partition_exprs).select(
            *partition_exprs, F.lit(sign).alias("sign"), (digest * sign).alias("digest")
        )
        for sign, df in ((1, source), (-1, lake))
    )


def _comparison_aggregates() -> list[Column]:
    is_equal = (F.zeroifnull(F.sum("sign")) == 0) & (F.zeroifnull(F.sum("digest")) == 0)
    return [
        F.count_if(F.col("sign") > 0).alias("source_rows"),
        F.count_if(F.col("sign") < 0).alias("lake_rows"),
        is_equal.alias("is_equal"),
    ]
