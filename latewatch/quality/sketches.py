"""Approximate profiling with mergeable sketches. Each metric scans a table once and shuffles only the sketches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.operators.joins import union_all
from latewatch.schemas import Tables

LARGE_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "geolocation",
)

# Join and grouping keys whose skew affects other jobs.
SKEW_PRONE_COLUMNS = {
    "order_items": ("seller_id", "product_id"),
    "customers": ("customer_zip_code_prefix",),
    "geolocation": ("geolocation_zip_code_prefix",),
}

# 2^16 registers give a standard error of 0.4 percent.
HLL_PRECISION = 16

# This many counters bounds the count error at 0.05 percent of the rows.
FREQUENT_ITEM_COUNTERS = 8_192


def distinct_sketch(expr: str) -> str:
    """Return SQL for an HLL sketch of non-null values, hashed to support any type and empty strings."""
    return (
        f"hll_sketch_agg(if(({expr}) IS NULL, NULL, xxhash64({expr})), {HLL_PRECISION})"
    )


def column_cardinality(
    tables: Tables, table_names: Iterable[str] = LARGE_TABLES
) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def estimate_cardinality(table: str) -> DataFrame:
        df = tables[table]
        estimates = {
            column: F.hll_sketch_estimate(F.expr(distinct_sketch(column)))
            for column in df.columns
        }
        structs = (
            F.struct(
                F.lit(column),
                F.count(column),
                F.least(estimates[column], F.count(column)),
            )
            for column in estimates
        )
        return df.agg(F.array(*structs).alias("lines")).select(
            F.lit(table).alias("table_name"), F.inline("lines")
        )

    return union_all(map(estimate_cardinality, table_names)).toDF(
        "table_name", "column_name", "non_null_rows", "distinct_values"
    )


def find_heavy_hitters(
    tables: Tables,
    columns_by_table: Mapping[str, Sequence[str]] = SKEW_PRONE_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Return every value that makes up at least ``min_share`` of a column's non-null rows, and none below half that.

    The reporting threshold is 75% of ``min_share`` to allow for sketch error in either direction.
    At most ``2 / min_share`` values can reach it, so that is used as the top-k size.
    """
    k = round(2 / min_share)
    num_counters = max(FREQUENT_ITEM_COUNTERS, 40 * k)

    def estimate_top_k(table: str, columns: Sequence[str]) -> DataFrame:
        top_k_exprs = {
            column: F.expr(f"approx_top_k(string({column}), {k}, {num_counters})")
            for column in columns
        }
        structs = (
            F.struct(F.lit(column), F.count(column), top_k)
            for column, top_k in top_k_exprs.items()
        )
        return (
            tables[table]
            .agg(F.array(*structs).alias("lines"))
            .select(F.inline("lines"))
        )

    top_k_df = union_all(
        estimate_top_k(table, columns) for table, columns in columns_by_table.items()
    ).toDF("column_name", "total_rows", "top")
    return (
        top_k_df.select(
            "column_name",
            F.inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * min_share))
    )
