"""Source table profiling: counts, duplicates, value distributions and summary statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.geo import MAX_LATITUDE, MAX_LONGITUDE
from latewatch.operators.joins import union_all
from latewatch.schemas import (
    APPROVAL,
    DELIVERY,
    PRIMARY_KEYS,
    PICKUP,
    PURCHASE,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
    Tables,
)
from latewatch.sources.lake import Lake

# Columns to profile, grouped by metric.
NULL_COUNT_COLUMNS = {
    "customers": tuple(SOURCE_SCHEMAS["customers"].names),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
    ),
    "shop_orders": (PURCHASE, APPROVAL, PICKUP, DELIVERY),
    "order_reviews": ("review_comment_message",),
    "products": (
        "product_category_name",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "category_translation": ("product_category_name_english",),
}
RANGE_LIMITS = {
    "geolocation": {"geolocation_lat": MAX_LATITUDE, "geolocation_lng": MAX_LONGITUDE}
}
DISTRIBUTION_COLUMNS = {
    "customers": "customer_state",
    "shop_orders": "order_status",
    "order_payments": "payment_type",
    "order_reviews": "review_score",
    "sellers": "seller_state",
}
STATISTICS_COLUMNS = {
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_value",),
    "products": ("product_weight_g",),
}
EXPECTED_KEYS = {
    **{
        table: PRIMARY_KEYS[table]
        for table in ("customers", "shop_orders", "order_items")
    },
    "order_reviews": ("review_id",),
    "category_translation": ("product_category_name",),
}


def counts(tables: Tables) -> DataFrame:
    """Count rows, nulls and out-of-range coordinates in a single scan per table."""

    def compute_counts(table: str) -> DataFrame:
        metrics = [("rows", "*", "count(*)")]
        metrics += [
            ("nulls", column, f"count_if({column} IS NULL)")
            for column in NULL_COUNT_COLUMNS.get(table, ())
        ]
        metrics += [
            (
                "out_of_range",
                column,
                f"count_if({column} NOT BETWEEN -{bound} AND {bound})",
            )
            for column, bound in RANGE_LIMITS.get(table, {}).items()
        ]
        structs = (
            F.expr(f"struct('{table}', '{metric}', '{column}', {count_sql})")
            for metric, column, count_sql in metrics
        )
        return (
            tables[table]
            .agg(F.array(*structs).alias("lines"))
            .select(F.inline("lines"))
        )

    return union_all(map(compute_counts, SOURCE_TABLES)).toDF(
        "table_name", "metric", "column_name", "value"
    )


def duplicate_keys(
    tables: Tables, keys: Mapping[str, Sequence[str]] = EXPECTED_KEYS
) -> DataFrame:
    """Return duplicate key values as ``|``-delimited strings. Nulls are grouped as a single key."""

    def select_key_values(table: str, key: Sequence[str]) -> DataFrame:
        key_sql = " || '|' || ".join(f"string({column})" for column in key)
        return tables[table].selectExpr(
            f"'{table}' AS table_name", f"{key_sql} AS key_value"
        )

    values = union_all(select_key_values(table, key) for table, key in keys.items())
    return (
        values.groupBy("table_name", "key_value")
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def duplicate_zips(tables: Tables) -> DataFrame:
    """Return zip prefixes with multiple geolocation rows, most frequent first."""
    zip_counts = (
        tables["geolocation"]
        .groupBy("geolocation_zip_code_prefix")
        .agg(F.count("*").alias("occurrences"))
    )
    return zip_counts.filter("occurrences > 1").orderBy(F.desc("occurrences"))


def distributions(tables: Tables) -> DataFrame:
    """Count the occurrences of each raw value in the profiled categorical columns."""
    values = union_all(
        tables[table].selectExpr(
            f"'{column}' AS column_name", f"string({column}) AS value"
        )
        for table, column in DISTRIBUTION_COLUMNS.items()
    )
    return values.groupBy("column_name", "value").agg(F.count("*").alias("total"))


def statistics(tables: Tables) -> DataFrame:
    """Return min, max and mean of the profiled numeric columns. Means use exact sums to avoid decimal rounding."""

    def compute_stats(table: str, columns: Sequence[str]) -> DataFrame:
        structs = (
            F.struct(
                F.lit(column).alias("column_name"),
                F.min(column).cast("double").alias("min_value"),
                F.max(column).cast("double").alias("max_value"),
                F.try_divide(F.sum(column).cast("double"), F.count(column)).alias(
                    "avg_value"
                ),
            )
            for column in columns
        )
        return (
            tables[table]
            .agg(F.array(*structs).alias("lines"))
            .select(F.inline("lines"))
        )

    return union_all(
        compute_stats(table, columns) for table, columns in STATISTICS_COLUMNS.items()
    )


def publish_profile(tables: Tables, lake: Lake) -> dict[str, DataFrame]:
    """Run every profiler, write each result under ``profile/`` and return the results by name."""
    profilers = (counts, duplicate_keys, duplicate_zips, distributions, statistics)
    return lake.publish(
        "profile", {profiler.__name__: profiler(tables) for profiler in profilers}
    )
