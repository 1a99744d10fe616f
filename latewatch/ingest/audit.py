"""Audits for data that a purchase-time watermark misses: late-arriving rows, updates and deletes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import timestamp_ntz_literal
from latewatch.operators.copies import get_latest_per_key
from latewatch.operators.joins import union_all
from latewatch.schemas import (
    TIMESTAMP_NTZ,
    LANDING_COLUMNS,
    PURCHASE,
    SOURCE_SCHEMAS,
    Tables,
)
from latewatch.sources.control import WATERMARK_COLUMNS, LoadRule
from latewatch.sources.increments import PARENT_TABLES, parse_watermark


def blind_spots(tables: Tables, rules: Mapping[str, LoadRule]) -> DataFrame:
    """Count each incremental table's rows by event time relative to its watermark.

    Rows after the watermark are pending the next extract. Rows with a null event time are only extracted
    by the initial load, and rows exactly at the watermark are missed if they were inserted after it was set.
    """
    return union_all(
        _audit_table_coverage(tables, table, _try_parse_watermark(rules.get(table)))
        for table in WATERMARK_COLUMNS
    )


def _try_parse_watermark(rule: LoadRule | None) -> datetime | None:
    try:
        return rule and parse_watermark(rule.last_watermark)
    except ValueError:
        return None


def _audit_table_coverage(
    tables: Tables, table: str, watermark: datetime | None
) -> DataFrame:
    if table in PARENT_TABLES:
        parent, join_key = PARENT_TABLES[table]
        df = (
            tables[table]
            .groupBy(join_key)
            .agg(F.count("*").alias("rows"))
            .join(tables[parent], join_key, "left")
        )
    else:
        df = tables[table].withColumn("rows", F.lit(1))
    event_time = F.col(WATERMARK_COLUMNS[table])
    watermark_lit = (
        timestamp_ntz_literal(watermark)
        if watermark
        else F.lit(None).cast(TIMESTAMP_NTZ)
    )
    conditions = {
        "rows_undated": event_time.isNull(),
        "rows_before": event_time < watermark_lit,
        "rows_on": event_time == watermark_lit,
        "rows_after": (
            event_time > watermark_lit if watermark else event_time.isNotNull()
        ),
    }
    return df.agg(
        F.lit(table).alias("table_name"),
        watermark_lit.alias("watermark"),
        *(
            F.zeroifnull(F.sum(F.when(condition, F.col("rows")))).alias(name)
            for name, condition in conditions.items()
        ),
    )


def stale_orders(source_orders: DataFrame, bronze_orders: DataFrame) -> DataFrame:
    """Compare source orders with the latest bronze record for each order.

    An order is ``stale`` if the two differ, ``deleted`` if it exists only in the lake, and ``missed``
    if it exists only in the source but its purchase time is within the range that the lake covers.
    """
    value_columns = [
        name for name in SOURCE_SCHEMAS["shop_orders"].names if name != "order_id"
    ]
    source_df = source_orders.select(
        "order_id", F.struct(*value_columns).alias("source")
    )
    lake_df = get_latest_per_key(bronze_orders, ["order_id"], LANDING_COLUMNS).select(
        "order_id", F.struct(*value_columns).alias("lake")
    )

    is_in_loaded_range = F.col(f"source.{PURCHASE}").between(
        bronze_orders.select(F.min(PURCHASE)).scalar(),
        bronze_orders.select(F.max(PURCHASE)).scalar(),
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col(f"source.{name}").eqNullSafe(F.col(f"lake.{name}")), name)
            for name in value_columns
        ),
    )
    finding = (
        F.when(F.col("source").isNull(), "deleted")
        .when(F.col("lake").isNull(), F.when(is_in_loaded_range, "missed"))
        .when(changed_columns != "", "stale")
    )
    return (
        source_df.join(lake_df, "order_id", "full")
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .select(
            "order_id",
            "finding",
            F.col("source.order_status").alias("source_status"),
            F.col("lake.order_status").alias("lake_status"),
            F.when(F.col("finding") == "stale", changed_columns).alias(
                "differing_columns"
            ),
        )
    )
