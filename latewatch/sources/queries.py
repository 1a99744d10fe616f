"""Queries that run directly against a folder of source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.session import scratch_path
from latewatch.sources.adhoc import existing_ids, run_sql
from latewatch.sources.bronze import Bronze, verify_row_count
from latewatch.sources.parquet import ParquetSource

# Pre-aggregate orders per customer to avoid skew in the join.
ORDERS_BY_STATE = """
WITH by_customer AS (
    SELECT customer_id, count(*) AS orders,
           min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
    FROM shop_orders
    WHERE order_status = :status AND order_purchase_timestamp >= :since
    GROUP BY customer_id
)
SELECT customer_state, sum(orders) AS orders, min(first_purchase) AS first_purchase, max(last_purchase) AS last_purchase
FROM by_customer
LEFT JOIN customers USING (customer_id)
GROUP BY customer_state
"""


def orders_by_state(
    spark: SparkSession,
    data_dir: str,
    status: str = "shipped",
    since: datetime = datetime(2023, 1, 1),
) -> DataFrame:
    """Count orders with the given status per customer state, using parameterized SQL."""
    source = ParquetSource(spark, data_dir)
    tables = {name: source[name] for name in ("shop_orders", "customers")}
    return run_sql(spark, tables, ORDERS_BY_STATE, {"status": status, "since": since})


def existing_product_ids(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the product IDs that new rows can reference as foreign keys."""
    return existing_ids(ParquetSource(spark, data_dir)["products"], "product_id", limit)


def bronze_read_batch(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Write the landed orders partitioned by date and batch, and return one batch (the latest by default)."""
    landed_df = ParquetSource(spark, data_dir)["bronze_orders"]
    bronze = Bronze(spark, scratch_path(spark, "bronze"))
    bronze.land_many("shop_orders", landed_df)

    batch_id = batch_id or landed_df.agg(F.max("batch_id")).first()[0]
    if batch_id is None:
        return bronze.read("shop_orders", [])
    batch_df = bronze.read_batch("shop_orders", batch_id)
    verify_row_count(
        batch_df,
        landed_df.filter(F.col("batch_id") == batch_id).count(),
        f"batch {batch_id}",
    )
    return batch_df
