"""Entry points that run each streaming job to completion over a directory of tables, using a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.gold.facts import PICKUPS, fact_table
from latewatch.gold.marketplace import Marketplace
from latewatch.gold.risk import daily_pickups
from latewatch.schemas import LANDING_COLUMNS
from latewatch.sources.lake import Lake
from latewatch.sources.parquet import ParquetSource
from latewatch.streaming.items import ShippingLimitJoiner, append_risk_alerts
from latewatch.streaming.monitors import update_batch_quality, update_daily_review_score
from latewatch.streaming.orders import update_overdue_orders, update_weekly_late_rate


def stream_weekly_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekly order count and late rate as orders stream in."""
    return update_weekly_late_rate(
        ParquetSource(spark, data_dir).stream("shop_orders"), Lake.scratch(spark)
    ).read()


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each order was first and last seen overdue, and whether that has been resolved."""
    bronze_orders = ParquetSource(spark, data_dir).stream("bronze_orders")
    return (
        update_overdue_orders(bronze_orders, Lake.scratch(spark))
        .read()
        .drop("month", "arrival", *LANDING_COLUMNS)
    )


def stream_missed_shipping_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and item streams, and return items picked up after their shipping limit."""
    source = ParquetSource(spark, data_dir)
    joiner = ShippingLimitJoiner(Lake.scratch(spark))
    joiner.follow(source.stream("shop_orders"), source.stream("order_items"))
    return joiner.missed()


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items as they stream in, and raise an alert for each high-risk item of an open order."""
    source = ParquetSource(spark, data_dir)
    lake = Lake.scratch(spark)
    pickups = fact_table(lake, PICKUPS).replace(
        daily_pickups(Marketplace(source).items())
    )
    return append_risk_alerts(
        source.stream("order_items"), source, pickups, lake
    ).read()


def stream_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the order quality rules to bronze batches as they arrive, with a pass/fail status per batch."""
    source = ParquetSource(spark, data_dir)
    return update_batch_quality(
        source.stream("bronze_orders"), source["customers"], Lake.scratch(spark)
    ).read()


def stream_daily_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the daily review count and mean score, deduplicating resent reviews."""
    return update_daily_review_score(
        ParquetSource(spark, data_dir).stream("order_reviews"), Lake.scratch(spark)
    ).read()
