"""Seller, logistics and lateness reports over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.gold.marketplace import Marketplace
from latewatch.gold.orders import last_trading_day
from latewatch.reports import buyers, estimates, lateness, logistics, scores, sellers
from latewatch.sources.catalog import open_tables
from latewatch.sources.lake import Lake


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor management scorecard: one row per seller, ranked within their state."""
    return sellers.scorecard(open_tables(spark, data_dir))


def seller_rolling_late_rate(
    spark: SparkSession, data_dir: str, days: int = sellers.ROLLING_DAYS
) -> DataFrame:
    """Compute each seller's rolling rate of missed shipping deadlines and flag high rates."""
    return sellers.rolling_late_rate(Marketplace.at(spark, data_dir).items(), days)


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, late rate and transit times for each lane from seller state to customer state."""
    return logistics.lane_performance(open_tables(spark, data_dir))


def delivery_promise_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days to add to the delivery estimate, per distance band, to meet each target late rate."""
    return logistics.promise_by_band(Marketplace.at(spark, data_dir).routed_items())


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day."""
    return logistics.open_order_backlog(open_tables(spark, data_dir)["shop_orders"])


def category_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late delivery and missed shipping deadline rates per product category."""
    return lateness.lateness_by_category(open_tables(spark, data_dir))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by days past the estimated delivery date."""
    tables = open_tables(spark, data_dir)
    return lateness.review_score_by_delay(
        tables["shop_orders"], tables["order_reviews"]
    )


def late_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute late rates for every drill-down by year, customer state and payment type."""
    return lateness.late_rate_cube(open_tables(spark, data_dir))


def late_cause_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's late orders to the seller, the carrier or an unknown cause."""
    tables = open_tables(spark, data_dir)
    return lateness.late_orders_by_cause(tables["shop_orders"], tables["order_items"])


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the risk score against actual outcomes, with precision and recall at each cutoff."""
    return scores.score_backtest(
        Marketplace.at(spark, data_dir).scored_items("order_id", "is_delivery_late")
    )


def risk_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly risk score drift to show when the cutoffs may need recalibration."""
    return scores.score_drift(Marketplace.at(spark, data_dir).scored_items())


def delivery_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative distribution of delivery time per state, accounting for undelivered orders."""
    tables = open_tables(spark, data_dir)
    orders = tables["shop_orders"]
    return buyers.delivery_time_curve(
        orders, tables["customers"], last_trading_day(orders)
    )


def repeat_purchase_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat purchase rates after on-time and late first deliveries."""
    tables = open_tables(spark, data_dir)
    orders = tables["shop_orders"]
    return buyers.repeat_purchase_by_delay(
        orders, tables["customers"], last_trading_day(orders)
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per customer state and overall."""
    tables = open_tables(spark, data_dir)
    return estimates.delivery_percentiles(tables["shop_orders"], tables["customers"])


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly buyer sketches and use them to estimate distinct buyers and buyers with a late delivery."""
    tables = open_tables(spark, data_dir)
    sketches = estimates.monthly_buyer_sketches(
        tables["shop_orders"], tables["customers"]
    )
    return estimates.distinct_buyers(
        Lake.scratch(spark).table("gold", "monthly_buyers").replace(sketches)
    )
