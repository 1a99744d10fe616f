"""Dashboard metrics computed directly from a directory of source tables, per year and across all years.

Each query joins only the tables it needs, so none depends on the gold facts being built first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.dashboard import insights, panels
from latewatch.functions.delivery import MIN_SELLER_ITEMS
from latewatch.gold.marketplace import Marketplace


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year filter options and mark the default."""
    return panels.available_years(Marketplace.at(spark, data_dir).orders())


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly order volume and late rate."""
    return panels.yearly_summary(Marketplace.at(spark, data_dir).orders())


def late_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order volume and late rate."""
    return panels.late_rate_trend(Marketplace.at(spark, data_dir).orders())


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs and their year-over-year changes."""
    items = Marketplace.at(spark, data_dir).scored_items(
        "order_id", *panels.KPI_MEASURES
    )
    return panels.kpi_overview_from_items(items)


def delivery_status_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and on-time orders."""
    return panels.delivery_status_split(Marketplace.at(spark, data_dir).orders())


def risk_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly shares of high-risk and medium-risk items."""
    return panels.risk_level_trend(Marketplace.at(spark, data_dir).scored_items())


def high_risk_watchlist(
    spark: SparkSession, data_dir: str, limit: int = panels.WATCHLIST_LIMIT
) -> DataFrame:
    """List the highest-risk items in open orders for follow-up by the operations team."""
    return panels.high_risk_watchlist(
        Marketplace.at(spark, data_dir).scored_open_items(), limit
    )


def delay_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seller processing time with carrier transit time for late orders."""
    return panels.delay_reason(Marketplace.at(spark, data_dir).orders())


def top_risk_sellers(
    spark: SparkSession,
    data_dir: str,
    min_items: int = MIN_SELLER_ITEMS,
    limit: int = panels.SELLER_LIMIT,
) -> DataFrame:
    """Rank sellers by late shipment rate, highest first."""
    return panels.top_risk_sellers(
        Marketplace.at(spark, data_dir).items(), min_items, limit
    )


def state_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate and map coordinates per customer state."""
    return panels.state_risk(Marketplace.at(spark, data_dir).located_orders())


def distance_vs_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seller late shipment rate per distance band."""
    return panels.distance_vs_late_rate(Marketplace.at(spark, data_dir).routed_items())


def insight_late_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the late rate: latest month, monthly average, share of all orders and year-over-year change."""
    return insights.late_summary(Marketplace.at(spark, data_dir).orders())


def insight_risk_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the high-risk share is rising and whether it exceeds the alert threshold."""
    return insights.risk_momentum(risk_level_trend(spark, data_dir))


def insight_worst_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller with the highest late rate and the number of ranked sellers above the tolerance."""
    return insights.worst_seller(top_risk_sellers(spark, data_dir))


def insight_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the farthest distance band and the state with the highest late rate."""
    marketplace = Marketplace.at(spark, data_dir)
    distance_bands = panels.distance_vs_late_rate(marketplace.routed_items())
    return insights.geography(
        distance_bands, panels.state_risk(marketplace.located_orders())
    )
