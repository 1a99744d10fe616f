"""Dashboard panels, each computed for all scopes at once.

``orders`` has one row per order with items, and ``items`` has one row per item with a matching order.
Both use the gold fact column names, whether they are read from gold or derived from the source
tables. Rates exclude rows with a null flag; shares include every row in the denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.dashboard.scopes import (
    year_over_year_change,
    explode_scopes,
    aggregate_by_scope,
)
from latewatch.functions.delivery import MIN_SELLER_ITEMS, is_open
from latewatch.functions.geo import distance_band, distance_band_label
from latewatch.functions.numbers import flag_rate, percent, round_half_up
from latewatch.gold.risk import HIGH, MEDIUM
from latewatch.operators.joins import append_null_row
from latewatch.operators.ranks import top_n_per_group
from latewatch.schemas import MONTH, YEAR

WATCHLIST_LIMIT = 20
SELLER_LIMIT = 15

LATE, ON_TIME = "Late Delivery", "On Time"

# Order-level columns that are averaged to compute the KPIs.
KPI_MEASURES = (
    "is_delivery_late",
    "total_delivery_days",
    "avg_review_score",
    "distance_km",
)


def available_years(orders: DataFrame) -> DataFrame:
    """Return the year filter options in descending order, with the latest year marked as the default."""
    years = orders.select(F.col(YEAR).alias("year")).dropna().distinct()
    year_desc = F.desc("year")
    return years.withColumn(
        "is_default", F.rank().over(Window.orderBy(year_desc)) == 1
    ).orderBy(year_desc)


def yearly_summary(orders: DataFrame) -> DataFrame:
    """Compute order volume and late rate per purchase year."""
    return _late_rate_by(orders, YEAR, "year")


def late_rate_trend(orders: DataFrame) -> DataFrame:
    """Compute order volume and late rate per purchase month."""
    return _late_rate_by(orders, MONTH, "period")


def _late_rate_by(orders: DataFrame, period_col: str, output_col: str) -> DataFrame:
    grouped = orders.filter(F.col(YEAR).isNotNull()).groupBy(
        F.col(period_col).alias(output_col)
    )
    rates = grouped.agg(
        F.count("*").alias("total_orders"),
        flag_rate("is_delivery_late", 2).alias("late_rate"),
    )
    return rates.orderBy(output_col)


def kpi_overview(orders: DataFrame, scored_items: DataFrame) -> DataFrame:
    """Compute the KPIs and their year-over-year changes.

    The high-risk share is at item grain; all other metrics are at order grain. The two grains are
    unioned rather than joined, and each aggregate ignores the nulls in the other grain's rows.
    """
    is_high_risk = (F.col("risk_level") == HIGH).cast("int")
    items = scored_items.select(
        YEAR, F.lit(1).alias("scored_items"), is_high_risk.alias("high_risk_items")
    )
    return _aggregate_kpis(
        orders.withColumn("is_order", F.lit(True)).unionByName(
            items, allowMissingColumns=True
        )
    )


def kpi_overview_from_items(items: DataFrame) -> DataFrame:
    """Compute the KPI overview in one pass over scored items that include ``order_id`` and the ``KPI_MEASURES``."""
    orders = items.groupBy("order_id", YEAR).agg(
        *(F.max(name).alias(name) for name in KPI_MEASURES),
        F.count("*").alias("scored_items"),
        F.count_if(F.col("risk_level") == HIGH).alias("high_risk_items"),
    )
    return _aggregate_kpis(orders.withColumn("is_order", F.lit(True)))


def _aggregate_kpis(df: DataFrame) -> DataFrame:
    kpis = aggregate_by_scope(
        append_null_row(df),
        total_orders=F.count("is_order"),
        late_delivery_rate=flag_rate("is_delivery_late", 2),
        avg_delivery_days=round_half_up("avg(total_delivery_days)", 2),
        avg_review_score=round_half_up("avg(avg_review_score)", 2),
        avg_distance_km=round_half_up("avg(distance_km)", 2),
        high_risk_rate=percent("sum(high_risk_items)", "sum(scored_items)", 2),
    )
    yoy_metrics = ("late_delivery_rate", "avg_delivery_days", "avg_review_score")
    return kpis.withColumns(
        {f"{name}_delta": year_over_year_change(name) for name in yoy_metrics}
    )


def delivery_status_split(orders: DataFrame) -> DataFrame:
    """Count late and on-time orders. Unlike the rate metrics, this treats a null flag as on time."""
    status = F.when(F.col("is_delivery_late") == 1, LATE).otherwise(ON_TIME)
    return aggregate_by_scope(
        orders.withColumn("delivery_status", status),
        "delivery_status",
        orders=F.count("*"),
    )


def risk_level_trend(scored_items: DataFrame) -> DataFrame:
    """Compute the shares of high-risk and medium-risk items per purchase month."""
    shares = (
        percent(f"count_if(risk_level = '{level}')", "count(*)", 2).alias(
            f"{level.lower()}_risk_pct"
        )
        for level in (HIGH, MEDIUM)
    )
    grouped = scored_items.filter(F.col(YEAR).isNotNull()).groupBy(
        F.col(MONTH).alias("period")
    )
    return grouped.agg(F.count("*").alias("total_items"), *shares).orderBy("period")


def high_risk_watchlist(
    scored_items: DataFrame, limit: int = WATCHLIST_LIMIT
) -> DataFrame:
    """Return the top high-risk items in open orders, breaking ties by latest purchase. Requires ``order_status``."""
    candidates = explode_scopes(
        scored_items.filter((F.col("risk_level") == HIGH) & is_open())
    )
    sort_order = [
        F.desc("risk_score"),
        F.desc("order_purchase_date"),
        "order_id",
        "seller_id",
        "order_item_id",
    ]
    return top_n_per_group(candidates, "scope", sort_order, limit).select(
        "scope",
        "rank",
        "order_id",
        "order_item_id",
        "seller_id",
        "customer_state",
        "seller_state",
        "distance_km",
        round_half_up("seller_late_rate * 100", 2).alias("seller_late_rate_pct"),
        "avg_processing_days",
        "risk_score",
        "order_purchase_date",
        "order_status",
    )


def delay_reason(orders: DataFrame) -> DataFrame:
    """Compute average seller processing and carrier transit days for late orders, and identify the slower stage."""
    stages = ("seller_processing_days", "carrier_transit_days", "total_delivery_days")
    avg_durations = {
        stage: round_half_up(f"avg({stage}) FILTER (WHERE is_delivery_late = 1)", 2)
        for stage in stages
    }
    seller_is_slower = F.col("seller_processing_days") > F.col("carrier_transit_days")
    return aggregate_by_scope(append_null_row(orders), **avg_durations).withColumn(
        "dominant_stage",
        F.when(seller_is_slower, "seller_processing").otherwise("carrier_transit"),
    )


def top_risk_sellers(
    items: DataFrame, min_items: int = MIN_SELLER_ITEMS, limit: int = SELLER_LIMIT
) -> DataFrame:
    """Return the sellers with the highest late shipment rates, among those with more than ``min_items`` items."""
    sellers = aggregate_by_scope(
        items,
        "seller_id",
        total_items=F.count("*"),
        late_rate=flag_rate("is_seller_late", 2),
    )
    eligible_sellers = sellers.filter(F.col("total_items") > min_items)
    ranked_sellers = top_n_per_group(
        eligible_sellers, "scope", [F.desc("late_rate"), "seller_id"], limit
    )
    return ranked_sellers.select(
        "scope", "rank", "seller_id", "total_items", "late_rate"
    )


def state_risk(orders: DataFrame) -> DataFrame:
    """Compute late rate and mean coordinates per customer state for geocoded orders, highest late rate first."""
    state_metrics = aggregate_by_scope(
        orders.filter("customer_lat IS NOT NULL AND customer_lng IS NOT NULL"),
        "customer_state",
        orders=F.count("*"),
        late_rate=flag_rate("is_delivery_late", 2),
        lat=round_half_up("avg(customer_lat)", 4),
        lng=round_half_up("avg(customer_lng)", 4),
    )
    return state_metrics.orderBy(
        "scope", F.desc("late_rate"), F.asc_nulls_last("customer_state")
    )


def distance_vs_late_rate(items: DataFrame) -> DataFrame:
    """Compute the seller late shipment rate per distance band, nearest first."""
    banded_items = items.withColumn("bucket_order", distance_band("distance_km"))
    band_metrics = aggregate_by_scope(
        banded_items.filter("distance_km IS NOT NULL"),
        "bucket_order",
        items=F.count("*"),
        late_rate=flag_rate("is_seller_late", 2),
    )
    label = distance_band_label("bucket_order").alias("distance_bucket")
    return band_metrics.select(
        "scope", "bucket_order", label, "items", "late_rate"
    ).orderBy("scope", "bucket_order")
