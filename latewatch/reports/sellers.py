"""Seller performance reports: overall scorecard and rolling late rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.delivery import LATE_TOLERANCE_PCT, MIN_SELLER_ITEMS
from latewatch.functions.numbers import percent
from latewatch.gold.marketplace import Marketplace
from latewatch.operators.ranks import rank_by_fraction
from latewatch.schemas import PICKUP_DAY, Tables
from latewatch.session import materialize

ROLLING_DAYS = 30


def scorecard(tables: Tables, min_items: int = MIN_SELLER_ITEMS) -> DataFrame:
    """Return one row per known seller with volume, revenue, late rates, reviews and rank within their state.

    Deliveries and reviews count once per order, missed shipping deadlines once per item. Rank 1 has the
    highest seller late rate among the state's sellers with more than ``min_items`` items.
    """
    shipments = (
        Marketplace(tables)
        .items(with_reviews=True)
        .groupBy("order_id", "seller_id")
        .agg(
            F.count("*").alias("items"),
            F.sum("price").alias("revenue"),
            F.count("is_seller_late").alias("judged_items"),
            F.sum("is_seller_late").alias("late_items"),
            F.max("is_delivery_late").alias("is_delivery_late"),
            F.max("avg_review_score").alias("review_score"),
        )
    )
    seller_metrics = shipments.groupBy("seller_id").agg(
        F.sum("items").alias("items"),
        F.count("*").alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.try_divide(F.sum("late_items"), F.sum("judged_items")).alias(
            "seller_late_rate"
        ),
        F.avg("is_delivery_late").alias("delivery_late_rate"),
        F.avg("review_score").alias("avg_review_score"),
    )
    scorecards = (
        tables["sellers"]
        .select("seller_id", "seller_state")
        .join(seller_metrics, "seller_id", "left")
        .fillna(0, ["items", "orders", "revenue"])
        .withColumn(
            "ranked_rate", F.when(F.col("items") > min_items, F.col("seller_late_rate"))
        )
    )
    ranked = rank_by_fraction(
        materialize(scorecards, "scorecard"),
        "seller_state",
        "ranked_rate",
        "state_rank",
    )
    return ranked.drop("ranked_rate")


def rolling_late_rate(
    items: DataFrame,
    window_days: int = ROLLING_DAYS,
    min_items: int = MIN_SELLER_ITEMS,
    tolerance_pct: float = LATE_TOLERANCE_PCT,
) -> DataFrame:
    """Compute the missed shipping deadline rate over the trailing ``window_days``, per seller and pickup date.

    Items are pre-aggregated by day, so window size is bounded by calendar days rather than seller volume.
    """
    daily_counts = (
        items.filter("is_seller_late IS NOT NULL")
        .groupBy("seller_id", PICKUP_DAY)
        .agg(F.count("*").alias("items"), F.sum("is_seller_late").alias("late"))
    )
    rolling_window = (
        Window.partitionBy("seller_id")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    rolling_counts = daily_counts.withColumn(
        "day_number", F.unix_date(PICKUP_DAY)
    ).select(
        "seller_id",
        PICKUP_DAY,
        F.sum("items").over(rolling_window).alias("window_items"),
        F.sum("late").over(rolling_window).alias("window_late"),
    )
    late_rate = percent("window_late", "window_items")
    should_alert = (F.col("window_items") > min_items) & (late_rate > tolerance_pct)
    return rolling_counts.withColumns({"late_rate": late_rate, "alert": should_alert})
