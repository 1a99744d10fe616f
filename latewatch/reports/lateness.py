"""Late delivery reports: breakdowns, root causes and impact on review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.clock import calendar_date
from latewatch.functions.numbers import percent
from latewatch.gold.dimensions import with_english_category, with_review_score
from latewatch.gold.marketplace import Marketplace
from latewatch.gold.orders import with_timeline
from latewatch.schemas import DELIVERY, ESTIMATE, MONTH, PICKUP, YEAR, Tables

LOW_REVIEW_SCORE = 2


def lateness_by_category(tables: Tables) -> DataFrame:
    """Compute late delivery and missed shipping deadline rates per English category name.

    Items are pre-aggregated by product before the catalogue join, so best sellers do not skew it.
    """
    rate_flags = {
        "delivery_late_rate": "is_delivery_late",
        "seller_late_rate": "is_seller_late",
    }
    product_stats = (
        Marketplace(tables)
        .items()
        .groupBy("product_id")
        .agg(
            F.count("*").alias("items"),
            *(F.sum(flag).alias(flag) for flag in rate_flags.values()),
            *(F.count(flag).alias(f"{flag}_known") for flag in rate_flags.values()),
        )
    )
    product_stats = product_stats.join(tables["products"], "product_id", "left")
    categorized = with_english_category(product_stats, tables["category_translation"])
    return categorized.groupBy(F.col("category_english").alias("category")).agg(
        F.sum("items").alias("items"),
        *(
            percent(f"sum({flag})", f"sum({flag}_known)").alias(name)
            for name, flag in rate_flags.items()
        ),
    )


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by calendar days from estimated to actual delivery (negative if early)."""
    delays = orders.select(
        "order_id",
        F.datediff(calendar_date(DELIVERY), calendar_date(ESTIMATE)).alias("days_late"),
    )
    score = F.col("avg_review_score")
    return (
        with_review_score(delays.filter("days_late IS NOT NULL"), reviews)
        .groupBy("days_late")
        .agg(
            F.count("*").alias("orders"),
            F.count(score).alias("reviewed_orders"),
            F.avg(score).alias("avg_review_score"),
            F.avg((score <= LOW_REVIEW_SCORE).cast("int")).alias("low_score_share"),
        )
    )


def late_rate_cube(tables: Tables) -> DataFrame:
    """Build a cube of order counts and late rates by year, customer state and first payment type.

    ``level`` is the grouping ID, which distinguishes subtotals from null values: rolled-up dimensions
    add 4, 2 and 1 respectively. Orders are pre-aggregated to avoid expanding each one into eight rows.
    """
    dimensions = ("year", "customer_state", "payment_type")
    first_payments = (
        tables["order_payments"]
        .groupBy("order_id")
        .agg(F.min_by("payment_type", "payment_sequential").alias("payment_type"))
    )
    marketplace = Marketplace(tables)
    orders = (
        marketplace.orders()
        .withColumnRenamed(YEAR, "year")
        .join(first_payments, "order_id", "left")
    )
    base_counts = (
        marketplace.with_customer(orders)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("orders"),
            F.count("is_delivery_late").alias("known"),
            F.count_if(F.col("is_delivery_late") == 1).alias("late"),
        )
    )
    totals = base_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("orders").alias("orders"),
        F.sum("late").alias("late_orders"),
        percent("sum(late)", "sum(known)").alias("late_rate"),
    )
    return totals.select("level", *dimensions, "orders", "late_orders", "late_rate")


def late_orders_by_cause(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Attribute each month's late orders to the ``seller``, the ``carrier`` or an ``unknown`` cause.

    The cause is the seller if any shipping deadline was missed, and the carrier only if all are known to be met.
    """
    shipping_limits = items.groupBy("order_id").agg(
        F.min("shipping_limit_date").alias("first_limit"),
        F.bool_or(F.col("shipping_limit_date").isNull()).alias("lacks_limit"),
    )
    cause = (
        F.when(F.col(PICKUP) > F.col("first_limit"), "seller")
        .when(F.col(PICKUP).isNull() | F.col("lacks_limit"), "unknown")
        .otherwise("carrier")
    )
    cause_stats = (
        with_timeline(orders)
        .filter(F.col(DELIVERY) > F.col(ESTIMATE))
        .join(shipping_limits, "order_id")
        .groupBy(F.col(MONTH).alias("month"), cause.alias("cause"))
        .agg(
            F.count("*").alias("late_orders"),
            F.avg("days_past_estimate").alias("avg_days_late"),
        )
    )
    share = F.col("late_orders") / F.sum("late_orders").over(
        Window.partitionBy("month")
    )
    return cause_stats.select(
        "month", "cause", "late_orders", share.alias("share"), "avg_days_late"
    )
