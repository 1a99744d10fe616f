"""Approximate metrics from mergeable sketches, where exact results would sort or shuffle every order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.dashboard.scopes import ALL_YEARS
from latewatch.gold.orders import with_timeline
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.quality.sketches import distinct_sketch
from latewatch.schemas import MONTH, PURCHASE

DELIVERY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def delivery_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 days from purchase to delivery, per customer state and overall."""
    delivered = (
        with_timeline(orders)
        .select("customer_id", "total_delivery_days")
        .dropna(subset="total_delivery_days")
    )
    quantiles = F.percentile_approx(
        "total_delivery_days", list(DELIVERY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(delivered, customers, "customer_id", hot=HotKeys(orders))
        .rollup("customer_state")
        .agg(
            (F.grouping_id() == 1).alias("is_total"),
            F.count("*").alias("orders"),
            quantiles.alias("days"),
        )
        .select(
            "is_total",
            "customer_state",
            "orders",
            *(
                F.col("days")[index].alias(name)
                for index, name in enumerate(DELIVERY_QUANTILES)
            ),
        )
    )


def monthly_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders and build HLL sketches of all buyers and buyers with a late delivery, per purchase month."""
    dated_orders = with_timeline(orders.filter(F.col(PURCHASE).isNotNull()))
    return (
        lookup_join(
            dated_orders, customers, "customer_id", how="inner", hot=HotKeys(orders)
        )
        .groupBy(F.col(MONTH).alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.expr(distinct_sketch("customer_unique_id")).alias("buyers"),
            F.expr(
                distinct_sketch("if(is_delivery_late = 1, customer_unique_id, NULL)")
            ).alias("late_buyers"),
        )
    )


def distinct_buyers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall by merging sketches, without rescanning orders."""
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit(ALL_YEARS))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("orders").alias("orders"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("buyers", "late_buyers")
            ),
        )
    )
