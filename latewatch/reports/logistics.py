"""Logistics reports: shipping lane performance, delivery estimate padding and open order backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.clock import MICROS_PER_DAY, calendar_date, micros_between
from latewatch.functions.geo import distance_band
from latewatch.functions.numbers import flag_rate, percent
from latewatch.gold.marketplace import Marketplace
from latewatch.operators.ranks import exact_percentiles
from latewatch.schemas import DELIVERY, ESTIMATE, PICKUP, PURCHASE, Tables
from latewatch.session import materialize

LANE_KEYS = ("seller_state", "customer_state")
TRANSIT_PERCENTILES = {"median_transit_days": 50, "p90_transit_days": 90}

# Bin widths for the transit percentile search: one hour, then 60 ms, before resolving to the microsecond.
TRANSIT_BIN_MICROS = (3_600_000_000, 60_000)

TARGET_LATE_PCTS = (5, 10, 25)


def lane_performance(tables: Tables) -> DataFrame:
    """Compute volume, late rate and exact transit percentiles per (seller state, customer state) lane.

    A shipment is one seller's items in one order. Null states are grouped as a separate value.
    """
    marketplace = Marketplace(tables)
    shipments = marketplace.with_seller(
        marketplace.shipments().withColumn("transit", micros_between(PICKUP, DELIVERY))
    )
    shipments = materialize(
        shipments.select(
            *LANE_KEYS, F.col("is_delivery_late").alias("is_late"), "transit"
        ),
        "shipments",
    )

    volumes = shipments.groupBy(*LANE_KEYS).agg(
        F.count("*").alias("shipments"), flag_rate("is_late").alias("late_rate")
    )
    percentiles = exact_percentiles(
        shipments,
        LANE_KEYS,
        "transit",
        list(TRANSIT_PERCENTILES.values()),
        TRANSIT_BIN_MICROS,
    )
    transit_day_cols = (
        (
            F.max(F.when(F.col("percent") == percentile, F.col("transit")))
            / MICROS_PER_DAY
        ).alias(name)
        for name, percentile in TRANSIT_PERCENTILES.items()
    )
    return (
        volumes.unionByName(percentiles, allowMissingColumns=True)
        .groupBy(*LANE_KEYS)
        .agg(
            F.max("shipments").alias("shipments"),
            F.max("late_rate").alias("late_rate"),
            *transit_day_cols,
        )
    )


def promise_by_band(
    routed_items: DataFrame, target_pcts: Sequence[int] = TARGET_LATE_PCTS
) -> DataFrame:
    """Find the minimum days to add to the delivery estimate to meet each target late rate, per distance band.

    Orders are pre-aggregated by extra days needed, so only that histogram is sorted.
    """
    orders = (
        routed_items.filter("days_past_estimate IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.max("distance_km").alias("distance_km"),
            F.max("days_past_estimate").alias("days_past_estimate"),
        )
    )
    extra_days = F.greatest(F.ceil("days_past_estimate"), F.lit(0)).cast("int")
    histogram = (
        orders.filter("distance_km IS NOT NULL")
        .groupBy(
            distance_band("distance_km").alias("bucket_order"),
            extra_days.alias("extra_days"),
        )
        .agg(F.count("*").alias("needing"))
    )
    running_window = Window.partitionBy("bucket_order").orderBy("extra_days")
    band_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = histogram.withColumns(
        {
            "orders": F.sum("needing").over(band_window),
            "late_before": F.sum(
                F.when(F.col("extra_days") > 0, F.col("needing")).otherwise(0)
            ).over(band_window),
            "late_after": F.sum("needing").over(band_window)
            - F.sum("needing").over(running_window),
        }
    )
    return (
        candidates.withColumn("target_pct", F.explode(F.lit(list(target_pcts))))
        .filter("late_after * 100 <= target_pct * orders")
        .groupBy("bucket_order", "target_pct", "orders")
        .agg(
            F.min("extra_days").alias("extra_days"),
            percent("max(late_before)", "orders").alias("late_rate_before"),
            percent("max(late_after)", "orders").alias("late_rate_after"),
        )
    )


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count open and overdue orders at the end of each day on which an order was purchased, delivered or due.

    Each order emits three delta events, however long it stays open. Events are aggregated to one
    row per calendar day before computing running totals. Excludes canceled orders and orders
    delivered before their purchase date.
    """
    purchase_date = calendar_date(PURCHASE)
    delivery_date = calendar_date(DELIVERY)
    due_date = calendar_date(ESTIMATE)
    valid_orders = orders.filter(
        purchase_date.isNotNull()
        & ~F.col("order_status").eqNullSafe("canceled")
        & (delivery_date.isNull() | (delivery_date >= purchase_date))
    )
    ever_overdue = due_date.isNotNull() & (
        delivery_date.isNull() | (delivery_date > F.greatest(purchase_date, due_date))
    )

    def build_event(
        day: Column, overdue_delta: Column, purchases: int = 0, deliveries: int = 0
    ) -> Column:
        fields = {
            "day": day,
            "purchased": F.lit(purchases),
            "delivered": F.lit(deliveries),
            "overdue": overdue_delta,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    events = F.array(
        build_event(
            purchase_date,
            (ever_overdue & (due_date <= purchase_date)).cast("int"),
            purchases=1,
        ),
        build_event(due_date, (ever_overdue & (due_date > purchase_date)).cast("int")),
        build_event(delivery_date, -ever_overdue.cast("int"), deliveries=1),
    )
    daily_deltas = (
        valid_orders.select(F.inline(events))
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            *(F.sum(name).alias(name) for name in ("purchased", "delivered", "overdue"))
        )
    )
    running_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_deltas.select(
        "day",
        "purchased",
        "delivered",
        F.sum(F.col("purchased") - F.col("delivered"))
        .over(running_window)
        .alias("open_orders"),
        F.sum("overdue").over(running_window).alias("overdue_orders"),
    )
