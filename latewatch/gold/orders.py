"""Order-level measures, computed directly from the source tables or rolled up from the item fact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import (
    calendar_date,
    days_between,
    month_label,
    week_label,
)
from latewatch.functions.delivery import delivery_late
from latewatch.schemas import (
    APPROVAL,
    DAY,
    DELIVERY,
    ESTIMATE,
    MONTH,
    PICKUP,
    PURCHASE,
    WEEK,
    YEAR,
)

# Start and end timestamp columns for each duration.
STAGES = {
    "approval_days": (PURCHASE, APPROVAL),
    "seller_processing_days": (APPROVAL, PICKUP),
    "carrier_transit_days": (PICKUP, DELIVERY),
    "total_delivery_days": (PURCHASE, DELIVERY),
    "days_past_estimate": (ESTIMATE, DELIVERY),
}

ROLLUP_COLUMNS = (
    "order_status",
    "is_delivery_late",
    "is_seller_late",
    "seller_processing_days",
    "carrier_transit_days",
    "total_delivery_days",
    "avg_review_score",
    "distance_km",
    "customer_state",
    "customer_lat",
    "customer_lng",
    DAY,
)

# String columns that have the same value for all items of an order.
_ORDER_LABELS = ("order_status", "customer_state")


def with_outcome(orders: DataFrame) -> DataFrame:
    """Add stage durations, the late flag and the purchase date. Spark prunes any that are unused."""
    durations = {
        name: days_between(start, end) for name, (start, end) in STAGES.items()
    }
    return orders.withColumns(
        {**durations, "is_delivery_late": delivery_late(), DAY: calendar_date(PURCHASE)}
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the purchase week, month and year. Call this after any joins so that only the date is shuffled."""
    return df.withColumns(
        {WEEK: week_label(DAY), MONTH: month_label(DAY), YEAR: F.year(DAY)}
    )


def with_timeline(orders: DataFrame) -> DataFrame:
    """Add stage durations, the late flag and all calendar keys."""
    return with_calendar(with_outcome(orders))


def last_trading_day(orders: DataFrame) -> date | None:
    """Return the data cutoff: the last date with significant order volume, or ``None`` if no order has a date.

    The latest purchase date is unreliable, as it may have a mistyped year. A date qualifies only if its rolling 28-day
    order count is at least 2 (or the peak, if lower) and at least 2% of the peak 28-day count, and its own count is
    at least 2% of the window's daily mean.
    """
    daily = (
        orders.select(calendar_date(PURCHASE).alias("day"))
        .dropna()
        .groupBy("day")
        .count()
    )
    daily = daily.selectExpr(
        "*",
        "sum(count) OVER (ORDER BY day RANGE BETWEEN 27 PRECEDING AND CURRENT ROW) AS recent",
    )
    trading_days = daily.selectExpr("*", "max(recent) OVER () AS peak").filter(
        "recent >= least(peak, greatest(2, peak / 50)) AND count >= recent / 28 / 50"
    )
    return trading_days.agg(F.max("day")).first()[0]


def roll_up_to_orders(performance: DataFrame) -> DataFrame:
    """Aggregate the item fact to one row per order, taking each column's non-null maximum independently.

    An order therefore gets the distance of its farthest seller, and is seller-late if any item is. String
    columns are used as grouping keys, since ``max`` on a string would force a sort-based aggregation.
    """
    aggs = {"items": F.count("*")} | {
        name: F.max(name) for name in ROLLUP_COLUMNS if name not in _ORDER_LABELS
    }
    orders = performance.groupBy("order_id", *_ORDER_LABELS).agg(
        *(aggs[name].alias(name) for name in aggs)
    )
    return with_calendar(orders.selectExpr("order_id", "items", *ROLLUP_COLUMNS))
