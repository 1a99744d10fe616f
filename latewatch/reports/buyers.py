"""Customer experience reports: delivery times and repeat purchase rates after a delay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.clock import calendar_date
from latewatch.functions.delivery import delivery_late
from latewatch.functions.numbers import percent
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.schemas import DELIVERY, ESTIMATE, PURCHASE
from latewatch.session import materialize

REPEAT_PURCHASE_DAYS = 180

ON_TIME = "on time"
# Late delivery bands as (maximum calendar days past the estimated delivery date, label).
DELAY_BANDS = ((0, "late on the day"), (3, "1-3 days late"), (7, "4-7 days late"))
LONGEST_DELAY_BAND = "8+ days late"


def delivery_time_curve(
    orders: DataFrame, customers: DataFrame, as_of_date: date | None
) -> DataFrame:
    """Estimate the cumulative share of orders delivered by calendar days since purchase, per customer state.

    Averaging only delivered orders is biased low, because slow orders are still in transit. This uses
    the Kaplan-Meier estimator, treating orders undelivered on ``as_of_date`` as right-censored.
    Excludes canceled orders, delivered orders without a delivery timestamp, and orders delivered
    before their purchase date.
    """
    purchase_date = calendar_date(PURCHASE)
    delivery_date = calendar_date(DELIVERY)
    status = F.col("order_status")
    as_of_date = F.lit(as_of_date).cast("date")
    is_excluded = status.eqNullSafe("canceled") | (
        status.eqNullSafe("delivered") & delivery_date.isNull()
    )
    durations = orders.filter(~is_excluded).select(
        "customer_id",
        F.datediff(F.least(delivery_date, as_of_date), purchase_date).alias("days"),
        (delivery_date <= as_of_date).alias("has_arrived"),
    )
    histogram = (
        lookup_join(
            durations.filter("days >= 0"), customers, "customer_id", hot=HotKeys(orders)
        )
        .groupBy("customer_state", "days")
        .agg(F.count("*").alias("orders"), F.count_if("has_arrived").alias("delivered"))
    )
    state_window = Window.partitionBy("customer_state")
    survival_prob = F.product(1 - F.col("delivered") / F.col("waiting")).over(
        state_window.orderBy("days")
    )
    return (
        histogram.withColumn(
            "waiting", F.sum("orders").over(state_window.orderBy(F.desc("days")))
        )
        .filter("delivered > 0")
        .select(
            "customer_state",
            "days",
            "waiting",
            "delivered",
            (1 - survival_prob).alias("delivered_share"),
        )
    )


def repeat_purchase_by_delay(
    orders: DataFrame,
    customers: DataFrame,
    as_of_date: date | None,
    window_days: int = REPEAT_PURCHASE_DAYS,
) -> DataFrame:
    """Compute the repeat purchase rate within ``window_days`` after a buyer's first delivery, by delay band.

    Only deliveries with an estimated date are considered; same-day ties go to the longest delay. Buyers
    observed for fewer than ``window_days`` by ``as_of_date`` are excluded.
    """
    order_dates = orders.select(
        "customer_id",
        calendar_date(PURCHASE).alias("bought"),
        calendar_date(DELIVERY).alias("delivered"),
        F.datediff(calendar_date(ESTIMATE), calendar_date(DELIVERY)).alias(
            "days_early"
        ),
        (delivery_late() == 0).alias("is_on_time"),
    )
    buyer_lookup = customers.selectExpr("customer_id", "customer_unique_id AS buyer")
    order_dates = lookup_join(
        order_dates, buyer_lookup, "customer_id", how="inner", hot=HotKeys(orders)
    )
    order_dates = materialize(order_dates.drop("customer_id"), "buyer-days")

    first_deliveries = (
        order_dates.filter("days_early IS NOT NULL")
        .groupBy("buyer")
        .agg(F.min(F.struct("delivered", "days_early", "is_on_time")).alias("first"))
        .filter(
            F.datediff(F.lit(as_of_date).cast("date"), "first.delivered") >= window_days
        )
    )
    delay_band = F.coalesce(
        F.when(F.col("first.is_on_time"), ON_TIME),
        *(
            F.when(-F.col("first.days_early") <= max_days, label)
            for max_days, label in DELAY_BANDS
        ),
        F.lit(LONGEST_DELAY_BAND),
    )
    buyers = (
        lookup_join(
            order_dates.select("buyer", "bought"),
            first_deliveries,
            "buyer",
            how="inner",
            hot=HotKeys(order_dates),
        )
        .groupBy("buyer", delay_band.alias("first_delivery"))
        .agg(
            F.bool_or(
                F.datediff("bought", "first.delivered").between(1, window_days)
            ).alias("has_returned")
        )
    )
    band_counts = buyers.groupBy("first_delivery").agg(
        F.count("*").alias("buyers"),
        F.count_if("has_returned").alias("returning_buyers"),
    )
    return band_counts.withColumn("return_rate", percent("returning_buyers", "buyers"))
