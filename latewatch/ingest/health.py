"""Health checks for the nightly extract: daily load status and overlap window sizing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.clock import calendar_date, days_between
from latewatch.functions.numbers import percent
from latewatch.schemas import APPROVAL, DELIVERY, LANDING_COLUMNS, PICKUP, PURCHASE

OVERLAP_CHOICES_DAYS = (0, 3, 7, 14, 21, 30, 45, 60, 90)

# Daily volume is compared with the median of this many preceding load days, once the minimum history is available.
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7

# Volume is anomalous if it is above or below that median by more than this factor.
ANOMALY_FACTOR = 2


def landing_calendar(bronze_orders: DataFrame) -> DataFrame:
    """Return one row per day from the first order load to the last, each with a ``finding``.

    The first matching finding is used: ``missing`` if nothing was loaded, ``retried`` if a batch from an
    earlier day was reloaded, ``repeated`` if a load contains duplicates, ``low`` or ``high`` if the
    volume was anomalous, otherwise ``ok``. Volume (``intake``) is the number of new orders divided by the
    days since the previous load, so catching up after a gap is not flagged as high.
    """
    day_window = Window.orderBy("day")
    daily_stats = (
        _daily_landing_stats(bronze_orders)
        .withColumn(
            "_gap",
            F.coalesce(F.datediff("day", F.lag("day").over(day_window)), F.lit(1)),
        )
        .withColumn("intake", F.col("new_orders") / F.col("_gap"))
        .withColumn(
            "_earlier",
            F.sort_array(
                F.collect_list("intake").over(
                    day_window.rowsBetween(-BASELINE_DAYS, -1)
                )
            ),
        )
    )
    lower_median = F.expr("get(_earlier, int((size(_earlier) - 1) div 2))")
    baseline = F.when(F.size("_earlier") >= MIN_BASELINE_DAYS, lower_median)
    finding = (
        F.when(F.col("is_retried"), "retried")
        .when(F.col("repeated_rows") > 0, "repeated")
        .when(F.col("intake") * ANOMALY_FACTOR < baseline, "low")
        .when(F.col("intake") > baseline * ANOMALY_FACTOR, "high")
        .otherwise("ok")
    )
    has_landing = F.col("_back") == 0
    count_columns = ("batches", "landed_rows", "repeated_rows", "new_orders")
    return daily_stats.withColumn(
        "_back", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1))
    ).select(
        F.date_sub("day", "_back").alias("day"),
        *(
            F.when(has_landing, F.col(name)).otherwise(0).alias(name)
            for name in count_columns
        ),
        F.when(has_landing, baseline).alias("usual_intake"),
        F.when(has_landing, finding).otherwise("missing").alias("finding"),
    )


def _daily_landing_stats(bronze_orders: DataFrame) -> DataFrame:
    """Aggregate load statistics by day, deduplicating first so an order's window has at most one row per load."""
    order_counts = bronze_orders.groupBy("order_id", *LANDING_COLUMNS).count()
    is_first = (
        F.row_number().over(
            Window.partitionBy("order_id").orderBy("ingestion_date", "batch_id")
        )
        == 1
    )
    batch_stats = (
        order_counts.withColumn("is_first", is_first)
        .groupBy(*LANDING_COLUMNS)
        .agg(
            F.sum("count").alias("landed_rows"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            F.count_if("is_first").alias("new_orders"),
        )
        .withColumn(
            "first_try", F.min("ingestion_date").over(Window.partitionBy("batch_id"))
        )
    )
    return batch_stats.groupBy(F.col("ingestion_date").alias("day")).agg(
        F.count("*").alias("batches"),
        *(
            F.sum(name).alias(name)
            for name in ("landed_rows", "repeated_rows", "new_orders")
        ),
        F.bool_or(F.col("ingestion_date") > F.col("first_try")).alias("is_retried"),
    )


def overlap_coverage(
    orders: DataFrame, overlap_days: Sequence[int] = OVERLAP_CHOICES_DAYS
) -> DataFrame:
    """Estimate the stale order count and reread cost for each overlap window length, in days.

    An order stays stale in the lake if the time from purchase to its last approval, pickup or delivery
    exceeds the overlap window. The cost is the average number of orders reread per night.
    """
    purchase_date = calendar_date(PURCHASE)
    last_updated = f"greatest({PURCHASE}, {APPROVAL}, {PICKUP}, {DELIVERY})"
    histogram = (
        orders.filter(F.col(PURCHASE).isNotNull())
        .groupBy(F.ceil(days_between(PURCHASE, last_updated)).alias("settled_after"))
        .agg(
            F.count("*").alias("orders"),
            F.min(purchase_date).alias("since"),
            F.max(purchase_date).alias("until"),
        )
    )
    totals = (
        histogram.withColumn("overlap_days", F.explode(F.lit(list(overlap_days))))
        .groupBy("overlap_days")
        .agg(
            F.sum("orders").alias("orders"),
            F.expr("sum(if(settled_after > overlap_days, orders, 0))").alias(
                "stale_orders"
            ),
            (F.datediff(F.max("until"), F.min("since")) + 1).alias("days"),
        )
    )
    return totals.select(
        "overlap_days",
        "orders",
        "stale_orders",
        percent("stale_orders", "orders").alias("stale_pct"),
        (F.col("overlap_days") * F.col("orders") / F.col("days")).alias(
            "reread_per_night"
        ),
    )
