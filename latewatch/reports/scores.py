"""Risk score evaluation: backtesting against late deliveries and drift monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.operators.joins import append_null_row
from latewatch.schemas import DAY, MONTH, YEAR

SCORE_CUTOFFS = tuple(range(0, 101, 5))

# Scores are binned into ten 10-point bands and compared with a baseline of preceding calendar months.
SCORE_BANDS = 10
BASELINE_MONTHS = 12

# Conventional population stability index (PSI) drift levels and their inclusive lower bounds.
DRIFT_LEVELS = {"major": 0.25, "moderate": 0.1, "none": 0}


def score_backtest(
    scored_items: DataFrame, cutoffs: Sequence[int] = SCORE_CUTOFFS
) -> DataFrame:
    """Compute precision and recall at each cutoff, flagging orders whose highest item score is at or above it.

    Orders are pre-aggregated by integer score, so only that histogram is compared with the cutoffs.
    """
    orders = (
        scored_items.filter("is_delivery_late IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.max("risk_score").alias("score"),
            (F.max("is_delivery_late") == 1).alias("is_late"),
        )
    )
    histogram = orders.groupBy(F.floor("score").alias("score"), "is_late").agg(
        F.count("*").alias("orders")
    )
    is_flagged = F.col("score") >= F.col("cutoff")
    is_late = F.col("is_late")
    outcomes = {
        "true_positives": is_flagged & is_late,
        "false_positives": is_flagged & ~is_late,
        "false_negatives": ~is_flagged & is_late,
        "true_negatives": ~is_flagged & ~is_late,
    }
    return (
        append_null_row(histogram)
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("cutoff")
        .agg(
            *(
                F.sum(F.when(condition, F.col("orders")).otherwise(0)).alias(name)
                for name, condition in outcomes.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision",
            "try_divide(true_positives, true_positives + false_negatives) AS recall",
        )
    )


def score_drift(
    scored_items: DataFrame, baseline_months: int = BASELINE_MONTHS
) -> DataFrame:
    """Compute the population stability index (PSI) of each purchase month's scores against preceding months.

    Fixed cutoffs remain valid only while the PSI is low. Band counts are smoothed by adding 0.5
    to avoid log(0). The PSI is null for months with no baseline items.
    """
    band = F.least(
        F.floor(F.col("risk_score") * SCORE_BANDS / 100), F.lit(SCORE_BANDS - 1)
    )
    band_cols = [f"band_{index}" for index in range(SCORE_BANDS)]
    monthly = (
        scored_items.filter(F.col(DAY).isNotNull())
        .groupBy(
            F.col(MONTH).alias("month"),
            (F.col(YEAR) * 12 + F.month(DAY)).alias("month_number"),
        )
        .agg(
            F.count("*").alias("items"),
            F.avg("risk_score").alias("avg_risk_score"),
            *(
                F.count_if(band == index).alias(name)
                for index, name in enumerate(band_cols)
            ),
        )
    )
    baseline_window = Window.orderBy("month_number").rangeBetween(-baseline_months, -1)
    monthly = monthly.withColumns(
        {
            f"baseline_{name}": F.sum(name).over(baseline_window)
            for name in ("items", *band_cols)
        }
    )

    def get_shares(prefix: str) -> list[Column]:
        return [
            (F.col(f"{prefix}{name}") + 0.5)
            / (F.col(f"{prefix}items") + SCORE_BANDS / 2)
            for name in band_cols
        ]

    psi = sum(
        (curr - base) * F.log(curr / base)
        for curr, base in zip(get_shares(""), get_shares("baseline_"), strict=True)
    )
    drift = F.coalesce(
        *(
            F.when(F.col("stability_index") >= min_psi, level)
            for level, min_psi in DRIFT_LEVELS.items()
        )
    )
    return monthly.select(
        "month", "items", "avg_risk_score", psi.alias("stability_index")
    ).withColumn("drift", drift)
