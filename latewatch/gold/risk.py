"""Compute early-warning risk scores and levels from seller history and shipping distance."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from math import isfinite
from numbers import Real

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    month_label,
)
from latewatch.functions.numbers import clip, round_half_up
from latewatch.operators.asof import totals_before_day
from latewatch.operators.joins import lookup_join, range_partitioned_lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.schemas import DAY, MONTH, PICKUP_DAY

HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"

# Columns required to compute seller history.
HISTORY_COLUMNS = (
    "seller_id",
    DAY,
    PICKUP_DAY,
    "is_seller_late",
    "seller_processing_days",
)
PICKUP_YEAR = "pickup_year"


@dataclass(frozen=True)
class RiskPolicy:
    """Risk factor weights, caps for processing time and distance, and risk level thresholds."""

    late_rate_weight: float = 50
    processing_weight: float = 30
    distance_weight: float = 20
    slow_processing_days: float = 7
    far_distance_km: float = 1000
    high_from: float = 50
    medium_from: float = 30

    def __post_init__(self):
        for name, value in asdict(self).items():
            if not isinstance(value, Real) or not isfinite(value):
                raise ValueError(f"{name} must be a number, not {value!r}")
        if min(self.slow_processing_days, self.far_distance_km) <= 0:
            raise ValueError("slow_processing_days and far_distance_km must be above 0")
        if self.medium_from > self.high_from:
            raise ValueError("medium_from must not be above high_from")

    def factors(self) -> dict[str, Column]:
        """Return the three risk factors, normalized to [0, 1]. A null factor adds no risk."""
        return {
            "seller_late_rate": clip("seller_late_rate", 0, 1),
            "processing": clip(
                f"avg_processing_days / {self.slow_processing_days}", 0, 1
            ),
            "distance": clip(f"distance_km / {self.far_distance_km}", 0, 1),
        }

    def rate(self, items: DataFrame) -> DataFrame:
        """Add ``risk_score`` and ``risk_level`` to items that have distance and seller history columns."""
        late_rate, processing, distance = self.factors().values()
        score = (
            late_rate * self.late_rate_weight
            + processing * self.processing_weight
            + distance * self.distance_weight
        )
        level = F.expr(
            f"CASE WHEN risk_score >= {self.high_from} THEN '{HIGH}'"
            f" WHEN risk_score >= {self.medium_from} THEN '{MEDIUM}' ELSE '{LOW}' END"
        )
        scored = items.withColumn("risk_score", score).withColumn(
            "risk_score", round_half_up("risk_score", 2)
        )
        return scored.withColumn("risk_level", level)


DEFAULT_POLICY = RiskPolicy()


def pickup_outcomes() -> dict[str, Column]:
    """Return the per-item pickup metrics that are summed into seller history.

    Processing time is summed in seconds because doubles add whole numbers exactly, regardless of order.
    """
    return {
        "prior_items": F.expr("int(is_seller_late IS NOT NULL)"),
        "prior_late": F.col("is_seller_late"),
        "timed_items": F.expr("int(seller_processing_days IS NOT NULL)"),
        "processing_seconds": F.expr(
            f"rint(seller_processing_days * {MICROS_PER_DAY}) / {MICROS_PER_SECOND}"
        ),
    }


def seller_history(ordered_items: DataFrame) -> DataFrame:
    """Compute each seller's point-in-time history as of the start of each day with a sale.

    Only items picked up on an earlier day count, so later outcomes never leak into a score.
    """
    return _history_from_totals(
        totals_before_day(
            ordered_items, "seller_id", F.col(DAY), F.col(PICKUP_DAY), pickup_outcomes()
        )
    )


def daily_pickups(ordered_items: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Aggregate pickup metrics by seller and pickup day, which is enough to derive seller history as of any day.

    Each item's metrics are multiplied by ``weight``. A negative weight retracts the item.
    """
    metrics = (
        (F.zeroifnull(metric) * weight).alias(name)
        for name, metric in pickup_outcomes().items()
    )
    return sum_pickups(
        ordered_items.filter(F.col(PICKUP_DAY).isNotNull()).select(
            "seller_id", PICKUP_DAY, *metrics
        )
    )


def sum_pickups(pickups: DataFrame) -> DataFrame:
    """Sum pickup metrics by seller and day, rounding to microseconds so that retractions cancel out exactly."""
    totals = (F.round(F.sum(name), 6).alias(name) for name in pickup_outcomes())
    return (
        pickups.groupBy("seller_id", PICKUP_DAY)
        .agg(*totals)
        .withColumn(PICKUP_YEAR, F.year(PICKUP_DAY))
    )


def seller_history_for(new_items: DataFrame, pickups: DataFrame) -> DataFrame:
    """Compute seller history for new items from ``daily_pickups``, including for previously unseen purchase days."""
    combined = pickups.unionByName(
        new_items.select("seller_id", DAY), allowMissingColumns=True
    )
    metrics = {name: F.col(name) for name in pickup_outcomes()}
    return _history_from_totals(
        totals_before_day(combined, "seller_id", F.col(DAY), F.col(PICKUP_DAY), metrics)
    )


def _history_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "seller_id",
        F.col("day").alias(DAY),
        "prior_items",
        "prior_late",
        F.try_divide("prior_late", "prior_items").alias("seller_late_rate"),
        (F.try_divide("processing_seconds", "timed_items") / SECONDS_PER_DAY).alias(
            "avg_processing_days"
        ),
    )


def with_risk(
    items: DataFrame,
    history: DataFrame,
    policy: RiskPolicy = DEFAULT_POLICY,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add seller history as of the purchase day, the risk score and the risk level to items with a distance.

    Including the day in the join key reduces skew from high-volume sellers.
    """
    return policy.rate(lookup_join(items, history, "seller_id", DAY, hot=hot_keys))


def scored_by_own_history(
    items: DataFrame, policy: RiskPolicy = DEFAULT_POLICY, by_month: bool = False
) -> DataFrame:
    """Score items using seller history derived from the same items.

    ``items`` must include the distance and is read more than once, so materialize it first. With ``by_month`` it
    must also include the purchase month, and the output is ordered by month for a partitioned write.
    """
    history = seller_history(items)
    hot_keys = HotKeys(items)
    if not by_month:
        return with_risk(items, history, policy, hot_keys)
    history = history.withColumn(MONTH, month_label(DAY))
    return policy.rate(
        range_partitioned_lookup_join(
            items, history, MONTH, "seller_id", DAY, hot=hot_keys
        )
    )
