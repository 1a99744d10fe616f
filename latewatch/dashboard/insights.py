"""Summary insights displayed below the charts, one row per scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.dashboard.scopes import (
    year_over_year_change,
    explode_scopes,
    aggregate_by_scope,
)
from latewatch.functions.delivery import LATE_TOLERANCE_PCT
from latewatch.functions.numbers import flag_rate, percent, round_half_up
from latewatch.operators.joins import append_null_row
from latewatch.operators.ranks import top_n_per_group
from latewatch.schemas import MONTH, YEAR

RISK_ALERT_PCT = 15

# Lookback for the high-risk share comparison, counted in monthly rows rather than calendar months.
MOMENTUM_MONTHS = 3

# A smaller change would be displayed as 0.0.
MIN_VISIBLE_CHANGE = 0.05

SELLER_LABEL_LENGTH = 8


def late_summary(orders: DataFrame) -> DataFrame:
    """Compute the latest and average monthly late rates, the late share of all orders, and the year-over-year change."""
    monthly_metrics = orders.groupBy(YEAR, MONTH).agg(
        F.count("*").alias("orders"),
        F.count("is_delivery_late").alias("known"),
        F.sum("is_delivery_late").alias("late"),
        F.when(F.col(MONTH).isNotNull(), flag_rate("is_delivery_late", 2)).alias(
            "monthly_rate"
        ),
    )
    has_months = F.count(MONTH) > 0
    scope_metrics = aggregate_by_scope(
        append_null_row(monthly_metrics),
        last_late_rate=F.when(has_months, F.max_by("monthly_rate", MONTH)).otherwise(
            0.0
        ),
        avg_late_rate=F.when(
            has_months, round_half_up("avg(monthly_rate)", 1)
        ).otherwise(0.0),
        late_pct=F.zeroifnull(percent("sum(late)", "sum(orders)", 1)),
        rate=percent("sum(late)", "sum(known)", 2),
    )
    change = F.col("change")
    return (
        scope_metrics.withColumn("change", year_over_year_change("rate"))
        .withColumn(
            "yoy_label", F.when(change.isNotNull(), F.format_string("%+.2f", change))
        )
        .withColumn("yoy_direction", F.when(change > 0, "up").when(change <= 0, "down"))
        .drop("rate", "change")
    )


def risk_momentum(
    risk_trend: DataFrame, alert_pct: float = RISK_ALERT_PCT
) -> DataFrame:
    """Compute the trend in the high-risk share and flag whether the latest value exceeds ``alert_pct``.

    A scope with too few months for the lookback uses its first month as the baseline.
    """
    monthly_risk = append_null_row(risk_trend).withColumn(
        YEAR, F.substring_index("period", "-", 1).cast("int")
    )
    recent_months = top_n_per_group(
        explode_scopes(monthly_risk), "scope", [F.desc("period")], MOMENTUM_MONTHS + 1
    )
    comparison = recent_months.groupBy("scope").agg(
        F.max("period").alias("last_period"),
        F.zeroifnull(F.max_by("high_risk_pct", "period")).alias("last_risk_pct"),
        F.min("period").alias("compare_period"),
        F.zeroifnull(F.min_by("high_risk_pct", "period")).alias("compare_risk_pct"),
    )
    delta = F.round(F.col("last_risk_pct") - F.col("compare_risk_pct"), 2)
    direction = (
        F.when(delta >= MIN_VISIBLE_CHANGE, "up")
        .when(delta <= -MIN_VISIBLE_CHANGE, "down")
        .otherwise("stable")
    )
    return comparison.withColumns(
        {
            "risk_delta": delta,
            "direction": direction,
            "over_threshold": F.col("last_risk_pct") > alert_pct,
        }
    )


def worst_seller(
    ranked_sellers: DataFrame, tolerance_pct: float = LATE_TOLERANCE_PCT
) -> DataFrame:
    """Return the seller with the highest late rate and the number of ranked sellers above ``tolerance_pct``."""
    scope_metrics = (
        ranked_sellers.filter("late_rate IS NOT NULL")
        .groupBy("scope")
        .agg(
            F.min_by(F.struct("seller_id", "total_items", "late_rate"), "rank").alias(
                "worst"
            ),
            F.count_if(F.col("late_rate") > tolerance_pct).alias(
                "sellers_over_threshold"
            ),
        )
    )
    label = F.concat(
        F.substring("worst.seller_id", 1, SELLER_LABEL_LENGTH), F.lit("...")
    ).alias("seller_label")
    return scope_metrics.select(
        "scope",
        "worst.seller_id",
        label,
        "worst.total_items",
        "worst.late_rate",
        "sellers_over_threshold",
    )


def geography(distance_bands: DataFrame, state_metrics: DataFrame) -> DataFrame:
    """Return the farthest non-empty distance band and the state with the highest late rate."""
    farthest_band = top_n_per_group(
        distance_bands, "scope", [F.desc("bucket_order")], 1
    ).selectExpr(
        "scope", "distance_bucket AS farthest_bucket", "late_rate AS farthest_late_rate"
    )
    worst_state = top_n_per_group(
        state_metrics,
        "scope",
        [F.desc("late_rate"), F.asc_nulls_last("customer_state")],
        1,
    ).selectExpr(
        "scope", "customer_state AS worst_state", "late_rate AS worst_state_late_rate"
    )
    return farthest_band.join(worst_state, "scope")
