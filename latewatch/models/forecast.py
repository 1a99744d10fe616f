"""Forecast the late delivery rate per customer state for upcoming purchase weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.clock import calendar_date, week_start
from latewatch.functions.delivery import LATE_TOLERANCE_PCT
from latewatch.functions.numbers import clip
from latewatch.models.errors import InsufficientHistoryError
from latewatch.schemas import DAY, DELIVERY
from latewatch.session import create_local_df, materialize

WEEKS_AHEAD = 8

# More recent weeks are right-censored: only fast deliveries are known, which would understate the late rate.
LABEL_MATURITY_WEEKS = 3

# Exponential decay half-lives, in weeks.
LEVEL_HALF_LIFE = 8
STATE_HALF_LIFE = 52

# Pseudocount added to both observed and expected late orders, which shrinks small-sample ratios towards 1.
PRIOR_LATE_ORDERS = 5

# Z-score for a two-sided 80% prediction interval.
INTERVAL_Z_SCORE = 1.2816

_FORECAST_SCHEMA = """customer_state string, week_start date, weeks_ahead int, expected_orders double, late_rate double,
    late_rate_low double, late_rate_high double, warning string"""


def forecast_late_rates(
    orders: DataFrame,
    as_of_date: date | None,
    weeks_ahead: int = WEEKS_AHEAD,
    tolerance_pct: float = LATE_TOLERANCE_PCT,
) -> DataFrame:
    """Forecast late rates in percent for the weeks after that of ``as_of_date``, using data known by that date.

    A forecast is the product of the recent national level, the week's seasonal index from earlier years,
    and the state's late rate relative to the national rate. The prediction interval accounts for the state's
    weekly volume and history length, but not for future disruptions. ``warning`` is ``breach`` if the
    forecast exceeds the tolerance, ``watch`` if only its upper bound does, and ``none`` otherwise.

    ``orders`` needs the timeline columns and ``customer_state``. It is scanned once and aggregated by state
    and week. Returns an empty DataFrame if ``as_of_date`` is None, as when there are no dated orders.
    Raises ``InsufficientHistoryError`` if no order has a mature label.
    """
    if as_of_date is None:
        return create_local_df(orders.sparkSession, [], _FORECAST_SCHEMA)
    current_week = as_of_date - timedelta(days=as_of_date.weekday())
    late_flag = F.when(calendar_date(DELIVERY) <= as_of_date, F.col("is_delivery_late"))
    weekly_counts = (
        orders.filter(F.col(DAY) < current_week)
        .groupBy("customer_state", week_start(DAY).alias("week_start"))
        .agg(
            F.count("*").alias("orders"),
            F.count(late_flag).alias("known"),
            F.count_if(late_flag == 1).alias("late"),
        )
        .withColumn("age", F.datediff(F.lit(current_week), "week_start") / 7)
    )
    weekly_counts = materialize(weekly_counts, "state-weeks")

    mature_weeks = weekly_counts.filter(F.col("age") > LABEL_MATURITY_WEEKS).withColumn(
        "week_of_year", F.weekofyear("week_start")
    )
    overall_rate = (
        mature_weeks.agg(F.try_divide(F.sum("late"), F.sum("known"))).first()[0] or 0.0
    )
    seasonality = mature_weeks.groupBy("week_of_year").agg(
        _smoothed_ratio(F.sum("late"), F.sum("known") * overall_rate).alias("season")
    )
    level = (
        mature_weeks.join(seasonality, "week_of_year")
        .agg(
            F.try_divide(
                _decayed_sum("late", LEVEL_HALF_LIFE),
                _decayed_sum("known * season", LEVEL_HALF_LIFE),
            )
        )
        .first()[0]
    )
    if level is None:
        raise InsufficientHistoryError(
            f"no order bought over {LABEL_MATURITY_WEEKS} weeks before {as_of_date} has a known outcome"
        )

    forecast = (
        _compute_state_factors(weekly_counts)
        .withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead))))
        .withColumn(
            "week_start", F.date_add(F.lit(current_week), F.col("weeks_ahead") * 7)
        )
        .join(seasonality, F.weekofyear("week_start") == F.col("week_of_year"), "left")
        .withColumn(
            "rate", clip(f"100 * {level} * coalesce(season, 1) * relative", 0, 100)
        )
        .withColumn(
            "spread",
            F.expr(
                "sqrt(rate * ((100 - rate) / greatest(expected_orders, 1) + rate / evidence))"
            ),
        )
    )
    rate = F.col("rate")
    lower_bound, upper_bound = (
        clip(f"rate {sign} {INTERVAL_Z_SCORE} * spread", 0, 100) for sign in "-+"
    )
    warning = (
        F.when(rate > tolerance_pct, "breach")
        .when(upper_bound > tolerance_pct, "watch")
        .otherwise("none")
    )
    return forecast.select(
        "customer_state",
        "week_start",
        "weeks_ahead",
        "expected_orders",
        rate.alias("late_rate"),
        lower_bound.alias("late_rate_low"),
        upper_bound.alias("late_rate_high"),
        warning.alias("warning"),
    )


def _compute_state_factors(weekly_counts: DataFrame) -> DataFrame:
    """Compute each state's weekly volume and its ratio of observed late orders to those expected at national rates."""
    week_window = Window.partitionBy("week_start")
    is_mature = (F.col("age") > LABEL_MATURITY_WEEKS).cast("int")
    national_rate = F.zeroifnull(
        F.try_divide(F.sum("late").over(week_window), F.sum("known").over(week_window))
    )
    late_counts = weekly_counts.withColumns(
        {
            "observed": F.col("late") * is_mature,
            "expected": F.col("known") * national_rate * is_mature,
        }
    )
    observed = _decayed_sum("observed", STATE_HALF_LIFE)
    # The weights of all weeks since the state's first, including weeks without orders, form a geometric series.
    total_weight = (1 - F.pow(0.5, F.max("age") / LEVEL_HALF_LIFE)) / (
        2 ** (1 / LEVEL_HALF_LIFE) - 1
    )
    return late_counts.groupBy("customer_state").agg(
        _smoothed_ratio(observed, _decayed_sum("expected", STATE_HALF_LIFE)).alias(
            "relative"
        ),
        (observed + PRIOR_LATE_ORDERS).alias("evidence"),
        (_decayed_sum("orders", LEVEL_HALF_LIFE) / total_weight).alias(
            "expected_orders"
        ),
    )


def _decayed_sum(expr: str, half_life: int) -> Column:
    return F.sum(F.expr(expr) * F.pow(0.5, F.col("age") / half_life))


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    return (observed + PRIOR_LATE_ORDERS) / (expected + PRIOR_LATE_ORDERS)
