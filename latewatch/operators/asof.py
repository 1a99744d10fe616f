"""Point-in-time totals per key, as of the start of each day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals_before_day(
    df: DataFrame,
    key: str,
    as_of_date: Column,
    available_date: Column,
    measures: Mapping[str, Column],
    recent_days: int | None = None,
) -> DataFrame:
    """Sum ``measures`` per key over the rows that became available before each as-of date.

    Returns one row per key and ``day`` that occurs in ``as_of_date``, with one total per measure,
    0 if no rows were available. With ``recent_days``, each measure also gets a ``recent_`` total
    over a trailing window of that many days.

    Every row is read once and unpivoted into two events: a lookup on ``as_of_date`` and an outcome
    on ``available_date``. These are pre-aggregated to one row per key and day before the shuffle, so
    even a hot key's window is bounded by the number of days, and no range join is needed.
    """
    events = df.withColumns(
        {"_asked_on": as_of_date, "_known_on": available_date, **measures}
    ).selectExpr(
        key, "stack(2, true, _asked_on, false, _known_on) AS (_asked, day)", *measures
    )
    outcome_sums = (
        F.expr(f"sum(if(_asked, NULL, {name})) AS {name}") for name in measures
    )
    daily_df = (
        events.filter(f"{key} IS NOT NULL AND day IS NOT NULL")
        .groupBy(key, "day")
        .agg(F.bool_or("_asked").alias("_asked"), *outcome_sums)
    )

    window_frames = {"": "ROWS BETWEEN UNBOUNDED"} | (
        {"recent_": f"RANGE BETWEEN {recent_days}"} if recent_days else {}
    )
    totals = (
        f"coalesce(sum({name}) OVER (PARTITION BY {key} ORDER BY day {frame} PRECEDING AND 1 PRECEDING), 0)"
        f" AS {prefix}{name}"
        for prefix, frame in window_frames.items()
        for name in measures
    )
    return (
        daily_df.selectExpr(key, "day", "_asked", *totals)
        .filter("_asked")
        .drop("_asked")
    )
