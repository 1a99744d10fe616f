"""Helpers for the dashboard's year filter. A scope is either one purchase year, as a string, or all years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.schemas import YEAR

ALL_YEARS = "all"


def aggregate_by_scope(
    rows: DataFrame, *dimensions: str, **metrics: Column
) -> DataFrame:
    """Aggregate ``metrics`` per year and overall in one pass. Rows with a null year count only in the overall scope."""
    scope = F.when(F.grouping(YEAR) == 1, ALL_YEARS).otherwise(
        F.col(YEAR).cast("string")
    )
    return (
        rows.groupingSets([[YEAR, *dimensions], list(dimensions)], YEAR, *dimensions)
        .agg(
            scope.alias("scope"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .filter("scope IS NOT NULL")
        .select("scope", *dimensions, *metrics)
    )


def explode_scopes(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per ``scope`` that it belongs to."""
    scopes = F.array(F.col(YEAR).cast("string"), F.lit(ALL_YEARS))
    return rows.withColumn("scope", F.explode(scopes)).filter("scope IS NOT NULL")


def year_over_year_change(metric: str) -> Column:
    """Return the change in a two-decimal metric from the previous calendar year. Expects one row per scope."""
    year = F.col("scope").try_cast("int")
    prior_year_window = (
        Window.partitionBy(year.isNull()).orderBy(year).rangeBetween(-1, -1)
    )
    return F.when(
        year.isNotNull(),
        F.round(F.col(metric) - F.max(metric).over(prior_year_window), 2),
    )
