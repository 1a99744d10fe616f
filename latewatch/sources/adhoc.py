"""Ad hoc access to the tables for analysts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from latewatch.functions.clock import timestamp_ntz_literal
from latewatch.schemas import Tables

# Temp views are session-scoped, so another thread must not replace them before the query is analyzed.
_TEMP_VIEW_LOCK = Lock()


def run_sql(
    spark: SparkSession,
    tables: Tables,
    query: str,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterized SQL query against ``tables``, binding ``params`` to its ``:name`` markers.

    Parameters are never interpolated into the query, and an unbound marker raises an error.
    A naive ``datetime`` is bound as ``TIMESTAMP_NTZ``, matching the timestamps in the tables. The
    tables remain registered as temporary views in the session.
    """
    with _TEMP_VIEW_LOCK:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(
            query,
            args={
                name: _to_sql_parameter(value) for name, value in (params or {}).items()
            },
        )


def _to_sql_parameter(value: object) -> object:
    return (
        timestamp_ntz_literal(value)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def existing_ids(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Return the ``limit`` smallest values of an ID column, or all values if ``limit`` is None or 0."""
    ids = df.select(column)
    return ids.orderBy(column).limit(limit) if limit else ids
