"""Order status history, reconstructed from bronze records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.operators.copies import number_consecutive_runs
from latewatch.schemas import LANDING_COLUMNS


def status_stages(bronze_orders: DataFrame) -> DataFrame:
    """Return one row per order and run of consecutive records with the same status.

    Duplicates are removed before the shuffle, leaving at most one row per order and bronze partition.
    """
    statuses_df = bronze_orders.select(
        "order_id", "order_status", *LANDING_COLUMNS
    ).distinct()
    aggregations = {
        "first_batch_id": F.min("batch_id"),
        "last_batch_id": F.max("batch_id"),
        "copies": F.count("*"),
    }
    stages_df = (
        number_consecutive_runs(
            statuses_df, "order_id", LANDING_COLUMNS, ["order_status"], "stage"
        )
        .groupBy("order_id", "stage", "order_status")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    prev_status = F.lag("order_status").over(
        Window.partitionBy("order_id").orderBy("stage")
    )
    return stages_df.select(
        "order_id",
        "stage",
        "order_status",
        prev_status.alias("previous_status"),
        *aggregations,
    )
