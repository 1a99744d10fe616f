"""Streaming jobs for orders and their bronze records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import calendar_date, week_start, month_label
from latewatch.functions.delivery import delivery_late, is_open
from latewatch.functions.numbers import flag_rate
from latewatch.operators.joins import matching
from latewatch.schemas import DELIVERY, ESTIMATE, LANDING_COLUMNS, PURCHASE
from latewatch.silver.current import KeyedSilverTable
from latewatch.sources.lake import Lake
from latewatch.sources.merge import merge_newer, replace_clustered, replace_rows
from latewatch.sources.tables import Table
from latewatch.streaming.arrivals import (
    LAYER,
    MicroBatch,
    StreamSource,
    BronzeBatchSource,
    process_available,
)


def stream_bronze_to_silver(
    source: StreamSource, lake: Lake, table: str = "shop_orders"
) -> KeyedSilverTable:
    """Upsert incoming bronze records into a keyed silver table, without requiring a batch id from the caller.

    Only a newer version replaces a stored row, so the merge is idempotent and independent of arrival order. A
    re-ingested batch replaces its own rows, and any key it no longer contains reverts to its
    version from an earlier batch.
    """
    silver = KeyedSilverTable(lake, table)

    def upsert_batch(batch: MicroBatch) -> None:
        silver.merge(batch.rows, win_ties=bool(batch.revised))
        if batch.revised:
            existing = silver.read().filter(F.col("batch_id").isin(*batch.revised))
            silver.withdraw(
                existing.join(batch.rows, [*silver.key, *LANDING_COLUMNS], "left_anti"),
                source.rows(),
            )

    process_available(source, lake, f"silver_{table}", upsert_batch)
    return silver


def update_weekly_late_rate(orders: DataFrame, lake: Lake) -> Table:
    """Update the order count and late rate per purchase week. Streaming state is one row per week."""
    weekly_stats = (
        orders.filter(F.col(PURCHASE).isNotNull())
        .withColumn("is_late", delivery_late())
        .groupBy(week_start(PURCHASE).alias("week_start"))
        .agg(
            F.count("*").alias("total_orders"),
            F.count("is_late").alias("known_orders"),
            F.count_if(F.col("is_late") == 1).alias("late_orders"),
            flag_rate("is_late").alias("late_rate"),
        )
    )
    table = lake.table(LAYER, "weekly_late_rate")
    process_available(
        weekly_stats,
        lake,
        "weekly_late_rate",
        lambda batch: table.replace(batch.rows),
        mode="complete",
    )
    return table


def update_overdue_orders(source: StreamSource, lake: Lake) -> Table:
    """Track when each order was first and last ingested as overdue, and whether its latest version still is.

    The state consists of min and max aggregates, which support partial aggregation before the shuffle and
    are independent of arrival order. The table is partitioned by the ``month`` in which an order
    first became overdue, and each row stores the ingestion metadata of its latest version.
    """
    table = lake.table(LAYER, "overdue_orders", "month")

    def upsert_batch(batch: MicroBatch) -> None:
        updates = batch.rows.withColumn("arrival", F.lit(batch.number).cast("bigint"))
        merge_newer(table, updates, ["order_id"], newer_by=["arrival"])

    if isinstance(source, BronzeBatchSource):
        process_available(
            source,
            lake,
            "overdue_orders",
            lambda batch: _merge_bronze_batches(table, source, batch),
        )
    else:
        process_available(
            _aggregate_overdue_state(_to_overdue_observations(source)),
            lake,
            "overdue_orders",
            upsert_batch,
            mode="update",
        )
    return table


def _merge_bronze_batches(
    table: Table, source: BronzeBatchSource, batch: MicroBatch
) -> None:
    """Merge bronze batches using the table itself as state, since Spark's state store cannot retract a record.

    An in-order batch is merged incrementally into its orders' rows. For a revised batch, its orders and any that an
    earlier attempt may have affected are recomputed from their full bronze history.
    """
    if not table.exists():
        replace_clustered(
            table, _aggregate_overdue_state(_to_overdue_observations(batch.rows))
        )
        return
    state_df = table.read()
    affected_ids = batch.rows.select("order_id")
    if batch.revised:
        affected_ids = affected_ids.union(
            state_df.filter(F.col("batch_id") >= min(batch.revised)).select("order_id")
        )
    existing = matching(state_df, affected_ids, "order_id")
    if batch.revised:
        observations = _to_overdue_observations(
            matching(source.rows(), affected_ids, "order_id")
        )
    else:
        observations = _to_overdue_observations(batch.rows).unionByName(
            existing.drop("month")
        )
    replace_rows(table, existing, _aggregate_overdue_state(observations), ["order_id"])


def _to_overdue_observations(bronze_orders: DataFrame) -> DataFrame:
    is_overdue = (
        F.col(DELIVERY).isNull()
        & F.coalesce(calendar_date(ESTIMATE) < F.col("ingestion_date"), F.lit(False))
        & F.coalesce(is_open(), F.lit(True))
    )
    overdue_date = F.when(is_overdue, F.col("ingestion_date"))
    return bronze_orders.select(
        "order_id",
        overdue_date.alias("first_overdue_date"),
        overdue_date.alias("last_overdue_date"),
        *LANDING_COLUMNS,
        F.col("order_status").alias("latest_status"),
        (~is_overdue).alias("resolved"),
    )


def _aggregate_overdue_state(observations: DataFrame) -> DataFrame:
    orders = observations.groupBy("order_id").agg(
        F.min("first_overdue_date").alias("first_overdue_date"),
        F.max("last_overdue_date").alias("last_overdue_date"),
        F.max(F.struct(*LANDING_COLUMNS, "latest_status", "resolved")).alias("newest"),
    )
    ever_overdue = (
        orders.filter("first_overdue_date IS NOT NULL")
        .select("*", "newest.*")
        .drop("newest")
    )
    return ever_overdue.withColumn("month", month_label("first_overdue_date"))
