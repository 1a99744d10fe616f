"""Backfill order history as one bronze batch per purchase month."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, time
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import timestamp_ntz_literal, calendar_date, month_label
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.schemas import LANDING_COLUMNS, PURCHASE
from latewatch.session import run_concurrently
from latewatch.sources.bronze import Batch, LandingError
from latewatch.sources.control import INCREMENTAL, SUCCESS, default_rules
from latewatch.sources.increments import Increment, Source, parse_watermark
from latewatch.sources.lake import Lake

ORDERS, ITEMS = "shop_orders", "order_items"

# Batch for rows with no purchase month: undated orders, their items, and orphaned items. Sorts before all other batches.
REMAINDER_BATCH_ID = "00000000T000000"


class _MonthlyBatch(NamedTuple):
    """A planned monthly batch, or the remainder batch if both watermarks are None."""

    batch: Batch
    orders: int
    low_watermark: datetime | None
    high_watermark: datetime | None


def backfill_by_month(
    source: Source, lake: Lake, months_per_pass: int = 60
) -> DataFrame:
    """Load dated orders and their items into one bronze batch per purchase month, and return one row per month.

    The batch ID is the month's start timestamp, so any version of an order from a nightly extract counts
    as newer. Batches are recorded in the run history and advance the watermarks like nightly ones, so the
    nightly job resumes where the backfill ends. Rows without a purchase month would never match a
    watermark filter, so they are loaded first, in a separate batch.

    Each pass scans the source once for multiple months. A restart reprocesses only the months that were not
    recorded, or that have gained rows since.
    """
    source.check()
    lake.control.seed(
        rule for rule in default_rules() if rule.table_name in (ORDERS, ITEMS)
    )
    month_start = F.trunc(calendar_date(PURCHASE), "month")
    batch_id = F.concat(
        F.replace(month_start.cast("string"), F.lit("-")), F.lit("T000000")
    )
    orders = source.extract(ORDERS).withColumns(
        {"batch_id": batch_id, "ingestion_date": month_start}
    )

    remainder, *months = _plan_monthly_batches(orders, lake)
    for chunk in batched(
        _get_pending_months(lake, [remainder, *months]), months_per_pass
    ):
        _land_months(source, lake, orders, chunk)
    return _build_report(lake, months)


def _plan_monthly_batches(orders: DataFrame, lake: Lake) -> list[_MonthlyBatch]:
    """Return the remainder batch, preserving its original ingestion date, then the months in chronological order."""
    batch_stats = {
        row[0]: row[1:]
        for row in orders.groupBy(*LANDING_COLUMNS)
        .agg(F.count("*"), F.max(PURCHASE))
        .collect()
    }
    _, undated_count, low_watermark = batch_stats.pop(None, (None, 0, None))
    months = []
    for batch_id, (ingestion_date, order_count, high_watermark) in sorted(
        batch_stats.items()
    ):
        months.append(
            _MonthlyBatch(
                Batch(batch_id, ingestion_date),
                order_count,
                low_watermark,
                high_watermark,
            )
        )
        low_watermark = high_watermark
    remainder_batches = [
        batch
        for batch in lake.bronze.landings(ORDERS)
        if batch.batch_id == REMAINDER_BATCH_ID
    ]
    dates = [
        batch.ingestion_date
        for batch in (*remainder_batches, *(month.batch for month in months))
    ]
    return [
        _MonthlyBatch(
            Batch(REMAINDER_BATCH_ID, dates[0] if dates else date.today()),
            undated_count,
            None,
            None,
        ),
        *months,
    ]


def _get_pending_months(lake: Lake, months: list[_MonthlyBatch]) -> list[_MonthlyBatch]:
    batch_ids = {month.batch.batch_id for month in months}
    order_runs, item_runs = (
        {
            run.batch_id: run
            for run in lake.control.successes(
                table, lambda batch_id, _: batch_id in batch_ids
            )
        }
        for table in (ORDERS, ITEMS)
    )

    def is_complete(month: _MonthlyBatch) -> bool:
        runs = [
            runs_by_batch.get(month.batch.batch_id)
            for runs_by_batch in (order_runs, item_runs)
        ]
        return (
            all(
                run and parse_watermark(run.watermark) == month.high_watermark
                for run in runs
            )
            and runs[0].rows_extracted == month.orders
        )

    return [month for month in months if not is_complete(month)]


def _select_backfill_rows(
    source: Source, orders: DataFrame, months: tuple[_MonthlyBatch, ...]
) -> tuple[DataFrame, DataFrame]:
    """Return the orders and items for one pass, tagged with their batch ID and ingestion date."""
    first_batch = months[0].batch
    items = source.extract(ITEMS)
    is_in_pass = F.col("batch_id").isin([month.batch.batch_id for month in months])
    if first_batch.batch_id == REMAINDER_BATCH_ID:
        items = lookup_join(
            items,
            orders.select("order_id", *LANDING_COLUMNS),
            "order_id",
            hot=HotKeys(items),
        )
        batch_columns = {
            "batch_id": F.coalesce("batch_id", F.lit(REMAINDER_BATCH_ID)),
            "ingestion_date": F.expr(
                f"coalesce(ingestion_date, DATE '{first_batch.ingestion_date}')"
            ),
        }
        return orders.withColumns(batch_columns).filter(is_in_pass), items.withColumns(
            batch_columns
        ).filter(is_in_pass)
    start = datetime.combine(first_batch.ingestion_date, time.min)
    end = months[-1].high_watermark
    orders = orders.filter(
        F.col(PURCHASE).between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
        & is_in_pass
    )
    return orders, lookup_join(
        items,
        orders.select("order_id", *LANDING_COLUMNS),
        "order_id",
        how="inner",
        hot=HotKeys(items),
    )


def _land_months(
    source: Source, lake: Lake, orders: DataFrame, months: tuple[_MonthlyBatch, ...]
) -> None:
    batches = [month.batch for month in months]
    orders, items = _select_backfill_rows(source, orders, months)

    def write_batches(table: str) -> Counter:
        lake.bronze.land_many(table, orders if table == ORDERS else items)
        existing_batches = set(lake.bronze.landings(table))
        for batch in set(batches) - existing_batches:
            lake.bronze.land(table, batch, source.extract(table).limit(0))
        return Counter(
            dict(lake.bronze.read(table, batches).groupBy("batch_id").count().collect())
        )

    counts = dict(
        zip(
            (ORDERS, ITEMS),
            run_concurrently(lake.spark, write_batches, (ORDERS, ITEMS)),
            strict=True,
        )
    )
    if mismatched_ids := [
        month.batch.batch_id
        for month in months
        if counts[ORDERS][month.batch.batch_id] != month.orders
    ]:
        raise LandingError(
            f"the source's orders changed while batches {mismatched_ids} were landing; run the backfill again"
        )

    def record_runs(table: str) -> None:
        for month in months:
            row_count = counts[table][month.batch.batch_id]
            run = lake.control.start(table, month.batch, INCREMENTAL)
            increment = Increment(PURCHASE, month.low_watermark)
            lake.control.succeed(
                run, row_count, increment, month.high_watermark, is_snapshot=False
            )

    run_concurrently(lake.spark, record_runs, (ORDERS, ITEMS))


def _build_report(lake: Lake, months: list[_MonthlyBatch]) -> DataFrame:
    runs = lake.control.history().filter(
        (F.col("status") == SUCCESS)
        & F.col("batch_id").isin([month.batch.batch_id for month in months])
    )

    def get_latest_value(column: str, table: str):
        return F.max_by(column, F.when(F.col("table_name") == table, F.col("run_id")))

    return runs.groupBy(month_label("ingestion_date").alias("month")).agg(
        get_latest_value("rows_extracted", ORDERS).alias("orders"),
        get_latest_value("rows_extracted", ITEMS).alias("items"),
        get_latest_value("low_watermark", ORDERS).alias("low_watermark"),
        get_latest_value("watermark", ORDERS).alias("high_watermark"),
    )
