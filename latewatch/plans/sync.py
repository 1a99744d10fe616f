"""Incrementally sync a silver table from a source that has a last-modified timestamp.

A watermark on purchase time misses updates to older orders. A watermark on last-modified time captures them without an
overlap window. Hard deletes leave no timestamp, so they are detected by comparing keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from latewatch.ingest.extract import extract_table
from latewatch.operators.joins import matching
from latewatch.schemas import TIMESTAMP_NTZ, Tables
from latewatch.session import materialize
from latewatch.silver.current import KeyedSilverTable
from latewatch.silver.refresh import refresh_table
from latewatch.sources.bronze import Batch
from latewatch.sources.control import INCREMENTAL, LoadRule
from latewatch.sources.increments import Increment
from latewatch.sources.lake import Lake


def sync_table(
    source: Tables,
    lake: Lake,
    table: str,
    key: Sequence[str],
    watermark_column: str,
    batch_id: str,
) -> DataFrame:
    """Extract rows past the watermark, upsert them into silver, remove deleted keys, and return the silver table.

    The source table may have any schema but must not change while it is read. The first batch, and the first after
    ``watermark_column`` changes, is a full load. Later batches skip rows with a null timestamp. Source and silver are
    compared by key only, and only the affected month partitions are rewritten. Rerunning a batch is safe.
    """
    source_df = source[table]
    if dict(source_df.dtypes).get(watermark_column) != TIMESTAMP_NTZ.simpleString():
        raise ValueError(
            f"{watermark_column!r} is not a {TIMESTAMP_NTZ.simpleString()} column of {table}"
        )
    if not key or not set(key) <= set(source_df.columns):
        raise ValueError(f"the key {key!r} is not among the columns of {table}")
    batch = Batch.named(batch_id)
    lake = Lake(lake.spark, lake.root, {table: source_df.schema})
    rule = lake.control.rule(table)
    if rule is None or (rule.load_type, rule.watermark_column) != (
        INCREMENTAL,
        watermark_column,
    ):
        lake.control.configure(LoadRule(table, INCREMENTAL, watermark_column))

    extract_table(
        _SnapshotSource(source_df),
        lake,
        table,
        batch,
        column_of=lambda _, load_rule: load_rule.watermark_column,
    )
    refresh_table(lake, table, batch_id, key)
    silver = KeyedSilverTable(lake, table, key)
    deleted_keys = materialize(
        silver.read().select(*key).join(source_df, list(key), "left_anti"),
        "deleted-keys",
    )
    if deleted_keys.count():
        silver.withdraw(matching(silver.read(), deleted_keys, *key))
    return silver.read()


@dataclass(frozen=True)
class _SnapshotSource:
    """Adapter that exposes a snapshot of a single table as an extract source."""

    rows: DataFrame

    def extract(self, table: str, increment: Increment) -> DataFrame:
        return self.rows.filter(increment.condition())

    def ceiling(self, table: str, column: str) -> None:
        """Return no upper bound, since every task reads the same snapshot."""

    def redact(self, message: str) -> str:
        return message
