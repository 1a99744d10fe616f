"""Silver tables that hold the latest ingested record for each key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import month_label
from latewatch.operators.copies import get_latest_per_key
from latewatch.operators.joins import matching, prefilter_by_keys
from latewatch.schemas import PRIMARY_KEYS, LANDING_COLUMNS, PURCHASE
from latewatch.session import materialize
from latewatch.sources.lake import Lake
from latewatch.sources.merge import (
    CURRENT_PARTITION_COLUMN,
    merge_newer,
    replace_clustered,
    replace_from_files,
    replace_rows,
    upsert,
)
from latewatch.sources.tables import Table

MONTH = "month"

# Timestamp column used to partition each table by month. Inserts and updates mostly affect recent months.
PARTITION_TIME_COLUMNS = {"shop_orders": PURCHASE, "order_items": "shipping_limit_date"}


class KeyedSilverTable:
    """Silver table for a keyed source table. A newer record replaces the entire row; nulls are not coalesced."""

    def __init__(self, lake: Lake, name: str, key: Sequence[str] | None = None):
        self.name = name
        self.key = list(key or PRIMARY_KEYS[name])
        self.table = lake.table("silver", name, MONTH)

    def read(self) -> DataFrame:
        return self.table.read().drop(MONTH)

    def replace(self, rows: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Overwrite the table with rows that are already deduplicated by key."""
        write = (
            replace_from_files if self.name in PARTITION_TIME_COLUMNS else Table.replace
        )
        return write(self.table, self._with_month(rows), notes).drop(MONTH)

    def rebuild(self, bronze_df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Overwrite the table with the latest record per key in ``bronze_df``."""
        write = (
            replace_clustered if self.name in PARTITION_TIME_COLUMNS else Table.replace
        )
        return write(self.table, self._with_month(self.newest(bronze_df)), notes).drop(
            MONTH
        )

    def merge(
        self, bronze_df: DataFrame, notes: Mapping | None = None, win_ties: bool = False
    ) -> None:
        """Upsert: insert new keys and update those with a newer record. Nothing is deleted."""
        merge_newer(
            self.table,
            self._with_month(self.newest(bronze_df)),
            self.key,
            notes=notes,
            win_ties=win_ties,
        )

    def merge_with_actions(self, bronze_df: DataFrame) -> DataFrame:
        """Upsert ``bronze_df`` into the table and return the merge action for each incoming key.

        The ``action`` is ``inserted`` if the key is new and ``untouched`` if the existing record is at
        least as recent. Otherwise it is ``updated`` if any value differs and ``unchanged`` if none does.
        """
        values = F.struct(
            *(
                name
                for name in bronze_df.columns
                if name not in (*self.key, *LANDING_COLUMNS)
            )
        )
        target_df = self.table.read().select(
            *self.key,
            values.alias("_values"),
            F.struct(*LANDING_COLUMNS).alias("_landing"),
            F.col(MONTH).alias(CURRENT_PARTITION_COLUMN),
        )
        is_new = F.col("_landing").isNull()
        action = (
            F.when(is_new, "inserted")
            .when(F.col("_landing") >= F.struct(*LANDING_COLUMNS), "untouched")
            .when(F.col("_values") == values, "unchanged")
            .otherwise("updated")
        )
        joined_df = self._with_month(self.newest(bronze_df)).join(
            prefilter_by_keys(target_df, bronze_df, *self.key), self.key, "left"
        )
        current_partition = F.when(is_new, F.col(MONTH)).otherwise(
            F.col(CURRENT_PARTITION_COLUMN)
        )
        joined_df = joined_df.withColumns(
            {"action": action, CURRENT_PARTITION_COLUMN: current_partition}
        )
        joined_df = materialize(joined_df.drop("_values", "_landing"), "merge")
        upsert(
            self.table,
            joined_df.filter("action != 'untouched'").drop("action"),
            self.key,
        )
        return joined_df.select(*self.key, "action")

    def withdraw(self, rows: DataFrame, history_df: DataFrame | None = None) -> None:
        """Delete ``rows`` from the table, restoring each key's latest record from ``history_df`` if it has one."""
        rows = materialize(rows, "withdrawn")
        fallback_df = (
            rows.limit(0)
            if history_df is None
            else self.newest(matching(history_df, rows, *self.key))
        )
        replace_rows(
            self.table, self._with_month(rows), self._with_month(fallback_df), self.key
        )

    def newest(self, bronze_df: DataFrame) -> DataFrame:
        return get_latest_per_key(bronze_df, self.key, LANDING_COLUMNS)

    def _with_month(self, rows: DataFrame) -> DataFrame:
        if self.name not in PARTITION_TIME_COLUMNS:
            return rows.withColumn(MONTH, F.lit(None).cast("string"))
        return rows.withColumn(MONTH, month_label(PARTITION_TIME_COLUMNS[self.name]))


def split_latest_batch(bronze_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(earlier batches, latest batch)`` by the maximum batch ID."""
    is_latest = F.col("batch_id") == F.lit(
        bronze_df.agg(F.max("batch_id")).first()[0]
    ).cast("string")
    return bronze_df.filter(~is_latest), bronze_df.filter(is_latest)
