"""Merge, upsert and diff operations for lake tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.operators.copies import row_hash
from latewatch.operators.joins import prefilter_by_keys, split_by_keys
from latewatch.schemas import LANDING_COLUMNS
from latewatch.session import materialize
from latewatch.sources.tables import Table

# Net change in a row's occurrence count: positive for inserts, negative for deletes.
CHANGE_COLUMN = "_change"
# The partition that currently contains the row for a key.
CURRENT_PARTITION_COLUMN = "_held_in"

# Skip rebalancing if a write yields at most FILES_PER_PARTITION files per partition, plus one per ROWS_PER_FILE rows.
FILES_PER_PARTITION, ROWS_PER_FILE = 8, 20_000
# Number of hash buckets for the initial checksum comparison of two snapshots.
CHECKSUM_BUCKETS = 4096


def replace_clustered(
    table: Table, rows: DataFrame, notes: Mapping | None = None
) -> DataFrame:
    """Overwrite a partitioned table, rebalancing to avoid small files and split large partitions across tasks."""
    return table.replace(rows.hint("rebalance", table.partition_by), notes)


def replace_from_files(
    table: Table, stored: DataFrame, notes: Mapping | None = None
) -> DataFrame:
    """Overwrite a partitioned table from a file scan, shuffling only if needed to avoid many small files."""
    write_fn = (
        replace_clustered
        if _would_write_small_files(stored, table.partition_by)
        else Table.replace
    )
    return write_fn(table, stored, notes)


def merge_newer(
    table: Table,
    source_df: DataFrame,
    key_columns: Sequence[str],
    newer_by: Sequence[str] = LANDING_COLUMNS,
    notes: Mapping | None = None,
    win_ties: bool = False,
) -> set[str | None]:
    """Merge one row per key into a table partitioned by a string column, and return the partitions written.

    A row is upserted if its key is new or its ``newer_by`` values are greater than the target row's,
    so repeating a merge or merging an older batch writes no rows. ``win_ties`` also updates rows
    with equal values, for reprocessed batches.

    Only the target's key and ``newer_by`` columns are scanned in full. Affected partitions are
    rewritten in one atomic commit; a row whose partition value changes is removed from its old partition.
    """
    if not table.exists():
        replace_clustered(table, source_df, notes)
        return table.partitions()

    partition_column = table.partition_by
    source_df = materialize(source_df, "incoming")
    target_df = table.read().select(
        *key_columns,
        F.struct(*newer_by).alias("_held"),
        F.col(partition_column).alias(CURRENT_PARTITION_COLUMN),
    )
    source_version = F.struct(*newer_by)
    is_new = F.col("_held").isNull()
    is_newer = (
        source_version >= F.col("_held")
        if win_ties
        else source_version > F.col("_held")
    )
    upserts_df = (
        source_df.join(
            prefilter_by_keys(target_df, source_df, *key_columns),
            list(key_columns),
            "left",
        )
        .filter(is_new | is_newer)
        .select(
            *source_df.columns,
            F.when(is_new, F.col(partition_column))
            .otherwise(F.col(CURRENT_PARTITION_COLUMN))
            .alias(CURRENT_PARTITION_COLUMN),
        )
    )
    return upsert(table, materialize(upserts_df, "merge"), key_columns, notes)


def upsert(
    table: Table,
    upserts_df: DataFrame,
    key_columns: Sequence[str],
    notes: Mapping | None = None,
) -> set[str | None]:
    """Upsert materialized rows by key and return the partitions written.

    ``CURRENT_PARTITION_COLUMN`` must hold the key's current partition, or the row's own partition for a new key.
    """
    affected_partitions = distinct_values(
        upserts_df.select(
            F.explode(F.array(table.partition_by, CURRENT_PARTITION_COLUMN))
        )
    )
    _rewrite_partitions(
        table,
        affected_partitions,
        upserts_df.select(*key_columns),
        upserts_df.drop(CURRENT_PARTITION_COLUMN),
        notes,
    )
    return affected_partitions


def replace_rows(
    table: Table, old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Replace the rows of ``old_df`` with ``new_df`` in a partitioned table, and return their ``difference``.

    Only partitions with changed rows are rewritten.
    """
    changes_df = materialize(difference(old_df, new_df), "changes")
    affected_partitions = distinct_values(changes_df.select(table.partition_by))
    _rewrite_partitions(
        table,
        affected_partitions,
        changes_df.select(*key_columns),
        changes_df.filter(F.col(CHANGE_COLUMN) > 0).drop(CHANGE_COLUMN),
    )
    return changes_df


def difference(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with the net change in ``CHANGE_COLUMN``. Nulls compare equal."""
    signed_df = before_df.withColumn(CHANGE_COLUMN, F.lit(-1)).unionByName(
        after_df.withColumn(CHANGE_COLUMN, F.lit(1))
    )
    return (
        signed_df.groupBy(*before_df.columns)
        .agg(F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN))
        .filter(F.col(CHANGE_COLUMN) != 0)
    )


def diff_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the ``difference`` of two large, mostly identical snapshots. Each is scanned up to three times.

    Checksums identify the changed buckets. Within those, a 64-bit hash per row is shuffled, and full rows are
    shuffled only if their hash counts differ. A change is missed only if the hashes of changed rows cancel out.
    """
    if before_df.dtypes != after_df.dtypes:
        return difference(before_df, after_df)
    hash_columns = {
        "_hash": row_hash(before_df.columns),
        "_share": F.pmod(row_hash(before_df.columns), F.lit(CHECKSUM_BUCKETS)),
    }
    hashed_before_df = before_df.withColumns(hash_columns)
    hashed_after_df = after_df.withColumns(hash_columns)

    decimal_hash = F.col("_hash").cast("decimal(28,0)")
    signed_df = hashed_before_df.select("_share", (-decimal_hash).alias("_sum")).union(
        hashed_after_df.select("_share", decimal_hash)
    )
    changed_buckets_df = (
        signed_df.groupBy("_share").agg(F.sum("_sum").alias("_sum")).filter("_sum != 0")
    )
    changed_buckets_df = materialize(
        changed_buckets_df.select("_share"), "changed-shares"
    )
    if changed_buckets_df.isEmpty():
        return difference(before_df.limit(0), after_df.limit(0))

    changed_hashes_df = difference(
        *(
            prefilter_by_keys(df, changed_buckets_df, "_share").select("_hash")
            for df in (hashed_before_df, hashed_after_df)
        )
    )
    changed_hashes_df = materialize(changed_hashes_df.select("_hash"), "changed-hashes")
    return difference(
        *(
            prefilter_by_keys(df, changed_hashes_df, "_hash").drop(*hash_columns)
            for df in (hashed_before_df, hashed_after_df)
        )
    )


def distinct_values(df: DataFrame) -> set:
    """Collect the distinct values of a single-column DataFrame of partitions or periods."""
    return {value for (value,) in df.distinct().collect()}


def _rewrite_partitions(
    table: Table,
    affected_partitions: set,
    delete_keys_df: DataFrame,
    inserts_df: DataFrame,
    notes: Mapping | None = None,
) -> None:
    """Apply deletes and inserts. Unaffected rows are copied without a shuffle unless small files have accumulated."""
    if affected_partitions:
        target_df = table.read_partitions(affected_partitions)
        partition_column = table.partition_by
        candidates_df, unaffected_df = split_by_keys(
            target_df, delete_keys_df, *delete_keys_df.columns
        )
        updated_df = candidates_df.join(
            delete_keys_df, delete_keys_df.columns, "left_anti"
        ).unionByName(inserts_df)
        if _would_write_small_files(target_df, partition_column):
            merged_df = unaffected_df.unionByName(updated_df).hint(
                "rebalance", partition_column
            )
        else:
            merged_df = unaffected_df.unionByName(
                updated_df.hint("rebalance", partition_column)
            )
        table.replace_partitions(merged_df, affected_partitions, notes)
    elif notes:
        table.annotate(notes)


def _would_write_small_files(stored: DataFrame, partition_column: str) -> bool:
    """Return whether a partitioned write of this scan would produce many small files without a shuffle."""
    rows_per_file_df = (
        stored.select(partition_column, F.spark_partition_id().alias("_task"))
        .groupBy(partition_column, "_task")
        .count()
    )
    excess_file_count = (
        F.count("*") - FILES_PER_PARTITION - F.sum("count") / ROWS_PER_FILE
    )
    return bool(
        rows_per_file_df.groupBy(partition_column)
        .agg(excess_file_count.alias("_surplus"))
        .agg(F.sum("_surplus") > 0)
        .first()[0]
    )
