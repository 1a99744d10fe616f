"""Incremental refresh of silver tables from extracted bronze batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from latewatch.schemas import PRIMARY_KEYS, SOURCE_TABLES
from latewatch.session import run_concurrently
from latewatch.silver.current import KeyedSilverTable
from latewatch.silver.keyless import KeylessSilverTable
from latewatch.sources.catalog import LakeTables
from latewatch.sources.control import Run
from latewatch.sources.lake import Lake


class NotExtracted(LookupError):
    """Raised when the run history has no successful extract of a table for the given batch."""


def refresh_silver(
    lake: Lake, batch_id: str, tables: Iterable[str] = SOURCE_TABLES
) -> LakeTables:
    """Refresh silver through ``batch_id``: snapshots overwrite their table and incremental batches are merged.

    Each table commits the list of applied batches together with its data. As a result, retries are
    idempotent, an old batch never reverts a table to an earlier state, and a failed nightly refresh
    is caught up by the next one. Only batches from successful extract runs are read.
    """
    run_concurrently(
        lake.spark,
        lambda table: refresh_table(lake, table, batch_id, PRIMARY_KEYS.get(table)),
        tables,
    )
    return LakeTables(lake)


def refresh_table(
    lake: Lake, name: str, batch_id: str, key: Sequence[str] | None
) -> None:
    """Refresh one table, merging by ``key`` or by time range if it has none. See ``refresh_silver``."""
    if not lake.control.successes(name, lambda batch, _: batch == batch_id):
        raise NotExtracted(f"{name} has not been extracted in batch {batch_id}")
    silver = lake.table("silver", name)
    notes = silver.notes()
    snapshot_id, merged_runs = notes.get("snapshot", ""), notes.get("merged", {})

    pending_runs = lake.control.successes(
        name,
        lambda batch, run_id: snapshot_id <= batch <= batch_id
        and merged_runs.get(batch) != run_id,
    )
    if not pending_runs:
        return
    pending_snapshot_ids = [run.batch_id for run in pending_runs if run.is_snapshot]
    has_changes = any(
        run.rows_extracted or run.batch_id in merged_runs for run in pending_runs
    )
    # For keyless tables, an empty lookback window means that its rows were deleted at the source.
    has_changes |= not key and any(
        run.read_from and run.read_from < run.low_watermark for run in pending_runs
    )

    # Replay a re-extracted batch together with all later batches, so that they still take precedence.
    first_batch_id = max(pending_snapshot_ids, default=pending_runs[0].batch_id)
    last_batch_id = max([batch_id, *merged_runs])
    runs = lake.control.successes(
        name, lambda batch, _: first_batch_id <= batch <= last_batch_id
    )
    if unfinished := lake.control.unfinished(name).intersection(
        run.batch_id for run in runs
    ):
        raise NotExtracted(
            f"{name} was being landed anew in batch {min(unfinished)}; extract that batch again"
        )
    if pending_snapshot_ids:
        snapshot_id, merged_runs = first_batch_id, {}
    notes = {
        "snapshot": snapshot_id,
        "merged": merged_runs | {run.batch_id: run.run_id for run in runs},
    }

    if pending_snapshot_ids or not silver.exists():
        _overwrite_table(lake, name, key, runs, notes)
    elif has_changes:
        _merge_increments(lake, name, key, runs, notes)
    else:
        silver.annotate(notes)


def _overwrite_table(
    lake: Lake, name: str, key: Sequence[str] | None, runs: list[Run], notes: dict
) -> None:
    bronze_df = lake.bronze.read(name, [run.batch for run in runs])
    if not key:
        KeylessSilverTable(lake, name).rebuild(bronze_df, runs, notes)
    elif len(runs) == 1:
        KeyedSilverTable(lake, name, key).replace(bronze_df, notes)
    else:
        KeyedSilverTable(lake, name, key).rebuild(bronze_df, notes)


def _merge_increments(
    lake: Lake, name: str, key: Sequence[str] | None, runs: list[Run], notes: dict
) -> None:
    bronze_df = lake.bronze.read(name, [run.batch for run in runs])
    if key:
        KeyedSilverTable(lake, name, key).merge(bronze_df, notes, win_ties=True)
    else:
        KeylessSilverTable(lake, name).merge(bronze_df, runs, notes)
