"""Silver tables that have no primary key and are merged by time range instead."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.schemas import TIMESTAMP_NTZ
from latewatch.sources.control import Run
from latewatch.sources.lake import Lake


class KeylessSilverTable:
    """Silver table for a source table without a primary key, partitioned by batch ID.

    A re-extracted row is indistinguishable from a duplicate in the source. However, each extract
    is complete from its start time onward, so it supersedes rows from earlier batches at or
    after that time.
    """

    def __init__(self, lake: Lake, name: str):
        self.table = lake.table("silver", name, "batch_id")

    def rebuild(
        self, bronze_df: DataFrame, runs: Sequence[Run], notes: Mapping | None = None
    ) -> None:
        """Overwrite the table with the rows ingested by ``runs``, which must be ordered oldest first."""
        self.table.replace(bronze_df.filter(~_is_superseded(runs)), notes)

    def merge(
        self, bronze_df: DataFrame, runs: Sequence[Run], notes: Mapping | None = None
    ) -> None:
        """Merge the rows ingested by ``runs``, which must extend through the table's latest batch."""
        is_superseded = _is_superseded(runs)
        superseded_df = self.table.read().filter(
            (F.col("batch_id") < runs[0].batch_id) & is_superseded
        )
        affected_batch_ids = {
            row.batch_id
            for row in superseded_df.select("batch_id").distinct().collect()
        }
        merged_df = (
            self.table.read_partitions(affected_batch_ids)
            .unionByName(bronze_df)
            .filter(~is_superseded)
        )
        self.table.replace_partitions(
            merged_df, affected_batch_ids | {run.batch_id for run in runs}, notes
        )


def _is_superseded(runs: Sequence[Run]) -> Column:
    """Return a non-null predicate: true if a later batch in ``runs`` starts at or before the row's timestamp."""
    incremental_runs = [run for run in runs if run.read_from]
    if not incremental_runs:
        return F.lit(False)
    min_starts = list(
        accumulate((run.read_from for run in reversed(incremental_runs)), min)
    )[::-1]
    # A batch's cutoff is the earliest start of any later run. Batches before the first run use the overall minimum.
    cutoffs = F.map_from_arrays(
        F.lit([run.batch_id for run in incremental_runs]),
        F.lit([*min_starts[1:], None]),
    )
    is_earlier_batch = F.col("batch_id") < incremental_runs[0].batch_id
    cutoff = (
        F.when(is_earlier_batch, min_starts[0])
        .otherwise(cutoffs[F.col("batch_id")])
        .cast(TIMESTAMP_NTZ)
    )
    return F.coalesce(
        F.col(incremental_runs[-1].watermark_column) >= cutoff, F.lit(False)
    )
