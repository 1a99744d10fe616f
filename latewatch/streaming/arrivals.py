"""Write streams to lake tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.session import materialize
from latewatch.sources.lake import Lake
from latewatch.sources.parquet import MAX_FILES_PER_TRIGGER
from latewatch.sources.tables import Table

LAYER = "streams"


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. After a crash, Spark replays the last one with the same batch number.

    ``revised`` holds the ids of the bronze batches in ``rows`` that arrived out of order or replace an earlier attempt.
    """

    rows: DataFrame
    number: int
    revised: frozenset[str] = frozenset()

    def store_once(
        self, table: Table, df: DataFrame, replacing: Collection = ()
    ) -> None:
        """Write ``df``, overwriting the partitions in ``replacing``, unless this micro-batch is already committed.

        The batch number is committed atomically with the data, which makes replays idempotent.
        """
        last_committed = table.notes().get("arrival", -1)
        if last_committed > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of its stream, whose checkpoint must have been lost"
            )
        if last_committed < self.number:
            clustered = (
                df.hint("rebalance", table.partition_by) if table.partition_by else df
            )
            table.replace_partitions(clustered, replacing, {"arrival": self.number})


@dataclass(frozen=True)
class BronzeBatchSource:
    """A streaming source over the verified batches of a bronze table.

    Streaming bronze files directly is unsafe: a failed extract leaves partial output, and its retry writes the same
    rows to new files. This source streams successful runs from the run history and reads the full batch for each.
    """

    lake: Lake
    table: str
    per_arrival: int = MAX_FILES_PER_TRIGGER

    def stream(self) -> DataFrame:
        return self.lake.control.stream_successes(self.table, self.per_arrival)

    def arrival(self, successful_runs: DataFrame, batch_number: int) -> MicroBatch:
        """Build a micro-batch. Bronze batches being re-ingested are skipped until their next successful run."""
        batch_ids = {
            row.batch_id for row in successful_runs.collect()
        } - self.lake.control.unfinished(self.table)
        return MicroBatch(
            self.rows(batch_ids),
            batch_number,
            frozenset(batch_ids & self.lake.control.revisions(self.table)),
        )

    def rows(self, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read the given verified batches, or all verified batches by default."""
        unfinished = self.lake.control.unfinished(self.table)
        runs = self.lake.control.successes(
            self.table, lambda batch_id, _: batch_ids is None or batch_id in batch_ids
        )
        return self.lake.bronze.read(
            self.table, [run.batch for run in runs if run.batch_id not in unfinished]
        )


# A streaming DataFrame over append-only files, or a source of verified bronze batches.
StreamSource = DataFrame | BronzeBatchSource


def process_available(
    source: StreamSource,
    lake: Lake,
    name: str,
    process_batch: Callable[[MicroBatch], object],
    mode: str = "append",
) -> None:
    """Run ``process_batch`` on all available data, checkpointing in the lake, and then stop."""
    stream, to_micro_batch = (
        (source.stream(), source.arrival)
        if isinstance(source, BronzeBatchSource)
        else (source, MicroBatch)
    )
    (
        stream.writeStream.outputMode(mode)
        .foreachBatch(
            lambda df, batch_number: process_batch(to_micro_batch(df, batch_number))
        )
        .option("checkpointLocation", lake.path("checkpoints", name))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def maintain_summary(
    source: StreamSource,
    lake: Lake,
    name: str,
    period_col: str,
    partition_expr: Column,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    summarise: Callable[[DataFrame], DataFrame],
) -> Table:
    """Maintain one summary row per ``period_col`` value for metrics that must detect duplicates across micro-batches.

    Streaming deduplication would send all duplicates of a row to one task and keep every key in the
    state store indefinitely. Instead, ``pre_aggregate`` reduces each micro-batch with a batch aggregation, and the
    result is appended to a Parquet state table partitioned by ``partition_expr``, a string derived from the period.
    ``summarise`` then reads only the affected partitions and periods. When the periods are
    bronze batches, a revised batch overwrites its existing state.
    """
    state_table = lake.table(LAYER, f"{name}_ledger", "part")
    summary_table = lake.table(LAYER, name)

    def process_batch(batch: MicroBatch) -> None:
        partials = materialize(
            pre_aggregate(batch.rows).withColumn("part", partition_expr),
            "ledger-entries",
        )
        batch.store_once(state_table, partials, replacing=batch.revised)
        partition_by_period = dict(
            partials.select(F.col(period_col).cast("string"), "part")
            .distinct()
            .collect()
        )
        partition_by_period |= {batch_id: batch_id for batch_id in batch.revised}
        is_affected = F.col(period_col).isin(list(partition_by_period))
        metrics = summarise(
            state_table.read_partitions(set(partition_by_period.values()))
            .filter(is_affected)
            .drop("part")
        )
        if summary_table.exists():
            metrics = metrics.unionByName(
                summary_table.read().filter(~is_affected)
            ).hint("rebalance")
        summary_table.replace(metrics)

    process_available(source, lake, name, process_batch)
    return summary_table
