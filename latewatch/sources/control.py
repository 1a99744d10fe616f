"""Control table and run history for source extraction."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import asdict, astuple, dataclass, replace
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.operators.copies import get_latest_per_key
from latewatch.schemas import (
    BIGINT,
    TIMESTAMP_NTZ,
    DATE,
    PURCHASE,
    SCHEMAS,
    SOURCE_TABLES,
    TEXT,
    build_schema,
)
from latewatch.session import create_local_df
from latewatch.sources.bronze import Batch
from latewatch.sources.files import Folder
from latewatch.sources.increments import Increment, parse_watermark

FULL, INCREMENTAL = "full", "incremental"
CONFIGURED = "CONFIGURED"
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Watermark column for each table that is extracted incrementally by default.
WATERMARK_COLUMNS = {
    "shop_orders": PURCHASE,
    "order_items": PURCHASE,
    "order_reviews": "review_creation_date",
}

RUN_HISTORY = build_schema(
    table_name=TEXT,
    run_id=BIGINT,
    batch_id=TEXT,
    ingestion_date=DATE,
    load_type=TEXT,
    status=TEXT,
    start_time=TIMESTAMP_NTZ,
    end_time=TIMESTAMP_NTZ,
    rows_extracted=BIGINT,
    low_watermark=TIMESTAMP_NTZ,
    watermark=TIMESTAMP_NTZ,
    error_message=TEXT,
)


@dataclass(frozen=True)
class LoadRule:
    """A control table row holding a table's load configuration and progress."""

    table_name: str
    load_type: str | None
    watermark_column: str | None = None
    last_watermark: str | None = None
    last_batch_id: str | None = None
    last_run_time: str | None = None
    updated_at: str | None = None


@dataclass(frozen=True)
class Run:
    """A single extraction attempt for a table. ``run_id`` increases monotonically per table.

    The landed batch is a full snapshot if ``is_snapshot``, otherwise the rows with
    ``watermark_column >= read_from``. ``read_from`` is just after ``low_watermark``, or
    ``low_watermark`` minus the overlap if one is set.
    """

    table_name: str
    run_id: int
    batch_id: str
    ingestion_date: str
    load_type: str | None
    status: str
    start_time: str
    end_time: str | None = None
    rows_extracted: int | None = None
    watermark_column: str | None = None
    read_from: str | None = None
    low_watermark: str | None = None
    watermark: str | None = None
    is_snapshot: bool = False
    error_message: str | None = None

    @property
    def batch(self) -> Batch:
        return Batch(self.batch_id, date.fromisoformat(self.ingestion_date))


class _JournalEntry(NamedTuple):
    name: str
    position: int
    status: str
    run_id: int
    batch_id: str


def default_rules() -> list[LoadRule]:
    """Return the initial load rules for a new lake, with no watermarks set."""
    return [
        LoadRule(
            table,
            INCREMENTAL if table in WATERMARK_COLUMNS else FULL,
            WATERMARK_COLUMNS.get(table),
        )
        for table in SOURCE_TABLES
    ]


def parse_load_rules(control_df: DataFrame) -> dict[str, LoadRule]:
    """Collect the source tables' load rules (at most nine rows) from an external control table."""
    string_columns = [
        F.col(name).cast("string") for name in SCHEMAS["load_control"].names
    ]
    rows = (
        control_df.filter(F.col("table_name").isin(*SOURCE_TABLES))
        .select(*string_columns)
        .collect()
    )
    return {row[0]: LoadRule(*row) for row in rows}


class LoadControl:
    """An append-only journal per table that backs both the control table and the run history.

    A successful run and its new watermark are written as one record, so they commit atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def seed(self, rules: Iterable[LoadRule]) -> None:
        """Add load rules for tables that are not configured yet."""
        for rule in rules:
            if self.rule(rule.table_name) is None:
                self.configure(rule)

    def configure(self, rule: LoadRule) -> None:
        """Set a table's load rule, for example to change its load type or reset its watermark."""
        self._append(
            rule.table_name,
            CONFIGURED,
            rule=replace(rule, updated_at=rule.updated_at or _now()),
        )

    def rule(self, table: str) -> LoadRule | None:
        entries = [
            entry
            for entry in self._entries(table)
            if entry.status in (CONFIGURED, SUCCESS)
        ]
        return LoadRule(**self._read(table, entries[-1])["rule"]) if entries else None

    def successes(
        self,
        table: str,
        predicate: Callable[[str, int], bool] = lambda batch_id, run_id: True,
    ) -> list[Run]:
        """Return the latest successful run of each batch, filtered by ``predicate``, oldest batch first."""
        latest_by_batch = {
            entry.batch_id: entry
            for entry in self._entries(table)
            if entry.status == SUCCESS
        }
        matching_entries = [
            entry
            for _, entry in sorted(latest_by_batch.items())
            if predicate(entry.batch_id, entry.run_id)
        ]
        return [Run(**self._read(table, entry)["run"]) for entry in matching_entries]

    def unfinished(self, table: str) -> set[str]:
        """Return the IDs of batches whose latest attempt has not succeeded, so their data may be incomplete."""
        status_by_batch = {
            entry.batch_id: entry.status for entry in self._entries(table)
        }
        return {
            batch_id
            for batch_id, status in status_by_batch.items()
            if status in (RUNNING, FAILED)
        }

    def revisions(self, table: str) -> set[str]:
        """Return the IDs of batches that succeeded more than once or out of order."""
        revised_batch_ids, max_batch_id = set(), ""
        for batch_id in (
            entry.batch_id for entry in self._entries(table) if entry.status == SUCCESS
        ):
            if batch_id <= max_batch_id:
                revised_batch_ids.add(batch_id)
            max_batch_id = max(max_batch_id, batch_id)
        return revised_batch_ids

    def stream_successes(self, table: str, max_runs_per_trigger: int) -> DataFrame:
        """Return a streaming DataFrame with the ``batch_id`` of each successful run of a table."""
        reader = self.spark.readStream.schema(
            build_schema(run=build_schema(batch_id=TEXT))
        )
        reader = reader.options(
            pathGlobFilter=f"*.{SUCCESS}.*.json",
            maxFilesPerTrigger=max_runs_per_trigger,
        )
        return reader.json(f"{self._folder.path}/{table}").select("run.batch_id")

    def start(self, table: str, batch: Batch, load_type: str | None) -> Run:
        run_id = self._next_position(table)
        run = Run(
            table,
            run_id,
            batch.batch_id,
            batch.ingestion_date.isoformat(),
            load_type,
            RUNNING,
            _now(),
        )
        self._append(table, RUNNING, run=run)
        return run

    def succeed(
        self,
        run: Run,
        rows: int,
        increment: Increment | None,
        watermark: datetime | None,
        is_snapshot: bool,
    ) -> Run:
        """Record a verified incremental or full load as successful. The stored watermark never decreases."""
        run = replace(
            run,
            status=SUCCESS,
            end_time=_now(),
            rows_extracted=rows,
            is_snapshot=is_snapshot,
        )
        rule = replace(
            self.rule(run.table_name),
            last_run_time=run.end_time,
            updated_at=run.end_time,
        )
        rule = replace(rule, last_batch_id=max(run.batch_id, rule.last_batch_id or ""))
        if increment:
            run = replace(
                run,
                watermark_column=increment.column,
                read_from=_format_timestamp(increment.start),
                low_watermark=_format_timestamp(increment.watermark),
                watermark=_format_timestamp(watermark),
            )
        if watermark:
            high_watermark = max(
                watermark, parse_watermark(rule.last_watermark) or watermark
            )
            rule = replace(rule, last_watermark=_format_timestamp(high_watermark))
        self._append(run.table_name, SUCCESS, run=run, rule=rule)
        return run

    def fail(self, run: Run, message: str) -> Run:
        run = replace(run, status=FAILED, end_time=_now(), error_message=message)
        self._append(run.table_name, FAILED, run=run)
        return run

    def state(self) -> DataFrame:
        """Return the current control table."""
        schema = SCHEMAS["load_control"]
        rules = [astuple(rule) for rule in map(self.rule, SOURCE_TABLES) if rule]
        string_df = create_local_df(
            self.spark, rules, build_schema(**dict.fromkeys(schema.names, TEXT))
        )
        return string_df.select(
            *(F.col(column.name).cast(column.dataType) for column in schema)
        )

    def history(self) -> DataFrame:
        """Return the latest record for each run. A run that crashed stays ``RUNNING``."""
        if not self._folder.names():
            return create_local_df(self.spark, [], RUN_HISTORY)
        reader = self.spark.read.schema(build_schema(run=RUN_HISTORY)).option(
            "recursiveFileLookup", True
        )
        runs_df = (
            reader.json(self._folder.path, mode="FAILFAST")
            .filter("run IS NOT NULL")
            .select("run.*")
        )
        return get_latest_per_key(runs_df, ["table_name", "run_id"], ["end_time"])

    def _entries(self, table: str) -> list[_JournalEntry]:
        fields = ((name, *name.split(".")[:4]) for name in self._folder.names(table))
        return [
            _JournalEntry(name, int(position), status, int(run_id), batch_id)
            for name, position, status, run_id, batch_id in fields
        ]

    def _next_position(self, table: str) -> int:
        return max((entry.position for entry in self._entries(table)), default=0) + 1

    def _read(self, table: str, entry: _JournalEntry) -> dict:
        return self._folder.read_record(f"{table}/{entry.name}")

    def _append(
        self,
        table: str,
        status: str,
        run: Run | None = None,
        rule: LoadRule | None = None,
    ) -> None:
        """Append a journal record. The file name encodes the lookup fields, so lookups open only matching files."""
        run_id, batch_id = (run.run_id, run.batch_id) if run else (0, "none")
        name = f"{table}/{self._next_position(table):08d}.{status}.{run_id}.{batch_id}.json"
        self._folder.create_record(
            name, {"run": run and asdict(run), "rule": rule and asdict(rule)}
        )


def _now() -> str:
    return _format_timestamp(datetime.now(UTC).replace(tzinfo=None))


def _format_timestamp(timestamp: datetime | None) -> str | None:
    return timestamp and timestamp.isoformat(sep=" ")
