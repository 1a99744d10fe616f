"""The command line: one command per job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.config import Config, ConfigError
from latewatch.dashboard.scopes import ALL_YEARS
from latewatch.gold.refresh import refresh_facts
from latewatch.ingest.backfill import backfill_by_month
from latewatch.ingest.checksums import compare_tables
from latewatch.ingest.extract import ExtractError, extract_batch, time_columns
from latewatch.plans.dashboard import refresh_dashboard
from latewatch.plans.nightly import monthly_totals, run_nightly
from latewatch.plans.reports import REPORTS, publish_report
from latewatch.plans.scoring import score_open_orders, train_models
from latewatch.plans.streams import STREAMING_JOBS, NotAStream, Streams
from latewatch.plans.upkeep import audit_lake, clean_silver, refresh_item_lateness
from latewatch.quality.profile import publish_profile
from latewatch.quality.rules import quality_report
from latewatch.schemas import SOURCE_TABLES, Tables
from latewatch.session import build_session
from latewatch.silver.refresh import NotExtracted, refresh_silver
from latewatch.sources.adhoc import run_sql
from latewatch.sources.bronze import Batch
from latewatch.sources.catalog import LakeTables
from latewatch.sources.control import (
    FULL,
    INCREMENTAL,
    WATERMARK_COLUMNS,
    default_rules,
)
from latewatch.sources.increments import Source, parse_watermark
from latewatch.sources.lake import Lake

log = logging.getLogger(__name__)

# Exit codes. Wrong arguments give 2.
SUCCEEDED, FAILED, FOUND_FAULTS = 0, 1, 3

# Their messages say all there is to say, so they are shown without a traceback.
_EXPECTED_FAILURES = (
    ConfigError,
    ConnectionError,
    ExtractError,
    FileNotFoundError,
    NotAStream,
    NotExtracted,
)


class FaultsFound(Exception):
    """A check ran to its end, and the data did not pass it."""


class Commands:
    """The jobs of one installation. A method's docstring is its help text."""

    def __init__(self, spark: SparkSession, config: Config, shown_rows: int):
        self.config = config
        self.lake = Lake(spark, config.lake)
        self.shown_rows = shown_rows

    def nightly(self, batch: Batch) -> None:
        """Extract a batch, and bring silver and the gold facts up to date with it. Safe to run again."""
        config = self.config
        settings = (
            config.tables,
            config.overlaps,
            config.policy,
            config.stop_at_first_failure,
        )
        facts = run_nightly(self._source, self.lake, batch.batch_id, *settings)
        self._show(monthly_totals(facts).orderBy(F.desc("month")))

    def extract(self, batch: Batch, tables: list[str] | None, land_again: bool) -> None:
        """Extract a batch to bronze, table by table, stopping at the first failure."""
        self.lake.control.seed(default_rules())
        extract_batch(
            self._source,
            self.lake,
            batch,
            tables or self.config.tables,
            self.config.overlaps,
            land_again,
        )

    def backfill(self) -> None:
        """Land the order history in bronze as one batch per month."""
        self._show(backfill_by_month(self._source, self.lake).orderBy(F.desc("month")))

    def silver(self, batch: Batch) -> None:
        """Bring silver up to date with a landed batch."""
        refresh_silver(self.lake, batch.batch_id, self.config.tables)

    def gold(self, rebuild: bool) -> None:
        """Bring both gold facts up to date with silver, rewriting only the months that change."""
        refresh_facts(self.lake, self.config.policy, rebuild)

    def clean(self) -> None:
        """Store clean items and keyed reviews in silver, and the other rows in a quarantine."""
        self._show(clean_silver(self.lake).orderBy(F.desc("quarantined_rows")))

    def lateness(self, batch: Batch) -> None:
        """Apply one batch to the gold table of item lateness, rewriting only the months that it touches."""
        log.info(
            "rewrote %d months", len(refresh_item_lateness(self.lake, batch.batch_id))
        )

    def dashboard(self, **choices: int | str | None) -> None:
        """Store every dashboard panel and key point, from the gold facts."""
        chosen = {name: value for name, value in choices.items() if value is not None}
        refreshed = refresh_dashboard(
            self.lake, replace(self.config.selection, **chosen), key_points=True
        )
        self._show(refreshed.tables["kpi_overview"])

    def quality(self) -> None:
        """Run the quality rules over the source, and store their verdicts."""
        report = self.lake.table("quality", "verdicts").replace(
            quality_report(self._source_tables())
        )
        self._show(report.orderBy(F.desc("status"), "check_name"))
        if failed := report.filter("failed_count > 0").count():
            raise FaultsFound(f"{failed} quality rules failed")

    def profile(self) -> None:
        """Profile the source, and store every part of the profile."""
        self._show(
            publish_profile(self._source_tables(), self.lake)["counts"].orderBy(
                "table_name", "metric"
            )
        )

    def verify(self) -> None:
        """Compare silver with the source by row counts and checksums."""
        compared = compare_tables(
            self._source_tables(), LakeTables(self.lake), self.config.tables
        )
        compared = self.lake.table("quality", "checksums").replace(compared)
        self._show(compared.orderBy("table_name"))
        if differing := compared.filter("NOT is_equal").count():
            raise FaultsFound(f"{differing} silver tables differ from the source")

    def audit(self) -> None:
        """Store the orders that the lake has out of date, has missed or still holds after their deletion."""
        parts = audit_lake(self._source_tables(), self.lake)
        self._show(parts["blind_spots"])
        self._show(parts["stale_orders"].groupBy("finding").count())

    def status(self) -> None:
        """Show the control table and the latest runs of the extract."""
        self._show(self.lake.control.state())
        self._show(self.lake.control.history().orderBy(F.desc("start_time")))

    def configure(
        self, table: str, load_type: str, column: str | None, watermark: datetime | None
    ) -> None:
        """Set how the next batch extracts a table. An incremental load without a watermark starts over."""
        if load_type == FULL and (column or watermark):
            raise ConfigError("a full load goes by no watermark")
        column = column or (
            WATERMARK_COLUMNS.get(table) if load_type == INCREMENTAL else None
        )
        if load_type == INCREMENTAL and column not in (choices := time_columns(table)):
            raise ConfigError(
                f"the times that {table} can be loaded by are: {', '.join(choices) or 'none'}"
            )
        control = self.lake.control
        control.seed(default_rules())
        rule = replace(
            control.rule(table),
            load_type=load_type,
            watermark_column=column,
            updated_at=None,
        )
        control.configure(replace(rule, last_watermark=watermark and str(watermark)))
        self._show(control.state())

    def compact(self) -> None:
        """Rewrite the tables that streams have left in many small files."""
        for path in self.lake.compact():
            log.info("compacted %s", path)

    def unused(self) -> None:
        """List the data folders that no table uses any more, for a retention job. Nothing is deleted."""
        for folder in self.lake.unused_folders():
            print(folder)

    def report(self, name: str) -> None:
        """Compute one report over the lake, and store it."""
        self._show(publish_report(self.lake, name))

    def stream(self, name: str) -> None:
        """Run one streaming job over the files that have arrived since its last run."""
        self._show(
            STREAMING_JOBS[name](
                Streams(
                    self._source,
                    self.lake,
                    self.config.policy,
                    self.config.files_per_arrival,
                )
            )
        )

    def train(self, cutoff: date) -> None:
        """Fit and save both delivery models on the orders before a day, and test them on those since."""
        self._show(train_models(self.lake, cutoff))

    def score(self) -> None:
        """Predict lateness and delivery time of the open orders with the saved models."""
        self._show(score_open_orders(self.lake).orderBy(F.desc("late_probability")))

    def sql(self, text: str, values: list[tuple[str, str]], source: bool) -> None:
        """Run SQL over the lake's silver tables and gold facts, or over the source."""
        tables = (
            self._source_tables()
            if source
            else {**LakeTables(self.lake), **self.lake.published("gold")}
        )
        self._show(run_sql(self.lake.spark, tables, text, dict(values)))

    @cached_property
    def _source(self) -> Source:
        return self.config.open_source(self.lake.spark)

    def _source_tables(self) -> Tables:
        self._source.check()
        return {table: self._source.extract(table) for table in SOURCE_TABLES}

    def _show(self, rows: DataFrame) -> None:
        if self.shown_rows:
            rows.show(self.shown_rows, truncate=False)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, on ``spark`` or on a session of its own, and return the exit code."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("latewatch").setLevel(logging.INFO)
    try:
        config = Config.read(options.pop("config"))
        commands = Commands(
            spark or build_session(settings=config.spark), config, options.pop("show")
        )
        options.pop("command")(commands, **options)
    except FaultsFound as faults:
        log.warning("%s", faults)
        return FOUND_FAULTS
    except _EXPECTED_FAILURES as error:
        log.error("%s", error)
        return FAILED
    return SUCCEEDED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="latewatch", description="Delivery-risk lakehouse jobs on Apache Spark."
    )
    parser.add_argument(
        "--config",
        default="latewatch.toml",
        help="settings file (default: %(default)s)",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(command=method)
        return subparser

    batch = {
        "type": _batch,
        "help": "batch id: the time of the run, such as 20241101T020000",
    }
    command(Commands.nightly).add_argument("batch", **batch)
    extract = command(Commands.extract)
    extract.add_argument("batch", **batch)
    extract.add_argument(
        "--tables",
        nargs="+",
        choices=SOURCE_TABLES,
        metavar="TABLE",
        help="only these tables",
    )
    extract.add_argument(
        "--land-again",
        action="store_true",
        help="read tables anew that have already landed",
    )
    command(Commands.backfill)
    command(Commands.silver).add_argument("batch", **batch)
    command(Commands.gold).add_argument(
        "--rebuild", action="store_true", help="build all months anew"
    )
    command(Commands.clean)
    command(Commands.lateness).add_argument("batch", **batch)
    dashboard = command(Commands.dashboard)
    dashboard.add_argument(
        "--year", type=_year, help="a year or 'all' (default: the latest)"
    )
    dashboard.add_argument("--watchlist-limit", type=_whole_number, metavar="ITEMS")
    dashboard.add_argument("--min-seller-items", type=_whole_number, metavar="ITEMS")
    for method in (
        Commands.quality,
        Commands.profile,
        Commands.verify,
        Commands.audit,
        Commands.status,
    ):
        command(method)
    configure = command(Commands.configure)
    configure.add_argument("table", choices=SOURCE_TABLES, metavar="TABLE")
    configure.add_argument("load_type", choices=(FULL, INCREMENTAL))
    configure.add_argument(
        "--column", help="the timestamp column that tells which rows are new"
    )
    configure.add_argument(
        "--watermark", type=parse_watermark, help="take the rows after this time"
    )
    command(Commands.report).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    command(Commands.stream).add_argument(
        "name", choices=STREAMING_JOBS, metavar="NAME", help="one of: %(choices)s"
    )
    command(Commands.train).add_argument(
        "cutoff", type=date.fromisoformat, help="a day, such as 2024-03-01"
    )
    command(Commands.score)
    sql = command(Commands.sql)
    sql.add_argument("text", help="one statement, with :name where a value goes")
    sql.add_argument("values", nargs="*", type=_named_value, metavar="NAME=VALUE")
    sql.add_argument(
        "--source",
        action="store_true",
        help="query the source tables instead of the lake",
    )
    command(Commands.compact)
    command(Commands.unused)
    return parser


def _batch(text: str) -> Batch:
    try:
        return Batch.named(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a batch id such as 20241101T020000"
        ) from None


def _whole_number(text: str) -> int:
    if not (text.isascii() and text.isdigit()):
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number")
    return int(text)


def _year(text: str) -> int | str:
    return text if text == ALL_YEARS else _whole_number(text)


def _named_value(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value
