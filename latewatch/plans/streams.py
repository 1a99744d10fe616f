"""Streaming jobs for a lake, each configured with its file source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from latewatch.gold.facts import PICKUPS, fact_table
from latewatch.gold.risk import DEFAULT_POLICY, RiskPolicy
from latewatch.sources.catalog import LakeTables
from latewatch.sources.increments import Source
from latewatch.sources.lake import Lake
from latewatch.sources.parquet import MAX_FILES_PER_TRIGGER, ParquetSource
from latewatch.streaming import items, monitors, orders
from latewatch.streaming.arrivals import BronzeBatchSource


class NotAStream(TypeError):
    """Raised when the source cannot be read as a file stream."""


@dataclass(frozen=True)
class Streams:
    """Each public method processes the data added since its last run and returns its output table.

    Jobs that process order versions read the verified bronze batches. Jobs that must count each row
    once read new source files instead, because overlapping extracts land the same row multiple
    times. Risk alerts use seller history as of the last gold refresh.
    """

    source: Source
    lake: Lake
    policy: RiskPolicy = DEFAULT_POLICY
    files_per_arrival: int = MAX_FILES_PER_TRIGGER

    def silver_orders(self) -> DataFrame:
        return orders.stream_bronze_to_silver(self._order_copies(), self.lake).read()

    def overdue_orders(self) -> DataFrame:
        return orders.update_overdue_orders(self._order_copies(), self.lake).read()

    def batch_quality(self) -> DataFrame:
        return monitors.update_batch_quality(
            self._order_copies(), LakeTables(self.lake)["customers"], self.lake
        ).read()

    def weekly_late_rate(self) -> DataFrame:
        return orders.update_weekly_late_rate(
            self._new_rows("shop_orders"), self.lake
        ).read()

    def daily_review_score(self) -> DataFrame:
        return monitors.update_daily_review_score(
            self._new_rows("order_reviews"), self.lake
        ).read()

    def missed_shipping_limits(self) -> DataFrame:
        joiner = items.ShippingLimitJoiner(self.lake)
        joiner.follow(self._new_rows("shop_orders"), self._new_rows("order_items"))
        return joiner.missed()

    def risk_alerts(self) -> DataFrame:
        pickups = fact_table(self.lake, PICKUPS).read()
        return items.append_risk_alerts(
            self._new_rows("order_items"), self.source, pickups, self.lake, self.policy
        ).read()

    def _order_copies(self) -> BronzeBatchSource:
        return BronzeBatchSource(self.lake, "shop_orders", self.files_per_arrival)

    def _new_rows(self, table: str) -> DataFrame:
        if not isinstance(self.source, ParquetSource):
            raise NotAStream(
                f"following new rows of {table} needs a source of Parquet files"
            )
        return self.source.stream(table, self.files_per_arrival)


STREAMING_JOBS = {
    name: job
    for name, job in vars(Streams).items()
    if callable(job) and not name.startswith("_")
}
