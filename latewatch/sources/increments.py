"""Incremental extraction based on a timestamp column and a high watermark."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame

# Child table -> (parent table, join key). Items have no purchase timestamp, so they use their order's.
PARENT_TABLES = {"order_items": ("shop_orders", "order_id")}


_SPARK_TIMESTAMP_TEMPLATE = "TIMESTAMP_NTZ '{}'"


@dataclass(frozen=True)
class Increment:
    """The rows strictly after a watermark, or all rows (including null timestamps) if no watermark is set.

    A strict watermark misses late-arriving and updated rows. ``overlap`` adds a lookback window,
    so the increment starts at ``watermark - overlap``, inclusive. ``ceiling`` is the inclusive
    upper bound; rows after it are deferred to a later batch.
    """

    column: str
    watermark: datetime | None
    overlap: timedelta = timedelta(0)
    ceiling: datetime | None = None

    @property
    def start(self) -> datetime | None:
        """The inclusive lower bound of the increment, or ``None`` if it has none."""
        return self.watermark and self.watermark + (
            -self.overlap or timedelta.resolution
        )

    def is_new(self, timestamp_template: str = _SPARK_TIMESTAMP_TEMPLATE) -> str:
        """Return the SQL predicate for an increment with a watermark. ``timestamp_template`` formats its literals."""
        start_literal = timestamp_template.format(self.watermark - self.overlap)
        start_predicate = (
            f"{self.column} {'>=' if self.overlap else '>'} {start_literal}"
        )
        return (
            f"{start_predicate} AND NOT ({self.is_later(timestamp_template)})"
            if self.ceiling
            else start_predicate
        )

    def is_later(self, timestamp_template: str = _SPARK_TIMESTAMP_TEMPLATE) -> str:
        """Return the SQL predicate for rows after the upper bound."""
        return f"{self.column} > {timestamp_template.format(self.ceiling)}"

    def condition(self, timestamp_template: str = _SPARK_TIMESTAMP_TEMPLATE) -> str:
        """Return the SQL predicate, with or without a watermark, for a table that has the timestamp column."""
        if self.watermark:
            return self.is_new(timestamp_template)
        return (
            f"{self.column} IS NULL OR NOT ({self.is_later(timestamp_template)})"
            if self.ceiling
            else "1 = 1"
        )


class Source(Protocol):
    """Interface for extracting the nine source tables from a source system."""

    def check(self) -> None:
        """Raise if the source cannot be reached."""

    def extract(self, table: str, increment: Increment | None = None) -> DataFrame:
        """Read a table with its declared schema, filtered to ``increment`` if given."""

    def ceiling(self, table: str, column: str) -> datetime | None:
        """Return the upper bound for an extraction starting now, or ``None`` if reads see a consistent snapshot."""

    def redact(self, message: str) -> str:
        """Remove sensitive values from a message so it is safe to store or log."""


def parse_watermark(text: str | None) -> datetime | None:
    """Parse a stored watermark as a naive datetime. Return ``None`` if it is null or empty."""
    if not text:
        return None
    try:
        return datetime.fromisoformat(text.strip()).replace(tzinfo=None)
    except ValueError:
        raise ValueError(f"watermark {text!r} is not a timestamp") from None
