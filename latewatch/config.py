"""Deployment configuration, loaded from a TOML file."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from datetime import timedelta
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from latewatch.dashboard.view import Selection
from latewatch.gold.risk import RiskPolicy
from latewatch.ingest.extract import check_choices
from latewatch.schemas import SOURCE_TABLES
from latewatch.sources.csv_files import CsvSource
from latewatch.sources.database import DatabaseSource
from latewatch.sources.increments import Source
from latewatch.sources.parquet import MAX_FILES_PER_TRIGGER, ParquetSource

# Allowed config keys for each source format. The first key is required.
SOURCE_SETTINGS = {
    "parquet": ("path",),
    "csv": ("path", "line_end"),
    "jdbc": ("url", "properties", "table_names", "connections", "fetch_size"),
}


class ConfigError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


@dataclass(frozen=True)
class Config:
    """Where the lake and its source are, and how the jobs are tuned. ``latewatch.example.toml`` explains each part."""

    lake: str
    source: Mapping = field(repr=False)
    tables: tuple[str, ...]
    overlaps: Mapping[str, timedelta]
    stop_at_first_failure: bool
    files_per_arrival: int
    policy: RiskPolicy
    selection: Selection
    spark: Mapping[str, str] = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> Config:
        """Load a config file. Unknown keys are rejected so that a typo cannot silently fall back to a default."""
        try:
            return cls._of(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as error:
            raise ConfigError(f"{path}: {error}") from error

    def open_source(self, spark: SparkSession) -> Source:
        """Create the configured source, expanding ``${NAME}`` environment variables in the JDBC URL and properties."""
        settings = dict(self.source)
        source_format = settings.pop("format")
        if source_format != "jdbc":
            return (CsvSource if source_format == "csv" else ParquetSource)(
                spark, **settings
            )
        properties = {
            name: _expand_env_vars(value)
            for name, value in settings.pop("properties", {}).items()
        }
        return DatabaseSource(
            spark, _expand_env_vars(settings.pop("url")), properties, **settings
        )

    @classmethod
    def _of(cls, settings: dict) -> Config:
        sections = ("source", "extract", "streams", "risk", "dashboard", "spark")
        _validate_keys(settings, "the file", ("lake", *sections), required="lake")
        source, extract, streams, risk, dashboard, spark = (
            settings.get(name, {}) for name in sections
        )

        source = {"format": "parquet", **source}
        _validate_keys([source["format"]], "source.format", SOURCE_SETTINGS)
        allowed_keys = SOURCE_SETTINGS[source["format"]]
        _validate_keys(
            source, "[source]", ("format", *allowed_keys), required=allowed_keys[0]
        )

        _validate_keys(
            extract, "[extract]", ("tables", "overlap_days", "stop_at_first_failure")
        )
        tables = tuple(extract.get("tables", SOURCE_TABLES))
        overlaps = {
            table: timedelta(days=days)
            for table, days in extract.get("overlap_days", {}).items()
        }
        check_choices(tables, overlaps)
        if type(fail_fast := extract.get("stop_at_first_failure", False)) is not bool:
            raise ValueError("stop_at_first_failure must be true or false")

        _validate_keys(streams, "[streams]", ("files_per_arrival",))
        files_per_trigger = streams.get("files_per_arrival", MAX_FILES_PER_TRIGGER)
        if type(files_per_trigger) is not int or files_per_trigger < 1:
            raise ValueError("files_per_arrival must be a whole number above 0")

        _validate_keys(risk, "[risk]", (setting.name for setting in fields(RiskPolicy)))
        _validate_keys(
            dashboard, "[dashboard]", (setting.name for setting in fields(Selection))
        )
        policy = RiskPolicy(**risk)
        selection = Selection(**dashboard)
        return cls(
            settings["lake"],
            source,
            tables,
            overlaps,
            fail_fast,
            files_per_trigger,
            policy,
            selection,
            spark,
        )


def _validate_keys(
    keys: Iterable[str],
    section: str,
    allowed_keys: Iterable[str],
    required: str | None = None,
) -> None:
    allowed_keys = list(allowed_keys)
    if unknown_keys := [key for key in keys if key not in allowed_keys]:
        raise ValueError(
            f"{section} has {unknown_keys[0]!r}, which is none of: {', '.join(allowed_keys)}"
        )
    if required and required not in keys:
        raise ValueError(f"{section} lacks {required!r}")


def _expand_env_vars(value: object) -> str:
    try:
        return Template(str(value)).substitute(os.environ)
    except KeyError as error:
        raise ConfigError(f"environment variable {error} is not set") from None
