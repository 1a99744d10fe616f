"""Table lookup by name, backed by either a Parquet directory or a lake."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from latewatch.schemas import LANDED_TABLES, SOURCE_SCHEMAS, SOURCE_TABLES, Tables
from latewatch.sources.files import Folder
from latewatch.sources.lake import Lake
from latewatch.sources.parquet import ParquetSource


class LakeTables(Mapping[str, DataFrame]):
    """Mapping of a lake's silver tables (source columns only), bronze tables and control table."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def __getitem__(self, table: str) -> DataFrame:
        if table == "load_control":
            return self.lake.control.state()
        if table in LANDED_TABLES:
            return self.lake.bronze.read(LANDED_TABLES[table])
        columns = SOURCE_SCHEMAS[table].names
        return self.lake.table("silver", table).read().selectExpr(*columns)

    def __iter__(self) -> Iterator[str]:
        yield from (
            table
            for table in SOURCE_TABLES
            if self.lake.table("silver", table).exists()
        )
        yield from (
            name
            for name, table in LANDED_TABLES.items()
            if self.lake.bronze.landings(table)
        )
        yield "load_control"

    def __len__(self) -> int:
        return sum(1 for _ in self)


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open ``path`` as a lake if it has a silver layer, otherwise as a directory of ``<table>.parquet`` files."""
    if Folder(spark, path).exists("silver"):
        return LakeTables(Lake(spark, path))
    return ParquetSource(spark, path)
