"""Folder layout of the data lake."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latewatch.schemas import SOURCE_SCHEMAS, Tables
from latewatch.session import run_concurrently, scratch_path
from latewatch.sources.bronze import Bronze
from latewatch.sources.control import LoadControl
from latewatch.sources.files import Folder
from latewatch.sources.tables import Table


class Lake:
    """The bronze layer, load control and all downstream layers under one root folder.

    ``schemas`` declares the tables that may land in bronze.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType] = SOURCE_SCHEMAS,
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self.bronze = Bronze(spark, self.path("bronze"), schemas)
        self.control = LoadControl(spark, self.path("control"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch space."""
        return cls(spark, scratch_path(spark, "lake"))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def has_layer(self, layer: str) -> bool:
        return self._folder.exists(layer)

    def table(self, layer: str, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path(layer, name), partition_by)

    def publish(self, layer: str, tables: Tables) -> dict[str, DataFrame]:
        """Overwrite tables concurrently, release them atomically and return the written DataFrames."""
        written_dfs = run_concurrently(
            self.spark,
            lambda name: self.table(layer, name).replace(tables[name]),
            tables,
        )
        self.release(layer, tables)
        return dict(zip(tables, written_dfs, strict=True))

    def release(self, layer: str, table_names: Iterable[str]) -> None:
        """Record the current versions of these tables as the release that ``published`` returns."""
        release_number = len(self._folder.names(f"{layer}/releases")) + 1
        self._folder.create_record(
            f"{layer}/releases/{release_number:08d}.json",
            self._versions(layer, table_names),
        )

    def is_released(self, layer: str, table_names: Iterable[str]) -> bool:
        """Return whether the layer's latest release is exactly these tables at their current versions."""
        return self._last_release(layer) == self._versions(layer, table_names)

    def published(self, layer: str) -> dict[str, DataFrame]:
        """Return the tables in the layer's latest release, if any. An incomplete publish is not visible."""
        return {
            name: self.table(layer, name).read(version)
            for name, version in self._last_release(layer).items()
        }

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by a current table version or a layer's latest release.

        They are not deleted here. A retention job may delete them while no job is writing, or reading an older version.
        """
        return [
            folder
            for layer, name in self._table_names()
            for folder in self.table(layer, name).superseded_folders(
                keeping=self._last_release(layer).get(name)
            )
        ]

    def compact(self) -> list[str]:
        """Compact tables that have accumulated small files from repeated appends, and return their paths."""
        tables = (self.table(layer, name) for layer, name in self._table_names())
        return [table.path for table in tables if table.compact()]

    def _table_names(self) -> list[list[str]]:
        return [
            path.split("/")[-4:-2]
            for path in sorted(self._folder.matching("*/*/commits/00000001.json"))
        ]

    def _versions(self, layer: str, table_names: Iterable[str]) -> dict[str, int]:
        return {name: self.table(layer, name).version() for name in table_names}

    def _last_release(self, layer: str) -> dict[str, int]:
        release_files = self._folder.names(f"{layer}/releases")
        return (
            self._folder.read_record(f"{layer}/releases/{release_files[-1]}")
            if release_files
            else {}
        )
