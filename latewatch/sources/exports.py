"""Format-independent base class for file-based sources."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from latewatch.operators.joins import lookup_join, matching
from latewatch.operators.skew import HotKeys
from latewatch.schemas import SCHEMAS
from latewatch.sources.files import Folder
from latewatch.sources.increments import PARENT_TABLES, Increment


class ExportFolder(Mapping[str, DataFrame]):
    """A folder with one file or directory per table. Subclasses read each table with its declared schema."""

    suffix: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __iter__(self) -> Iterator[str]:
        file_names = Folder(self.spark, self.path).names()
        return (table for table in SCHEMAS if f"{table}{self.suffix}" in file_names)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def path_of(self, table: str) -> str:
        return f"{self.path}/{table}{self.suffix}"

    def check(self) -> None:
        if not Folder(self.spark, self.path).exists():
            raise FileNotFoundError(f"source folder {self.path} does not exist")

    def extract(self, table: str, increment: Increment | None = None) -> DataFrame:
        df = self[table]
        if increment is None:
            return df
        if table not in PARENT_TABLES:
            return df.filter(increment.condition())
        parent_table, join_key = PARENT_TABLES[table]
        if increment.watermark:
            return matching(df, self[parent_table].filter(increment.is_new()), join_key)
        if increment.ceiling:
            deferred_keys_df = (
                self[parent_table].filter(increment.is_later()).select(join_key)
            )
            return lookup_join(
                df, deferred_keys_df, join_key, how="left_anti", hot=HotKeys(df)
            )
        return df

    def ceiling(self, table: str, column: str) -> None:
        """Return ``None``. Files are listed once, before any task reads them, so no upper bound is needed."""

    def redact(self, message: str) -> str:
        return message
