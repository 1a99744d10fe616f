"""Source tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from latewatch.schemas import SCHEMAS
from latewatch.sources.exports import ExportFolder

MAX_FILES_PER_TRIGGER = 1000


class ParquetSource(ExportFolder):
    """A folder with one ``<table>.parquet`` file or directory per table."""

    suffix = ".parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path_of(table))

    def stream(
        self, table: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER
    ) -> DataFrame:
        """Read a table as a file stream. A backlog is split into multiple micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        # The file stream source rejects a single file path, but accepts a glob pattern that matches one file.
        return reader.parquet(self.path_of(f"{{{table}}}"))
