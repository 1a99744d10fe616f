"""Read and write CSV exports of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latewatch.schemas import SCHEMAS, SOURCE_SCHEMAS
from latewatch.sources.exports import ExportFolder
from latewatch.sources.tables import Table

# RFC 4180: a header line, double quotes around values that need them, embedded quotes escaped by doubling.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvSource(ExportFolder):
    """A folder with one ``<table>.csv`` file or directory per table."""

    suffix = ".csv"

    def __init__(self, spark: SparkSession, path: str, line_end: str | None = None):
        super().__init__(spark, path)
        self.line_end = line_end

    def __getitem__(self, table: str) -> DataFrame:
        return read_csv(self.spark, self.path_of(table), SCHEMAS[table], self.line_end)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new folder, one file per task. Nulls and empty strings become empty fields."""
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue="", timestampNTZFormat=timestamp_format
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_end: str | None = None
) -> DataFrame:
    """Read CSV files with an explicit schema, ignoring any byte order mark.

    Reading fails if the header or a record does not match the schema. ``line_end`` is the line
    separator, detected from a header line by default. Line breaks inside quotes are preserved,
    which makes the files non-splittable: each is read by a single task, so large tables should
    be exported as many files.
    """
    if line_end is None:
        header = spark.read.text(path, lineSep="\n").first()
        line_end = "\r\n" if header and header.value.endswith("\r") else "\n"
    validation_options = {"mode": "FAILFAST", "enforceSchema": False}
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **validation_options, multiLine=True, lineSep=line_end)
        .csv(path)
    )


def load_csv(
    path: str, table: str, target: Table, line_end: str | None = None
) -> DataFrame:
    """Overwrite ``target`` with a source table's CSV export. A malformed record leaves ``target`` unchanged."""
    return target.replace(read_csv(target.spark, path, SOURCE_SCHEMAS[table], line_end))
