"""The bronze layer: raw extracts of each source table, partitioned by ingestion date and batch."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from latewatch.operators.joins import union_all
from latewatch.schemas import LANDING_COLUMNS, SOURCE_SCHEMAS, bronze_schema
from latewatch.session import COMPRESSION_OPTIONS, create_local_df, run_concurrently
from latewatch.sources.files import Folder

BATCH_ID_FORMAT = "%Y%m%dT%H%M%S"
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


class LandingError(RuntimeError):
    """Raised when the data read back from bronze does not match what was written."""


@dataclass(frozen=True, order=True)
class Batch:
    """One landing of a batch. Batch ids must sort in time order, as ``20241101T020000`` does."""

    batch_id: str
    ingestion_date: date

    def __post_init__(self):
        if not _SAFE_NAME_PATTERN.fullmatch(self.batch_id):
            raise ValueError(
                f"batch id {self.batch_id!r} may hold only letters, digits, '_' and '-'"
            )

    @classmethod
    def named(cls, batch_id: str, ingestion_date: date | None = None) -> Batch:
        """Create a batch, dated from its ID by default so that a retry after midnight uses the same partition."""
        return cls(
            batch_id,
            ingestion_date or datetime.strptime(batch_id, BATCH_ID_FORMAT).date(),
        )

    @property
    def folder(self) -> str:
        return f"ingestion_date={self.ingestion_date}/batch_id={self.batch_id}"


class Bronze:
    """Bronze tables stored as plain Parquet under ``<table>/ingestion_date=<date>/batch_id=<id>/``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, StructType] = SOURCE_SCHEMAS,
    ):
        self.spark = spark
        self.schemas = schemas
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def land(self, table: str, batch: Batch, df: DataFrame) -> int:
        """Write one batch, overwriting any previous attempt, and return its verified row count.

        Rows are counted during the write, since a second read of a live source could return
        different rows. An empty batch produces an empty file.
        """
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.options(**COMPRESSION_OPTIONS).parquet(
            f"{self._table_path(table)}/{batch.folder}", mode="overwrite"
        )
        return verify_row_count(
            self.read(table, [batch]),
            observation.get["rows"],
            f"{table} batch {batch.batch_id}",
        )

    def land_many(self, table: str, df: DataFrame) -> None:
        """Write multiple batches in one pass, overwriting only the partitions present in ``df``."""
        writer = df.hint("rebalance", *LANDING_COLUMNS).write.options(
            partitionOverwriteMode="dynamic", **COMPRESSION_OPTIONS
        )
        writer.parquet(
            self._table_path(table),
            mode="overwrite",
            partitionBy=["ingestion_date", "batch_id"],
        )

    def landings(self, table: str) -> list[Batch]:
        """List a table's batch partitions, oldest first."""
        return self._landings(table, "*")

    def read(self, table: str, batches: Iterable[Batch] | None = None) -> DataFrame:
        """Read the given batches without listing other partitions, or the whole table by default."""
        base_path = self._table_path(table)
        schema = bronze_schema(table, self.schemas)
        paths = (
            [base_path]
            if batches is None
            else [f"{base_path}/{batch.folder}" for batch in batches]
        )
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        """Read one batch across all ingestion dates. The result is empty if it was never ingested."""
        if _SAFE_NAME_PATTERN.fullmatch(batch_id):
            return self.read(table, self._landings(table, batch_id))
        # Spark escapes special characters in partition paths, so fall back to a full listing and partition pruning.
        return self.read(table, None if self._folder.exists(table) else []).filter(
            F.col("batch_id") == batch_id
        )

    def read_drifting(self, table: str) -> DataFrame:
        """Read partitions with schema drift and conform them to the declared schema.

        An extractor that infers types writes integer columns containing nulls as doubles, and may omit
        all-null columns. Partitions with the same schema share one scan. Missing columns are read
        as null, and a lossy cast fails the read.
        """
        base_path = self._table_path(table)
        paths = [f"{base_path}/{batch.folder}" for batch in self.landings(table)]
        if not paths:
            return self.read(table, [])
        paths_by_schema = defaultdict(list)
        for path, schema in zip(
            paths, run_concurrently(self.spark, self._stored_schema, paths), strict=True
        ):
            paths_by_schema[schema].append(path)

        def read_and_conform(schema: str, schema_paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(
                f"{schema}, batch_id string, ingestion_date date"
            )
            df = reader.option("basePath", base_path).parquet(*schema_paths)
            source_types = {field.name: field.dataType for field in df.schema}
            target_schema = bronze_schema(table, self.schemas)
            return df.select(
                *(
                    _cast_losslessly(field, source_types.get(field.name))
                    for field in target_schema
                )
            )

        return union_all(
            read_and_conform(schema, schema_paths)
            for schema, schema_paths in paths_by_schema.items()
        )

    def _landings(self, table: str, pattern: str) -> list[Batch]:
        paths = self._folder.matching(f"{table}/ingestion_date=*/batch_id={pattern}")
        partition_values = (
            [part.partition("=")[2] for part in path.split("/")[-2:]] for path in paths
        )
        return sorted(
            Batch(batch_id, date.fromisoformat(date_str))
            for date_str, batch_id in partition_values
        )

    def _stored_schema(self, path: str) -> str:
        return ", ".join(
            f"`{name}` {data_type}"
            for name, data_type in self.spark.read.parquet(path).dtypes
        )

    def _table_path(self, table: str) -> str:
        if table not in self.schemas:
            raise ValueError(f"unknown source table {table!r}")
        return f"{self.path}/{table}"


def verify_row_count(df: DataFrame, expected: int, description: str) -> int:
    """Return the row count of ``df``, raising ``LandingError`` if it differs from ``expected``."""
    actual = df.count()
    if actual != expected:
        raise LandingError(
            f"{description}: wrote {expected} rows but read back {actual}"
        )
    return actual


def _cast_losslessly(target_field: StructField, source_type: DataType | None) -> Column:
    if source_type is None or source_type.typeName() == "void":
        return F.lit(None).cast(target_field.dataType).alias(target_field.name)
    source_col = F.col(target_field.name)
    if source_type == target_field.dataType:
        return source_col
    cast_col = source_col.try_cast(target_field.dataType)
    error_message = F.concat(
        F.lit(
            f"{target_field.name} cannot become {target_field.dataType.simpleString()} without loss: "
        ),
        source_col.cast("string"),
    )
    is_lossless = cast_col.try_cast(source_type).eqNullSafe(source_col)
    return (
        F.when(is_lossless, cast_col)
        .otherwise(F.raise_error(error_message))
        .alias(target_field.name)
    )
