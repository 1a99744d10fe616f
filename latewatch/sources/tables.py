"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from latewatch.session import COMPRESSION_OPTIONS, NO_SUCCESS_MARKER, create_local_df
from latewatch.sources.files import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_APPENDS = 30

Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Commit:
    """A table snapshot. Version 0 is the state before the first write."""

    version: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def followed_by(self, notes: Mapping | None, **changes) -> Commit:
        """Return the next commit, merging ``notes`` into the existing commit metadata."""
        return replace(
            self,
            version=self.version + 1,
            notes={**self.notes, **(notes or {})},
            **changes,
        )


class Table:
    """A silver, gold or report table.

    Spark's built-in overwrite deletes before it writes, so a job that fails in between loses
    the table, and a merge cannot read the data it overwrites. Instead, every write goes to a new
    folder under ``data/``, and a commit record under ``commits/`` then lists the folders that
    make up the table. Data files are immutable, so a DataFrame from ``read`` stays pinned to the
    snapshot it was opened on. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        commit_files = self._folder.names("commits")
        return int(commit_files[-1].removesuffix(".json")) if commit_files else 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (the latest by default)."""
        return self._scan(self._written_state(version))

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the partitions with these values. ``None`` selects the null partition."""
        commit = self._written_state()
        selected_partitions = _normalize_partition_values(values)
        folders = [
            folder
            for folder in commit.folders
            if _parse_partition_value(folder) in selected_partitions
        ]
        return self._scan(replace(commit, folders=folders))

    def read_changes(
        self, start_version: int, end_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read the files that differ between two versions and return their rows as ``(removed, added)``."""
        commits = self._state(start_version), self._state(end_version)
        shared_folders = set(commits[0].folders).intersection(commits[1].folders)
        return tuple(
            self._scan(
                replace(commit, folders=sorted(set(commit.folders) - shared_folders))
            )
            for commit in commits
        )

    def can_read(self, version: int) -> bool:
        """Return whether this version exists and no retention job has deleted any of its folders."""
        if not 0 < version <= self.version():
            return False
        superseded = set(self._state(version).folders).difference(self._state().folders)
        return all(self._folder.exists(f"data/{name}") for name in superseded)

    def partitions(self) -> set[str | None]:
        """Return the values of the non-empty partitions as strings."""
        return {_parse_partition_value(folder) for folder in self._state().folders}

    def notes(self) -> dict:
        """Return the commit metadata recorded by writers, such as merge progress."""
        return self._state().notes

    def folders(self) -> list[str]:
        """Return the Parquet folders that make up the table, for external readers."""
        return self._paths(self._state().folders)

    def superseded_folders(self, keeping: int | None = None) -> list[str]:
        """Return the folders referenced by neither the current version nor the version given in ``keeping``."""
        active_folders = {*self._state().folders, *self._state(keeping).folders}
        active_write_folders = {name.split("/")[0] for name in active_folders}
        unused_folders = [
            write_folder
            for write_folder in self._folder.names("data")
            if write_folder not in active_write_folders
        ]
        for write_folder in sorted(active_write_folders - active_folders):
            unused_folders += [
                name
                for name in self._partitions_of(write_folder)
                if name not in active_folders
            ]
        return self._paths(unused_folders)

    def replace(
        self, rows: DataFrame, notes: Mapping | None = None, check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot.

        ``check`` validates the written rows before they become visible, and may raise to abort the commit.
        """
        return self._write(rows, self._state(), [], notes, check)

    def append(self, rows: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Append ``rows`` without rewriting existing files."""
        return self.replace_partitions(rows, (), notes)

    def replace_partitions(
        self, rows: DataFrame, values: Collection, notes: Mapping | None = None
    ) -> DataFrame:
        """Drop the partitions with these values and append ``rows`` in a single commit."""
        base_commit = self._state()
        replaced_partitions = _normalize_partition_values(values)
        retained_folders = [
            folder
            for folder in base_commit.folders
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        return self._write(rows, base_commit, retained_folders, notes)

    def compact(self, max_appends: int = MAX_APPENDS) -> bool:
        """Compact the table if it has more than ``max_appends`` appended folders, and return whether it was compacted.

        Rows are sorted by the leading column to preserve file skipping for filters on it.
        """
        commit = self._state()
        if (
            len(commit.folders) - (len(self.partitions()) if commit.partition_by else 1)
            <= max_appends
        ):
            return False
        sort_columns = [
            name for name in (commit.partition_by, next(iter(commit.columns))) if name
        ]
        Table(self.spark, self.path, commit.partition_by)._write(
            self._scan(commit).orderBy(*sort_columns), commit, [], None
        )
        return True

    def annotate(self, notes: Mapping) -> None:
        """Record ``notes`` in a metadata-only commit."""
        self._commit(self._state().followed_by(notes))

    def restore(self, version: int) -> None:
        """Roll back to ``version`` by writing a new commit."""
        if (current_version := self.version()) != version:
            self._commit(replace(self._state(version), version=current_version + 1))

    def _state(self, version: int | None = None) -> Commit:
        version = version or self.version()
        return (
            Commit(**self._folder.read_record(f"commits/{version:08d}.json"))
            if version
            else Commit()
        )

    def _written_state(self, version: int | None = None) -> Commit:
        commit = self._state(version)
        if not commit.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return commit

    def _write(
        self,
        rows: DataFrame,
        base_commit: Commit,
        retained_folders: Sequence[str],
        notes: Mapping | None,
        check: Check | None = None,
    ) -> DataFrame:
        columns = dict(rows.dtypes)
        if retained_folders and (columns, self.partition_by) != (
            base_commit.columns,
            base_commit.partition_by,
        ):
            raise ValueError(
                f"rows do not match the columns or partitioning of {self.path}"
            )

        write_folder = f"write={base_commit.version + 1:08d}-{uuid4().hex[:8]}"
        rows.write.options(**NO_SUCCESS_MARKER, **COMPRESSION_OPTIONS).parquet(
            f"{self.path}/data/{write_folder}", partitionBy=self.partition_by
        )
        folders = [
            *retained_folders,
            *(
                self._partitions_of(write_folder)
                if self.partition_by
                else [write_folder]
            ),
        ]
        layout = (
            {}
            if retained_folders
            else {"columns": columns, "partition_by": self.partition_by}
        )
        commit = base_commit.followed_by(notes, folders=folders, **layout)
        snapshot_df = self._scan(commit)
        if check:
            check(snapshot_df)
        self._commit(commit)
        return snapshot_df

    def _commit(self, commit: Commit) -> None:
        self._folder.create_record(f"commits/{commit.version:08d}.json", asdict(commit))

    def _partitions_of(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in self._folder.names(f"data/{write_folder}")
        ]

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.path}/data/{name}" for name in folders]

    def _scan(self, commit: Commit) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in commit.columns.items()
        )
        if not commit.folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        # Passing many paths triggers a Spark listing job, so use the parent folder to read all partitions of one write.
        write_folder = commit.folders[0].split("/")[0]
        is_single_write = commit.partition_by and commit.folders == self._partitions_of(
            write_folder
        )
        df = reader.parquet(
            *self._paths([write_folder] if is_single_write else commit.folders)
        )
        return df.selectExpr(*(f"`{name}`" for name in commit.columns))


def _normalize_partition_values(values: Collection) -> set[str | None]:
    """Convert values to strings. Nulls and empty strings become ``None``, as Spark writes both to the null partition."""
    return {None if value in (None, "") else str(value) for value in values}


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.rpartition("=")[2])
    return None if value == NULL_PARTITION else value
