"""Tests for atomic table writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from latewatch.session import create_local_df, materialize, scratch_path
from latewatch.sources.append import append_batch
from latewatch.sources.files import Folder
from latewatch.sources.merge import merge_newer
from tests.compare import assert_same_rows

SCHEMA = "key string, month string, version int"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


@pytest.fixture
def append(frame):
    return lambda table, batch_df: append_batch(
        table, batch_df, frame().schema, ["key"]
    )


def with_task_failure(df):
    """Return a DataFrame with the same schema that fails any task that evaluates a row."""
    return df.repartition(2).filter(
        F.assert_true(F.spark_partition_id() < 0, "made to fail").isNull()
    )


def test_replace_preserves_existing_readers_and_previous_versions(lake, frame):
    table = lake.table("silver", "t")
    original_df = table.replace(frame(("a", "01", 1)))
    table.replace(frame(("b", "02", 2)))
    assert_same_rows(table.read(), [("b", "02", 2)])
    assert_same_rows(original_df, [("a", "01", 1)])
    assert_same_rows(table.read(version=1), original_df)


def test_failed_write_preserves_existing_rows(lake, frame):
    table = lake.table("silver", "t", "month")
    table.replace(frame(("a", "01", 1)))
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace(with_task_failure(frame(("b", "02", 2))))
    assert_same_rows(table.read(), [("a", "01", 1)])


def test_failed_check_prevents_commit(lake, frame):
    def failing_check(staged_df):
        raise ValueError(f"saw {staged_df.count()} rows")

    table = lake.table("silver", "t")
    with pytest.raises(ValueError, match="saw 1 rows"):
        table.replace(frame(("a", "01", 1)), check=failing_check)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_concurrent_write_conflict_fails_the_later_commit(lake, frame):
    table = lake.table("silver", "t")
    with pytest.raises(FileExistsError):
        table.replace(
            frame(("slow", "01", 1)),
            check=lambda _: table.replace(frame(("fast", "01", 1))),
        )
    assert_same_rows(table.read(), [("fast", "01", 1)])


def test_partitions_are_replaced_by_value(spark, lake, frame):
    table = lake.table("silver", "t", "month")
    table.replace(frame(("a", "01", 1), ("b", "a/b:c", 1), ("c", None, 1)))
    table.replace_partitions(frame(("d", None, 2)), [None, "a/b:c"])
    assert_same_rows(table.read(), [("a", "01", 1), ("d", None, 2)])
    assert_same_rows(table.read_partitions([None]), [("d", None, 2)])
    assert table.partitions() == {"01", None}

    superseded_df = spark.read.option("recursiveFileLookup", True).parquet(
        *table.superseded_folders()
    )
    assert_same_rows(superseded_df.select("key"), [("b",), ("c",)])


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_compaction_preserves_rows_metadata_and_partitioning(lake, frame, partition_by):
    table = lake.table("streams", "t", partition_by)
    for batch_number in range(3):
        before_df = table.append(
            frame(("a", "01", batch_number), ("b", None, batch_number)),
            {"arrival": batch_number},
        )
    assert lake.compact() == []
    assert [lake.table("streams", "t").compact(max_appends=1) for _ in range(2)] == [
        True,
        False,
    ]
    assert_same_rows(table.read(), before_df)
    assert (len(table.folders()), table.notes()) == (
        2 if partition_by else 1,
        {"arrival": 2},
    )
    assert table.append(frame(("c", "01", 3))).count() == 7


def test_empty_partitioned_table_preserves_schema(lake, frame):
    stored_df = lake.table("silver", "t", "month").replace(frame())
    assert stored_df.dtypes == frame().dtypes and stored_df.isEmpty()


def test_partially_published_release_is_not_visible(lake, frame):
    assert lake.published("panels") == {}
    lake.publish("panels", {"x": frame(("old", "01", 1)), "y": frame(("old", "01", 1))})
    with pytest.raises(PySparkException):
        lake.publish(
            "panels",
            {
                "x": frame(("new", "01", 2)),
                "y": with_task_failure(frame(("new", "01", 2))),
            },
        )
    assert {name: df.first().key for name, df in lake.published("panels").items()} == {
        "x": "old",
        "y": "old",
    }
    assert not lake.is_released("panels", "xy")


def test_unused_folders_excludes_latest_release(spark, lake, frame):
    lake.publish("panels", {"x": frame(("superseded", "01", 1))})
    lake.publish("panels", {"x": frame(("released", "01", 2))})
    lake.table("panels", "x").replace(frame(("current", "01", 3)))
    assert_same_rows(
        spark.read.parquet(*lake.unused_folders()).select("key"), [("superseded",)]
    )


def test_merge_rewrites_only_changed_partitions(lake, frame):
    table = lake.table("silver", "t", "month")
    merge_newer(
        table,
        frame(
            ("stays", "01", 1),
            ("moves", "02", 1),
            ("beside", "02", 1),
            ("ahead", "04", 9),
        ),
        ["key"],
    )
    folders_before = set(table.folders())

    incoming_df = frame(("moves", None, 2), ("new", "03", 2), ("ahead", "04", 2))
    assert merge_newer(table, incoming_df, ["key"], ["version"]) == {"02", "03", None}
    expected = [
        ("stays", "01", 1),
        ("moves", None, 2),
        ("beside", "02", 1),
        ("ahead", "04", 9),
        ("new", "03", 2),
    ]
    assert_same_rows(table.read(), expected)
    assert {folder[-2:] for folder in folders_before.intersection(table.folders())} == {
        "01",
        "04",
    }

    assert merge_newer(table, incoming_df, ["key"], ["version"]) == set()
    assert table.version() == 2


@pytest.mark.parametrize(
    ("rows", "outcome"),
    [
        ([], "skipped"),
        ([("b", "01", 1), ("a", "02", 2)], "refused"),
        ([("b", "01", 1), ("b", "02", 2)], "refused"),
        ([("b", "01", 1), (None, "01", 1)], "refused"),
    ],
    ids=["empty", "stored key", "key twice", "null key"],
)
def test_skipped_or_rejected_batch_writes_nothing(lake, frame, append, rows, outcome):
    table = lake.table("source", "t")
    assert append(table, frame(("a", "01", 1))) == ("appended", 1)
    files_before = set(Path(table.path).rglob("*"))
    assert append(table, frame(*rows)) == (outcome, 0)
    assert set(Path(table.path).rglob("*")) == files_before


def test_append_resolves_columns_by_name_and_preserves_existing_files(
    lake, frame, append
):
    table = lake.table("source", "t")
    append(table, frame(("a", "01", 1)))
    folders_before = table.folders()
    assert append(table, frame(("b", "02", 2)).select("version", "month", "key")) == (
        "appended",
        1,
    )
    assert_same_rows(table.read(), [("a", "01", 1), ("b", "02", 2)])
    assert table.folders()[:1] == folders_before
    with pytest.raises(ValueError, match="columns"):
        append(table, frame(("c", "03", 3)).withColumn("version", F.lit("3")))


def test_create_record_never_overwrites(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_record("log/1.json", {"city": "São Paulo"})
    with pytest.raises(FileExistsError):
        folder.create_record("log/1.json", {})
    assert folder.read_record("log/1.json") == {"city": "São Paulo"}
    assert (folder.names("log"), folder.names("absent")) == (["1.json"], [])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, frame):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "a") != scratch_path(spark, "a")
    assert all(
        checkpoint_dir in path
        for path in materialize(frame(("a", "01", 1)), "rows").inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(fake_spark, "rows")
