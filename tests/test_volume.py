"""Tests that scheduled jobs keep shuffle and write volume close to the minimum required."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from latewatch.gold import facts, refresh
from latewatch.operators import joins, skew
from latewatch.schemas import PURCHASE
from latewatch.session import create_local_df, materialize
from latewatch.silver.current import KeyedSilverTable
from latewatch.sources import merge
from tests.compare import assert_same_rows
from tests.rows import at, item, order
from tests.shuffles import measure_shuffle

ROWS = 20_000


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def keyed(spark):
    return spark.range(ROWS).selectExpr(
        "md5(string(id)) AS key", "string(id % 3) AS month", "1 AS version"
    )


def test_ids_are_compressed_on_disk(lake, keyed):
    for stored_df in (
        lake.table("silver", "t").replace(keyed),
        materialize(keyed, "rows"),
    ):
        assert (
            sum(
                Path(uri.removeprefix("file:")).stat().st_size
                for uri in stored_df.inputFiles()
            )
            < 22 * ROWS
        )


def test_merge_does_not_shuffle_unchanged_rows(spark, lake, keyed):
    table = lake.table("silver", "t", "month")
    is_changed = F.col("key") < "01"
    merge.replace_clustered(table, keyed)
    updated_df = keyed.withColumn("version", F.when(is_changed, 2).otherwise(1))
    metrics = measure_shuffle(
        spark,
        lambda: merge.merge_newer(
            table, updated_df.filter(is_changed), ["key"], ["version"]
        ),
    )
    assert metrics.rows < ROWS / 10
    assert_same_rows(table.read(), updated_df)


def test_merge_compacts_small_files(spark, lake, keyed, configure):
    configure({"spark.sql.files.minPartitionNum": "100"})
    table = lake.table("silver", "t", "month")
    initial_count = table.replace(keyed.filter("month = '0'").repartition(20)).count()
    merge.merge_newer(
        table,
        create_local_df(spark, [("new", "0", 2)], keyed.schema),
        ["key"],
        ["version"],
    )
    assert (len(table.read().inputFiles()), table.read().count()) == (
        1,
        initial_count + 1,
    )


@pytest.mark.parametrize("moving", [[], ["7", "11"]])
def test_snapshot_diff_does_not_shuffle_unchanged_rows(
    spark, lake, monkeypatch, moving
):
    monkeypatch.setattr(refresh, "INPUTS", {"sellers": ["seller_id", "seller_state"]})
    sellers = spark.range(10 * ROWS, numPartitions=1).selectExpr(
        "string(id) AS seller_id", "'SP' AS seller_state"
    )
    updated_sellers = sellers.withColumn(
        "seller_state", F.when(~F.col("seller_id").isin(moving), "SP")
    )
    for snapshot_df in (sellers, updated_sellers):
        lake.table("silver", "sellers").replace(snapshot_df)
    changes = {}
    metrics = measure_shuffle(
        spark,
        lambda: changes.update(
            refresh._find_changed_keys(lake, {"sellers": 1}, {"sellers": 2})
        ),
    )
    assert metrics.rows < ROWS
    assert {
        row.seller_id for keys_df in changes.values() for row in keys_df.collect()
    } == set(moving)


def test_hash_diff_detects_duplicates_and_values_shifted_between_columns(spark):
    before = [("a", None), ("b", "b"), ("b", "b"), (None, None), ("c", "d"), ("ef", "")]
    after = [
        (None, "a"),
        ("b", "b"),
        (None, None),
        (None, None),
        ("c", "d"),
        ("e", "f"),
    ]
    snapshots = [
        create_local_df(spark, rows, "x string, y string") for rows in (before, after)
    ]
    assert_same_rows(merge.diff_snapshots(*snapshots), merge.difference(*snapshots))


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, False), (20, True)])
def test_initial_load_shuffles_only_to_avoid_small_files(
    spark, lake, configure, files, is_shuffled
):
    configure({"spark.sql.files.minPartitionNum": "100"})
    purchase_expr = f"make_timestamp_ntz(2024, 1 + id % 3, 1, 0, 0, 0) AS {PURCHASE}"
    orders = materialize(
        spark.range(ROWS, numPartitions=files).selectExpr(
            "string(id) AS order_id", purchase_expr
        ),
        "landed",
    )
    silver = KeyedSilverTable(lake, "shop_orders")
    assert (
        measure_shuffle(spark, lambda: silver.replace(orders)).rows > 100
    ) == is_shuffled
    assert len(silver.read().inputFiles()) == 3
    assert_same_rows(silver.read(), orders)


@pytest.mark.parametrize(("rows_per_part", "shuffles"), [(1000, 3), (10, 4)])
def test_order_items_join_adds_shuffle_only_for_skewed_orders(
    source_of, monkeypatch, capsys, rows_per_part, shuffles
):
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_PART", rows_per_part)
    facts.delivery_performance(
        source_of(shop_orders=[order("o")], order_items=[item("o", 1), item("o", 2)])
    ).explain()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^ ]*order_id", capsys.readouterr().out
            )
        )
        == shuffles
    )


@pytest.mark.parametrize("rows_per_part", [1000, 10])
def test_range_partitioned_lookup_matches_lookup_join_and_sorts_by_key(
    spark, monkeypatch, rows_per_part
):
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_PART", rows_per_part)
    fact_df = spark.range(500, numPartitions=7).withColumn(
        "key", F.expr("nullif(id % 5, 4)")
    )
    dimension_df = spark.range(1, 7).selectExpr(
        "nullif(id, 4) AS key", "nullif(id, 2) AS value", "-id AS other"
    )
    actual_df = joins.range_partitioned_lookup_join(
        fact_df, dimension_df, "key", hot=skew.HotKeys(fact_df)
    )
    assert_same_rows(actual_df, joins.lookup_join(fact_df, dimension_df, "key"))
    keys = [row.key for row in actual_df.collect() if row.key is not None]
    assert keys == sorted(keys)
