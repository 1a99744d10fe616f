"""Test behaviour required at scale: scan pruning, skew handling, bounded broadcasts and idempotent task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from latewatch.dashboard import queries as dashboard
from latewatch.dashboard.view import Dashboard, Selection
from latewatch.gold import dimensions, facts, marketplace
from latewatch.gold import queries as gold
from latewatch.gold.orders import roll_up_to_orders
from latewatch.gold.plain_sql import DELIVERY_PERFORMANCE, DELIVERY_RISK
from latewatch.operators import joins, skew
from latewatch.quality import queries as quality
from latewatch.sources.bronze import Batch
from latewatch.sources.parquet import ParquetSource
from tests.compare import assert_matches_sql, assert_same_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's untruncated physical plan as text."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan, table):
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


def test_trend_reads_only_order_id_from_order_items(spark, sample_dir, plan_of):
    (scan,) = find_file_scans(
        plan_of(dashboard.late_rate_trend(spark, sample_dir)), "order_items"
    )
    assert scan.endswith("ReadSchema: struct<order_id:string>")


def test_key_and_value_rules_share_one_scan_per_table(spark, sample_dir, plan_of):
    plan = plan_of(quality.data_quality_report(spark, sample_dir))
    assert (
        sum(
            "order_approved_at" in scan for scan in find_file_scans(plan, "shop_orders")
        )
        == 1
    )
    assert sum("price" in scan for scan in find_file_scans(plan, "order_items")) == 1


def test_dashboard_panels_prune_partitions_by_year(spark, sample_dir, lake, plan_of):
    panels = Dashboard(
        *facts.publish_facts(ParquetSource(spark, sample_dir), lake), Selection(2023)
    ).panels()
    (summary_scan,) = find_file_scans(plan_of(panels.pop("yearly_summary")), "gold/")
    assert summary_scan.endswith(
        "struct<order_id:string,is_delivery_late:int,order_purchase_year:int>"
    )
    assert find_file_scans(plan_of(panels.pop("available_years")), "gold/")[0].endswith(
        "struct<order_purchase_year:int>"
    )
    fact_scans = [
        scan for df in panels.values() for scan in find_file_scans(plan_of(df), "gold/")
    ]
    assert fact_scans and all(
        re.search(r"PartitionFilters: \[[^\]]*2023", scan) for scan in fact_scans
    )


def test_rankings_apply_group_limit_before_shuffle(spark, sample_dir, plan_of):
    for ranking in (dashboard.high_risk_watchlist, dashboard.top_risk_sellers):
        assert re.search(
            r"WindowGroupLimit .* Partial", plan_of(ranking(spark, sample_dir))
        )


def test_fact_plans_avoid_forced_broadcasts_and_slow_operators(
    spark, sample_dir, configure, plan_of
):
    configure(NO_BROADCASTS)
    tables = ParquetSource(spark, sample_dir)
    for df in (
        roll_up_to_orders(facts.delivery_performance(tables)),
        facts.delivery_risk(tables),
    ):
        assert not re.search(
            "Broadcast|Cartesian|Python|SinglePartition|SortAggregate", plan_of(df)
        )


def test_prefilter_has_few_false_positives_for_large_batch(spark):
    df = spark.range(12_000_000)
    batch_df = spark.range(0, 12_000_000, 10)
    assert 1_200_000 <= joins.prefilter_by_keys(df, batch_df, "id").count() < 1_210_000


def test_matching_broadcasts_only_bloom_filter(spark, configure, plan_of):
    configure(NO_BROADCASTS)
    plan = plan_of(joins.matching(spark.range(100), spark.range(10), "id"))
    assert plan.count("BroadcastExchange") == 1 and re.search(
        r"BroadcastExchange(.*\n){1,3}.*bit_or", plan
    )


@pytest.mark.parametrize("partitions", ["8", "2001"])
@pytest.mark.parametrize(
    "job",
    [gold.gold_delivery_risk, dashboard.kpi_overview, dashboard.high_risk_watchlist],
)
def test_items_and_orders_are_joined_only_once(
    spark, sample_dir, configure, plan_of, monkeypatch, job, partitions
):
    plans = []

    def capture_plan(df, *_):
        plans.append(plan_of(df))
        return spark.read.schema(df.schema).parquet(
            f"{sample_dir}/load_control.parquet"
        )

    configure(NO_BROADCASTS | {"spark.sql.shuffle.partitions": partitions})
    for module in (marketplace, dimensions, skew):
        monkeypatch.setattr(module, "materialize", capture_plan)
    monkeypatch.setattr(gold, "replace_clustered", lambda table, df: df)
    plans.append(plan_of(job(spark, sample_dir)))
    join_plans = [
        plan
        for plan in plans
        if find_file_scans(plan, "order_items") and find_file_scans(plan, "shop_orders")
    ]
    assert [
        (
            len(find_file_scans(plan, "order_items")),
            len(find_file_scans(plan, "shop_orders")),
        )
        for plan in join_plans
    ] == [(1, 1)]


@pytest.mark.parametrize("partitions", ["40", "2001"])
def test_aqe_splits_skewed_lookup_join_between_aggregations(
    spark, configure, plan_of, partitions
):
    configure(NO_BROADCASTS | {"spark.sql.shuffle.partitions": partitions})
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    totals_df = df.groupBy("key").agg(F.count("*").alias("total"))
    joined_df = (
        joins.lookup_join(df, totals_df, "key")
        .groupBy("key")
        .agg(F.sum(F.col("id") / F.col("total")))
    )
    assert len(joined_df.collect()) == 40_001
    assert "skew=true" in plan_of(joined_df)


@pytest.fixture
def salting(configure, monkeypatch):
    """Force salting for every key with more than ten rows."""
    configure(NO_BROADCASTS | {"spark.sql.adaptive.skewJoin.enabled": "false"})
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_PART", 10)


def test_adaptive_skew_join_is_unsupported_above_2000_partitions(spark, configure):
    supported = []
    for partitions in ("2000", "2001"):
        configure({"spark.sql.shuffle.partitions": partitions})
        supported.append(skew.supports_adaptive_skew_join(spark))
    assert supported == [True, False]


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salting_spreads_hot_key_across_partitions(spark, salting, configure, hot_key):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "20"}
    )
    df = spark.range(6_000, numPartitions=40).select(
        F.expr(f"if(id % 3 = 0, {hot_key}, id)").alias("key")
    )

    def get_max_partition_size(hot_keys):
        joined_df = joins.lookup_join(
            df, spark.range(6_000).toDF("key"), "key", hot=hot_keys
        )
        return (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert (
        get_max_partition_size(None) >= 2_000
        and get_max_partition_size(skew.HotKeys(df)) <= 600
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_preserves_results_when_hot_keys_exceed_limit(
    spark, salting, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    df = spark.range(500, numPartitions=7).withColumn(
        "key", F.expr("nullif(id % 5, 4)")
    )
    dimension_df = spark.range(3).selectExpr("id AS key", "-id AS value")
    unsalted_df = joins.lookup_join(df, dimension_df, "key", how=how)
    assert_same_rows(
        joins.lookup_join(df, dimension_df, "key", how=how, hot=skew.HotKeys(df)),
        unsalted_df,
    )


def test_facts_are_unchanged_with_all_joins_salted(
    spark, salting, awkward_dir, lake, plan_of
):
    tables = ParquetSource(spark, awkward_dir)
    risk_df = facts.delivery_risk(tables)
    assert [
        plan_of(df).count("SPARK_PARTITION_ID")
        for df in (facts.delivery_performance(tables), risk_df)
    ] == [3, 1]
    for df in (risk_df, facts.publish_facts(tables, lake).risk):
        assert_matches_sql(df, awkward_dir, DELIVERY_RISK)


def test_review_and_item_joins_share_orders_shuffle_without_hot_keys(
    spark, configure, sample_dir, plan_of
):
    configure(NO_BROADCASTS | {"spark.sql.adaptive.skewJoin.enabled": "false"})
    performance_df = facts.delivery_performance(ParquetSource(spark, sample_dir))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^ ]*order_id", plan_of(performance_df)
            )
        )
        == 3
    )
    assert_matches_sql(performance_df, sample_dir, DELIVERY_PERFORMANCE)


def test_retried_task_writes_rows_exactly_once(spark, sample_dir, lake, configure):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made to fail")
            yield batch

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    orders_df = ParquetSource(spark, sample_dir)["shop_orders"]
    flaky_df = orders_df.repartition(3).mapInArrow(
        fail_on_first_attempt, orders_df.schema
    )
    assert (
        lake.bronze.land("shop_orders", Batch.named("20240101T020000"), flaky_df)
        == orders_df.count()
    )
    assert_same_rows(
        lake.table("silver", "orders", "order_status").replace(flaky_df), orders_df
    )
