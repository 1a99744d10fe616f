"""Tests for the gold fact tables and the nightly batch that builds them."""

import math
from datetime import date, timedelta
from pathlib import Path

import pytest

from latewatch.functions.geo import EARTH_RADIUS_KM
from latewatch.gold import facts, plain_sql, refresh
from latewatch.gold.incremental import ItemLateness
from latewatch.gold.orders import roll_up_to_orders
from latewatch.gold.risk import RiskPolicy
from latewatch.ingest.backfill import backfill_by_month
from latewatch.plans.nightly import monthly_metrics, run_nightly
from latewatch.plans.plain_sql import MONTHLY_METRICS
from latewatch.schemas import (
    DELIVERY,
    ESTIMATE,
    PICKUP,
    PICKUP_DAY,
    PURCHASE,
    SOURCE_TABLES,
)
from latewatch.session import create_local_df
from latewatch.sources.catalog import open_tables
from latewatch.sources.parquet import ParquetSource
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import at, customer, item, bronze_row, order, point, review, seller

NIGHTLY_BATCH_IDS = ("20250401T020000", "20250402T020000")
KM_PER_DEGREE = math.radians(1) * EARTH_RADIUS_KM


def test_delivery_performance_with_known_and_unknown_sellers(source_of):
    timestamps = {
        "approved": "2023-01-01 12:00",
        "picked_up": "2023-01-03",
        "delivered": "2023-01-10 06:00",
    }
    tables = source_of(
        shop_orders=[
            order("o", "2023-01-01", **timestamps, due="2023-01-10"),
            order("itemless"),
        ],
        order_items=[
            item("o", 1, limit="2023-01-03"),
            item("o", 2, seller="x", limit="2023-01-02"),
            item("unknown"),
        ],
        customers=[customer("c", 1, "SP")],
        sellers=[seller("s", 2, "rj")],
        geolocation=[
            point(1, 0.0, 0.0),
            *[point(1, 0.0, 3.0)] * 2,
            point(1, 91.0, 0.0),
            point(2, 0.0, 1.0),
        ],
        order_reviews=[review("r", "o", score) for score in (1, 1, 4, 6, None)],
    )
    measures = (1.5, 7.25, 9.25, 2.0)
    date_parts = (date(2023, 1, 1), "2022-W52", "2023-01", 2023)
    performance_df = facts.delivery_performance(tables)
    expected = [
        (
            "o",
            1,
            "s",
            "delivered",
            1,
            0,
            *measures,
            "SP",
            "rj",
            0.0,
            2.0,
            KM_PER_DEGREE,
            *date_parts,
        ),
        (
            "o",
            2,
            "x",
            "delivered",
            1,
            1,
            *measures,
            "SP",
            None,
            0.0,
            2.0,
            None,
            *date_parts,
        ),
    ]
    assert_same_rows(performance_df, expected)
    expected_rollup = (
        "o",
        2,
        "delivered",
        1,
        1,
        *measures,
        KM_PER_DEGREE,
        "SP",
        0.0,
        2.0,
        *date_parts,
    )
    assert_same_rows(roll_up_to_orders(performance_df), [expected_rollup])


def test_risk_uses_only_pickups_before_purchase_date(source_of):
    tables = source_of(
        shop_orders=[
            order(
                "first",
                "2024-01-01",
                approved="2024-01-01",
                picked_up="2024-01-04 12:00",
            ),
            order("same day", "2024-01-04 23:00"),
            order("next day", "2024-01-05"),
            order("undated", picked_up="2024-01-05"),
            order("later", "2024-01-06"),
        ],
        order_items=[
            item("first", limit="2024-01-02"),
            item("undated", limit="2024-01-05"),
            *map(item, ("same day", "next day", "later")),
        ],
    )
    risk_df = facts.delivery_risk(tables)
    expected = [
        (order_id, None, None, 0.0, "LOW")
        for order_id in ("first", "same day", "undated")
    ]
    expected += [
        ("next day", 1.0, 3.5, 65.0, "HIGH"),
        ("later", 0.5, 3.5, 40.0, "MEDIUM"),
    ]
    columns = (
        "order_id",
        "seller_late_rate",
        "avg_processing_days",
        "risk_score",
        "risk_level",
    )
    assert_same_rows(risk_df.select(*columns), expected)


def test_risk_levels_use_rounded_score_and_factors_are_clipped(spark):
    factors = [
        (0.9999, None, None),
        (0.9998, -3.0, None),
        (None, 70.0, None),
        (0.0, 0.0, 5000.0),
    ]
    df = create_local_df(
        spark,
        factors,
        "seller_late_rate double, avg_processing_days double, distance_km double",
    )

    def collect_scores(policy):
        return [(row.risk_score, row.risk_level) for row in policy.rate(df).collect()]

    assert collect_scores(RiskPolicy()) == [
        (50.0, "HIGH"),
        (49.99, "MEDIUM"),
        (30.0, "MEDIUM"),
        (20.0, "LOW"),
    ]
    assert collect_scores(
        RiskPolicy(distance_weight=80, far_distance_km=10_000, high_from=40)
    )[3] == (40.0, "HIGH")


@pytest.mark.parametrize(
    "setting", [{"high_from": "50"}, {"far_distance_km": 0}, {"medium_from": 60}]
)
def test_rejects_invalid_risk_policy(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        RiskPolicy(**setting)


def test_incremental_refresh_matches_full_rebuild(lake, source_of):
    purchase_dates = {
        "stays": "2024-01-01",
        "moves": "2024-02-01",
        "arrives": "2024-03-01",
    }
    tables = source_of(
        bronze_orders=[
            *(
                bronze_row(order(order_id, day), "1")
                for order_id, day in purchase_dates.items()
            ),
            bronze_row(order("moves"), "2"),
            bronze_row(
                order(
                    "arrives", "2024-03-01", delivered="2024-03-09", due="2024-03-08"
                ),
                "2",
            ),
            bronze_row(order("itemless", "2024-01-01"), "2"),
        ],
        order_items=map(item, purchase_dates),
    )
    bronze_df = tables["bronze_orders"]
    items_df = tables["order_items"]
    lateness = ItemLateness(lake)
    lateness.rebuild(bronze_df.filter("batch_id = '1'"), items_df)
    assert lateness.apply(bronze_df.filter("batch_id = '2'"), items_df) == {
        "2024-02",
        "2024-03",
        None,
    }
    assert lateness.apply(bronze_df.filter("batch_id = '2'"), items_df) == set()
    assert lateness.table.partitions() == {"2024-01", "2024-03", None}

    refreshed_df = lateness.table.read()
    lateness.rebuild(bronze_df, items_df)
    assert_same_rows(refreshed_df, lateness.table.read())


def test_nightly_runs_sync_silver_with_source_and_publish_both_facts(
    spark, lake, awkward_dir
):
    source = ParquetSource(spark, awkward_dir)
    for batch_id in (*NIGHTLY_BATCH_IDS, NIGHTLY_BATCH_IDS[0]):
        run_nightly(source, lake, batch_id)
    silver = open_tables(spark, lake.root)
    assert set(silver) == set(source)
    for table in SOURCE_TABLES:
        assert_same_rows(silver[table], source[table])
    performance_df, risk_df = facts.read_facts(lake)
    assert_matches_sql(
        performance_df.drop(PICKUP_DAY), awkward_dir, plain_sql.DELIVERY_PERFORMANCE
    )
    assert_matches_sql(risk_df, awkward_dir, plain_sql.DELIVERY_RISK)
    assert_matches_sql(
        monthly_metrics(facts.read_facts(lake)), awkward_dir, MONTHLY_METRICS
    )


def test_overlap_window_propagates_late_delivery_to_gold_after_backfill(
    lake, source_of
):
    def make_source(**fields):
        return source_of(
            shop_orders=[order("o", "2024-03-20", due="2024-03-25", **fields)],
            order_items=[item("o")],
        )

    backfill_by_month(make_source(status="shipped"), lake)
    performance_df, _ = run_nightly(
        make_source(delivered="2024-04-01"), lake, NIGHTLY_BATCH_IDS[0]
    )
    assert_same_rows(
        performance_df.select("order_status", "is_delivery_late"), [("shipped", None)]
    )

    overlaps = {"shop_orders": timedelta(days=21)}
    performance_df, _ = run_nightly(
        make_source(delivered="2024-04-01"),
        lake,
        NIGHTLY_BATCH_IDS[1],
        overlaps=overlaps,
    )
    assert_same_rows(
        performance_df.select("order_status", "is_delivery_late"), [("delivered", 1)]
    )


def test_readers_see_previous_facts_after_partial_build_failure(
    lake, source_of, monkeypatch
):
    def make_source(order_id):
        return source_of(shop_orders=[order(order_id)], order_items=[item(order_id)])

    def raise_error(*_):
        raise RuntimeError("made to fail")

    facts.publish_facts(make_source("old"), lake)
    monkeypatch.setattr(facts, "scored_by_own_history", raise_error)
    with pytest.raises(RuntimeError):
        facts.publish_facts(make_source("new"), lake)
    assert [fact.first().order_id for fact in facts.read_facts(lake)] == ["old", "old"]


class MutableShopSource:
    """Source data covering five months and two sellers that tests can modify between nightly runs."""

    def __init__(self, lake, source_of):
        self.lake, self.source_of = lake, source_of
        self.rows = {
            "shop_orders": {
                str(month): order(
                    str(month),
                    f"2024-0{month}-10",
                    picked_up=f"2024-0{month}-12",
                    customer=str(month),
                )
                for month in range(1, 6)
            }
            | {"undated": order("undated")},
            "order_items": {
                order_id: item(
                    order_id,
                    seller="rare" if order_id == "2" else "s",
                    limit="2024-03-20",
                )
                for order_id in [*"12345", "undated"]
            },
            "customers": {
                str(month): customer(str(month), month, "SP") for month in range(1, 6)
            },
            "sellers": {"s": seller("s", 8, "SP"), "rare": seller("rare", 8, "SP")},
            "geolocation": {
                zip_prefix: point(zip_prefix, 0.0, float(zip_prefix))
                for zip_prefix in range(1, 10)
            },
            "order_reviews": {},
        }

    def night(self, **options):
        """Publish all rows to silver, check the refreshed facts against a full build, and return the months written."""
        source = self.source_of(
            **{table: rows.values() for table, rows in self.rows.items()}
        )
        tables = [
            facts.fact_table(self.lake, name)
            for name in (facts.PERFORMANCE, facts.RISK)
        ]
        paths_before = {path for table in tables for path in table.folders()}
        self.lake.publish("silver", {table: source[table] for table in self.rows})
        performance_df, risk_df = refresh.refresh_facts(self.lake, **options)
        assert_matches_sql(
            performance_df.drop(PICKUP_DAY), source.path, plain_sql.DELIVERY_PERFORMANCE
        )
        assert_matches_sql(risk_df, source.path, plain_sql.DELIVERY_RISK)
        return [
            sorted(
                path.rpartition("=")[2] for path in set(table.folders()) - paths_before
            )
            for table in tables
        ]


@pytest.fixture
def shop(lake, source_of):
    shop = MutableShopSource(lake, source_of)
    shop.night()
    return shop


def test_refresh_rewrites_only_affected_month_partitions(shop, lake):
    files_before = set(Path(lake.root, "gold").rglob("*"))
    shop.rows["sellers"]["s"]["seller_city"] = "respelt"
    shop.rows["geolocation"]["stray"] = point(1, 95.0, 0.0)
    assert (
        shop.night() == [[], []]
        and set(Path(lake.root, "gold").rglob("*")) == files_before
    )

    shop.rows["order_reviews"]["late"] = review("r", "1", 2)
    shop.rows["sellers"]["rare"] = seller("rare", 9, "RJ")
    shop.rows["geolocation"]["shifting"] = point(5, 1.0, 5.0)
    shop.rows["shop_orders"]["3"] |= {
        DELIVERY: at("2024-06-01"),
        ESTIMATE: at("2024-03-20"),
    }
    shop.rows["shop_orders"]["6"], shop.rows["order_items"]["6"] = order(
        "6", "2024-06-10"
    ), item("6")
    assert shop.night() == [
        ["2024-01", "2024-02", "2024-03", "2024-05", "2024-06"],
        ["2024-02", "2024-05", "2024-06"],
    ]


def test_late_pickup_rescores_later_sales_and_redated_orders_are_not_duplicated(shop):
    shop.rows["shop_orders"]["3"][PICKUP] = at("2024-03-25")
    shop.rows["shop_orders"]["2"][PURCHASE] = at("2022-02-10")
    shop.rows["shop_orders"]["undated"][PURCHASE] = at("2023-01-01")
    assert shop.night() == [
        ["2022-02", "2023-01", "2024-03"],
        ["2022-02", "2023-01", "2024-04", "2024-05"],
    ]


def test_interrupted_refresh_is_retried_on_next_run(shop, lake, monkeypatch):
    def raise_error(*_):
        raise RuntimeError("made to fail")

    del shop.rows["order_items"]["4"], shop.rows["customers"]["5"]
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made to fail"
    ):
        patch.setattr(refresh, "_rescore", raise_error)
        shop.night()
    assert [fact.count() for fact in facts.read_facts(lake)] == [6, 6]
    assert shop.night() == [["2024-05"], ["2024-05"]]


def test_policy_change_rebuilds_all_partitions(shop):
    assert [
        len(months) for months in shop.night(policy=RiskPolicy(medium_from=30.001))
    ] == [6, 6]


def test_refresh_across_edge_case_datasets_matches_full_build(shop):
    for seed in (3, 4):
        shop.rows = {
            table: dict(enumerate(generate_edge_case_tables(seed, size=60)[table]))
            for table in shop.rows
        }
        shop.night()
