"""Tests for the dashboard panels on handcrafted orders, and for refreshing the published panels."""

import pytest

from latewatch.dashboard import insights, queries
from latewatch.dashboard import plain_sql as sql
from latewatch.dashboard.view import (
    STATUS_LABELS,
    WATCHLIST_LABELS,
    Dashboard,
    Selection,
)
from latewatch.gold.facts import publish_facts, read_facts
from latewatch.plans.dashboard import refresh_dashboard
from latewatch.session import create_local_df
from latewatch.sources.lake import Lake
from latewatch.sources.parquet import ParquetSource
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import item, order

SCOPED_PANELS = {
    "kpi_overview": sql.KPI_OVERVIEW,
    "delivery_status_split": sql.DELIVERY_STATUS_SPLIT,
    "delay_reason": sql.DELAY_REASON,
    "high_risk_watchlist": sql.HIGH_RISK_WATCHLIST,
    "top_risk_sellers": sql.TOP_RISK_SELLERS,
    "state_risk": sql.STATE_RISK,
    "distance_vs_late_rate": sql.DISTANCE_VS_LATE_RATE,
    "late_summary": sql.LATE_SUMMARY,
    "risk_momentum": sql.RISK_MOMENTUM,
    "worst_seller": sql.WORST_SELLER,
    "geography": sql.GEOGRAPHY,
}


@pytest.fixture
def years_dir(source_of):
    """Write orders by year: 2021 (one on time), 2022 (none), 2023 (late, on time and open) and 2024 (one late)."""
    orders = [
        order("2021", "2021-05-01", delivered="2021-05-03", due="2021-05-03"),
        order("late", "2023-01-01", delivered="2023-01-11", due="2023-01-10"),
        order("punctual", "2023-01-01", delivered="2023-01-05", due="2023-01-10"),
        order("open", "2023-02-01", due="2023-02-10", status="shipped"),
        order("2024", "2024-01-01", delivered="2024-01-09", due="2024-01-02"),
        order("undated", delivered="2024-01-09", due="2024-01-02"),
    ]
    items = [item(row["order_id"]) for row in orders] + [
        item("late", 2),
        item("late", 3),
    ]
    return source_of(
        shop_orders=[*orders, order("itemless", "2025-01-01")], order_items=items
    ).path


def test_available_years_are_descending_and_require_items(spark, years_dir):
    assert collect_rows(queries.available_years(spark, years_dir)) == [
        (2024, True),
        (2023, False),
        (2021, False),
    ]


def test_open_orders_are_excluded_from_late_rate_but_count_as_on_time(spark, years_dir):
    assert collect_rows(queries.yearly_summary(spark, years_dir)) == [
        (2021, 1, 0.0),
        (2023, 3, 50.0),
        (2024, 1, 100.0),
    ]
    split_df = queries.delivery_status_split(spark, years_dir).filter(
        "scope IN ('2023', 'all')"
    )
    late, on_time = "Late Delivery", "On Time"
    assert_same_rows(
        split_df,
        [
            ("2023", late, 1),
            ("2023", on_time, 2),
            ("all", late, 3),
            ("all", on_time, 3),
        ],
    )


def test_year_over_year_deltas_require_consecutive_years(spark, years_dir):
    columns = (
        "scope",
        "total_orders",
        "late_delivery_rate_delta",
        "avg_delivery_days_delta",
    )
    expected = [
        ("2021", 1, None, None),
        ("2023", 3, None, None),
        ("2024", 1, 50.0, 1.0),
        ("all", 6, None, None),
    ]
    assert_same_rows(queries.kpi_overview(spark, years_dir).select(*columns), expected)


def test_late_summary_preserves_null_rate_for_latest_month(spark, years_dir):
    expected = [
        ("2021", 0.0, 0.0, 0.0, None, None),
        ("2023", None, 50.0, 33.3, None, None),
        ("2024", 100.0, 100.0, 100.0, "+50.00", "up"),
        ("all", 100.0, 50.0, 50.0, None, None),
    ]
    assert_same_rows(queries.insight_late_summary(spark, years_dir), expected)


def test_top_risk_sellers_exceed_min_items_and_break_ties_by_id(spark, source_of):
    shipping_limits = {"too few": ["2024-01-01"] * 2, "no limits": [None] * 3}
    shipping_limits |= dict.fromkeys(
        ("second of two", "first of two"), ("2024-01-01", "2024-01-02", None)
    )
    item_specs = [
        (name, limit) for name, limits in shipping_limits.items() for limit in limits
    ]
    items = [
        item("o", position, seller=name, limit=limit)
        for position, (name, limit) in enumerate(item_specs)
    ]
    path = source_of(
        shop_orders=[order("o", picked_up="2024-01-02")], order_items=items
    ).path

    ranked_df = queries.top_risk_sellers(spark, path, min_items=2)
    expected = [
        (1, "first of two", 3, 50.0),
        (2, "second of two", 3, 50.0),
        (3, "no limits", 3, None),
    ]
    assert_same_rows(ranked_df.drop("scope"), expected)
    assert_same_rows(
        insights.worst_seller(ranked_df),
        [("all", "first of two", "first of...", 3, 50.0, 2)],
    )
    assert (
        insights.worst_seller(ranked_df, tolerance_pct=50)
        .first()
        .sellers_over_threshold
        == 0
    )


def test_momentum_lags_three_rows_or_falls_back_to_first_row(spark):
    high_risk_pcts = {
        "2023-01": 1.0,
        "2023-02": 15.05,
        "2023-07": 20.0,
        "2023-08": 3.0,
        "2023-12": 15.0,
    }
    high_risk_pcts |= {"2024-01": 15.0, "2024-06": 15.04}
    expected = [
        ("2023", "2023-12", 15.0, "2023-02", 15.05, -0.05, "down", False),
        ("2024", "2024-06", 15.04, "2024-01", 15.0, 0.04, "stable", True),
        ("all", "2024-06", 15.04, "2023-08", 3.0, 12.04, "up", True),
    ]
    trend_df = create_local_df(
        spark, high_risk_pcts.items(), "period string, high_risk_pct double"
    )
    assert_same_rows(insights.risk_momentum(trend_df), expected)


@pytest.fixture(scope="module")
def lake_with_facts(spark, medium_dir):
    lake = Lake.scratch(spark)
    publish_facts(ParquetSource(spark, medium_dir), lake)
    return lake


@pytest.mark.parametrize(
    ("year", "scope"), [(None, "2024"), (2023, "2023"), ("all", "all"), (1999, "1999")]
)
def test_panels_from_published_facts_match_reference_sql(
    lake_with_facts, medium_dir, year, scope
):
    dashboard = Dashboard(*read_facts(lake_with_facts), Selection(year))
    year_filter = f"'{scope}' IN ('all', period[:4])"
    reference_sql = {
        "available_years": sql.AVAILABLE_YEARS,
        "yearly_summary": sql.YEARLY_SUMMARY,
        "late_rate_trend": f"SELECT * FROM ({sql.LATE_RATE_TREND}) WHERE {year_filter}",
        "risk_level_trend": f"SELECT * FROM ({sql.RISK_LEVEL_TREND}) WHERE {year_filter}",
    } | {
        name: f"SELECT * FROM ({query}) WHERE scope = '{scope}'"
        for name, query in SCOPED_PANELS.items()
    }

    panels = dashboard.panels() | dashboard.key_points()
    assert dashboard.scope == scope and set(panels) == set(reference_sql)
    for name, panel_df in panels.items():
        assert_matches_sql(panel_df, medium_dir, reference_sql[name])


def test_refresh_overwrites_panels_and_applies_labels(lake_with_facts):
    refresh_dashboard(lake_with_facts, key_points=True)
    refresh_dashboard(
        lake_with_facts, Selection("all", watchlist_limit=3, min_seller_items=10**6)
    )
    panels = lake_with_facts.published("dashboard")
    assert len(panels) == 11
    assert panels["high_risk_watchlist"].columns == [
        "scope",
        *WATCHLIST_LABELS.values(),
    ]
    assert (
        panels["high_risk_watchlist"].count(),
        panels["top_risk_sellers"].count(),
    ) == (3, 0)
    statuses_df = panels["delivery_status_split"].select("scope", "delivery_status")
    assert_same_rows(statuses_df, [("all", label) for label in STATUS_LABELS.values()])


@pytest.mark.parametrize(
    "choice",
    [
        {"year": "2023 OR 1=1"},
        {"year": 2023.5},
        {"watchlist_limit": "20"},
        {"seller_limit": True},
        {"min_seller_items": -1},
    ],
    ids=str,
)
def test_selection_requires_non_negative_integers(choice):
    with pytest.raises(ValueError, match="whole number"):
        Selection(**choice)
