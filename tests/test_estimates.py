"""Tests that approximate aggregates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from latewatch.functions.plain_sql import LATE, MONTH, days
from latewatch.quality import queries as quality
from latewatch.quality.sketches import SKEW_PRONE_COLUMNS
from latewatch.reports import queries as reports
from latewatch.schemas import DELIVERY, PURCHASE
from tests.compare import run_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_delivery_percentiles(spark, data_dir):
    groups = defaultdict(list)
    query = f"""SELECT customer_state, {days(PURCHASE, DELIVERY)} AS days
        FROM shop_orders LEFT JOIN customers USING (customer_id) WHERE days IS NOT NULL ORDER BY days"""
    for state, value in run_duckdb(data_dir, query)[1]:
        groups[False, state].append(value)
        groups[True, None].append(value)

    actual = reports.approx_delivery_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.orders for row in actual} == {
        group: len(values) for group, values in groups.items()
    }
    for row in actual:
        values = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * row.orders), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row.orders), row.orders)
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )
        assert row.p50_days <= row.p90_days <= row.p99_days


def test_distinct_buyers(spark, data_dir):
    query = f"""SELECT period, count(*), count(DISTINCT buyer), count(DISTINCT buyer) FILTER (late = 1)
        FROM (SELECT unnest([{MONTH}, {MONTH}[:4], 'all']) AS period, customer_unique_id AS buyer, {LATE} AS late
              FROM shop_orders JOIN customers USING (customer_id) WHERE {PURCHASE} IS NOT NULL) GROUP BY 1"""
    exact = {period: counts for period, *counts in run_duckdb(data_dir, query)[1]}
    actual = reports.approx_distinct_buyers(spark, data_dir).collect()
    assert sorted(row.period for row in actual) == sorted(exact)
    for row in actual:
        orders, buyers, late_buyers = exact[row.period]
        assert (
            row.orders == orders
            and is_within_tolerance(row.buyers, buyers)
            and is_within_tolerance(row.late_buyers, late_buyers)
        )


def test_column_cardinality(spark, data_dir):
    actual = quality.approx_column_cardinality(spark, data_dir).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 37
    for table, column, non_null_rows, approx_distinct in actual:
        [(count, distinct)] = run_duckdb(
            data_dir, f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )[1]
        assert non_null_rows == count >= approx_distinct and is_within_tolerance(
            approx_distinct, distinct
        )


def test_heavy_keys(spark, data_dir):
    actual = quality.approx_heavy_keys(spark, data_dir).collect()
    for table, column in (
        (table, column)
        for table, columns in SKEW_PRONE_COLUMNS.items()
        for column in columns
    ):
        values = run_duckdb(
            data_dir,
            f"SELECT {column}::VARCHAR FROM {table} WHERE {column} IS NOT NULL",
        )[1]
        counts, total = Counter(value for (value,) in values), len(values)
        heavy_hitters = {
            row.key_value: row for row in actual if row.column_name == column
        }
        assert set(heavy_hitters) >= {
            value for value, count in counts.items() if count >= 0.01 * total
        }
        for value, row in heavy_hitters.items():
            assert row.total_rows == total and counts[value] >= 0.005 * total
            assert abs(row.estimated_rows - counts[value]) <= math.ceil(0.005 * total)
