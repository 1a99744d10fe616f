"""Tests for the ingestion audits."""

from datetime import date, timedelta

from latewatch.ingest.audit import stale_orders
from latewatch.ingest.checksums import compare_tables
from latewatch.ingest.health import landing_calendar, overlap_coverage
from tests.compare import assert_same_rows
from tests.rows import bronze_row, order, review, seller


def test_detects_stale_missed_and_deleted_orders(source_of):
    unchanged = order("same", "2024-01-01")
    deleted = order("gone", "2024-01-31")
    tables = source_of(
        shop_orders=[
            unchanged,
            order("moved on", "2024-01-02", delivered="2024-01-09"),
            order("stored late", "2024-01-31"),
            order("waiting", "2024-02-01"),
            order("undated"),
        ],
        bronze_orders=[
            bronze_row(unchanged | {"order_status": "shipped"}, "1"),
            *(
                bronze_row(row, "2")
                for row in (
                    unchanged,
                    deleted,
                    order("moved on", "2024-01-02", status="shipped"),
                )
            ),
        ],
    )
    expected = [
        (
            "moved on",
            "stale",
            "delivered",
            "shipped",
            "order_status,order_delivered_customer_date",
        ),
        ("stored late", "missed", "delivered", None, None),
        ("gone", "deleted", None, "delivered", None),
    ]
    assert_same_rows(
        stale_orders(tables["shop_orders"], tables["bronze_orders"]), expected
    )


def test_checksums_ignore_row_order_and_detect_content_changes(source_of):
    first = review("r1", "o")
    second = review("r2", "o")
    source = source_of(
        sellers=[seller("a"), seller("b")],
        shop_orders=[order("o", approved="2024-01-01")],
        order_reviews=[first, first, second],
    )
    target = source_of(
        sellers=[seller("b"), seller("a")],
        shop_orders=[order("o", picked_up="2024-01-01")],
        order_reviews=[second, second, second],
    )
    expected = [
        ("sellers", 2, 2, True),
        ("shop_orders", 1, 1, False),
        ("order_reviews", 3, 3, False),
    ]
    expected.append(("products", 0, 0, True))
    assert_same_rows(
        compare_tables(source, target, [row[0] for row in expected]), expected
    )


def test_landing_calendar_flags_anomalous_loads(source_of):
    daily_counts = dict.fromkeys(range(1, 9), 4) | {11: 12, 12: 1, 13: 9, 14: 4, 15: 4}
    bronze_rows = [
        bronze_row(order(f"{day}-{i}"), f"b{day:02d}", f"2024-01-{day:02d}")
        for day, row_count in daily_counts.items()
        for i in range(row_count)
    ]
    bronze_rows += [
        bronze_row(order("14-0"), "b14", day) for day in ("2024-01-14", "2024-01-15")
    ]
    calendar_df = landing_calendar(
        source_of(bronze_orders=bronze_rows)["bronze_orders"]
    )
    findings = ["ok"] * 8 + [
        "missing",
        "missing",
        "ok",
        "low",
        "high",
        "repeated",
        "retried",
    ]
    expected = [
        (date(2024, 1, 1) + timedelta(offset), finding)
        for offset, finding in enumerate(findings)
    ]
    assert_same_rows(calendar_df.select("day", "finding"), expected)


def test_longer_overlap_window_reduces_stale_orders(source_of):
    orders = [
        order("untouched", "2024-01-01"),
        order("just in reach", "2024-01-01", delivered="2024-01-08"),
        order(
            "just out of reach",
            "2024-01-02",
            picked_up="2024-01-09 00:00:01",
            delivered="2024-01-03",
        ),
        order("times out of order", "2024-01-02", approved="2023-01-01"),
        order("undated", delivered="2024-05-01"),
    ]
    coverage_df = overlap_coverage(
        source_of(shop_orders=orders)["shop_orders"], (0, 7, 8)
    )
    assert_same_rows(
        coverage_df, [(0, 4, 2, 50.0, 0.0), (7, 4, 1, 25.0, 14.0), (8, 4, 0, 0.0, 16.0)]
    )
