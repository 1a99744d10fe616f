"""Test operational reports on small datasets with hand-calculated expected results."""

from datetime import date

import pytest

from latewatch.gold.orders import last_trading_day, with_calendar
from latewatch.reports import buyers, lateness, logistics, queries, scores
from latewatch.schemas import DAY
from latewatch.session import create_local_df
from tests.compare import assert_same_rows
from tests.rows import customer, item, order


def test_rolling_window_spans_thirty_calendar_days(spark, source_of):
    pickups = ("2024-01-01", "2024-01-30 23:59", "2024-01-31")
    path = source_of(
        shop_orders=[order(timestamp, picked_up=timestamp) for timestamp in pickups],
        order_items=[
            *(item(pickups[0], position, limit="2023-12-31") for position in range(20)),
            *(item(timestamp, limit="2024-02-01") for timestamp in pickups[1:]),
        ],
    ).path
    result_df = queries.seller_rolling_late_rate(spark, path).select(
        "window_items", "window_late", "alert"
    )
    assert_same_rows(result_df, [(20, 20, False), (21, 20, True), (2, 0, False)])


def test_backlog_tracks_purchases_deliveries_and_due_dates(source_of):
    orders = [
        order("late", "2024-01-01", due="2024-01-03", delivered="2024-01-05"),
        order(
            "on the day", "2024-01-01", due="2024-01-03", delivered="2024-01-03 18:00"
        ),
        order("due before it was bought", "2024-01-05", due="2024-01-01", status=None),
        order("canceled", "2024-01-02", status="canceled"),
        order("delivered before it was bought", "2024-01-04", delivered="2024-01-02"),
    ]
    expected_by_day = {1: (2, 0, 2, 0), 3: (0, 1, 1, 1), 5: (1, 1, 1, 1)}
    backlog_df = logistics.open_order_backlog(
        source_of(shop_orders=orders)["shop_orders"]
    )
    assert_same_rows(
        backlog_df,
        [(date(2024, 1, day), *counts) for day, counts in expected_by_day.items()],
    )


def test_delay_is_attributed_to_carrier_only_if_all_shipping_limits_are_known_and_met(
    source_of,
):
    limits = {
        "seller": (None, "2024-01-01"),
        "unknown": (None, "2024-01-02"),
        "carrier": ("2024-01-02", "2024-01-03"),
    }
    tables = source_of(
        shop_orders=[
            order(
                cause,
                picked_up="2024-01-02",
                delivered=f"2024-01-1{days_late}",
                due="2024-01-10",
            )
            for days_late, cause in enumerate(limits, 1)
        ],
        order_items=[
            item(cause, line, limit=limit)
            for cause in limits
            for line, limit in enumerate(limits[cause])
        ],
    )
    result_df = lateness.late_orders_by_cause(
        tables["shop_orders"], tables["order_items"]
    ).select("cause", "share", "avg_days_late")
    assert_same_rows(
        result_df,
        [("seller", 1 / 3, 1.0), ("unknown", 1 / 3, 2.0), ("carrier", 1 / 3, 3.0)],
    )


def test_delivery_estimate_adds_minimum_days_to_meet_target_late_rate(spark):
    delays = [-2.0] * 7 + [0.0, 2.0, 2.001]
    rows = [(str(i), 10.0, days) for i, days in enumerate(delays)]
    items_df = create_local_df(
        spark, rows, "order_id string, distance_km double, days_past_estimate double"
    )
    result_df = logistics.promise_by_band(items_df, (5, 10, 20)).select(
        "target_pct", "extra_days", "late_rate_after"
    )
    assert_same_rows(result_df, [(5, 3, 0.0), (10, 2, 10.0), (20, 0, 20.0)])


def test_order_is_flagged_by_max_item_risk_score(spark):
    rows = [
        ("a", 10.0, 1),
        ("a", 50.0, 1),
        ("b", 49.99, 0),
        ("c", 0.0, 1),
        ("open", 99.0, None),
    ]
    items_df = create_local_df(
        spark, rows, "order_id string, risk_score double, is_delivery_late int"
    )
    expected = [
        (0, 2, 1, 0, 0, 2 / 3, 1.0),
        (50, 1, 0, 1, 1, 1.0, 0.5),
        (51, 0, 0, 2, 1, None, 0.0),
    ]
    assert_same_rows(scores.score_backtest(items_df, (0, 50, 51)), expected)


def test_drift_is_reported_only_when_score_distribution_shifts(spark):
    scores_by_month = {1: (5.0, 25.0), 2: (5.0, 25.0), 3: (25.0, 100.0)}
    rows = [
        (date(2024, month, 1), score)
        for month, values in scores_by_month.items()
        for score in values * 50
    ]
    items_df = with_calendar(
        create_local_df(spark, rows, f"{DAY} date, risk_score double")
    )
    result_df = scores.score_drift(items_df).select("month", "drift")
    assert_same_rows(
        result_df, [("2024-01", None), ("2024-02", "none"), ("2024-03", "major")]
    )


def test_delivery_time_curve_right_censors_open_orders(source_of):
    tables = source_of(
        shop_orders=[
            order("fast", "2024-01-01", delivered="2024-01-03"),
            order("slow", "2024-01-01", delivered="2024-01-07"),
            order("young", "2024-01-07", status="shipped"),
            order("arrives tomorrow", "2024-01-01", delivered="2024-01-11"),
            order("canceled", "2024-01-01", status="canceled"),
            order("delivered at an unknown time", "2024-01-01"),
        ]
    )
    curve_df = buyers.delivery_time_curve(
        tables["shop_orders"], tables["customers"], date(2024, 1, 10)
    )
    assert_same_rows(
        curve_df, [(None, 2, 4, 1, 1 / 4), (None, 6, 2, 1, 1 - 3 / 4 * 1 / 2)]
    )


def test_repeat_purchases_match_buyers_across_customer_ids(source_of):
    tables = source_of(
        customers=[
            customer("a"),
            customer("a again", buyer="a"),
            customer("b"),
            customer("recent"),
            customer("c"),
        ],
        shop_orders=[
            order(
                "1",
                "2024-01-01",
                delivered="2024-01-05 18:00",
                due="2024-01-05",
                customer="a",
            ),
            order(
                "2",
                "2024-01-15",
                delivered="2024-01-30",
                due="2024-01-20",
                customer="a again",
            ),
            order(
                "3",
                "2024-01-01",
                delivered="2024-01-09",
                due="2024-01-05",
                customer="b",
            ),
            order("4", "2024-01-09", customer="b"),
            order("5", "2024-01-20", customer="b"),
            order(
                "6",
                "2024-01-20",
                delivered="2024-01-22",
                due="2024-01-25",
                customer="recent",
            ),
            order("7", "2024-01-01", delivered="2024-01-05", due="2024-01-05"),
        ],
    )
    result_df = buyers.repeat_purchase_by_delay(
        tables["shop_orders"], tables["customers"], date(2024, 1, 31), 10
    )
    assert_same_rows(
        result_df,
        [
            ("on time", 1, 0, 0.0),
            ("late on the day", 1, 1, 100.0),
            ("4-7 days late", 1, 0, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("purchases", "expected"),
    [
        ([None], None),
        (["2024-01-05"], date(2024, 1, 5)),
        (
            ["0024-01-01", "2024-01-01", "2024-01-05", "2042-01-03", "2204-01-03"],
            date(2024, 1, 5),
        ),
        (
            ["2024-01-05"] * 3000 + ["2024-01-25"] + ["2042-01-03"] * 30,
            date(2024, 1, 5),
        ),
    ],
    ids=["undated", "alone", "mistyped years", "many mistakes"],
)
def test_last_trading_day_ignores_outlier_dates(source_of, purchases, expected):
    orders_df = source_of(
        shop_orders=[order(str(i), day) for i, day in enumerate(purchases)]
    )["shop_orders"]
    assert last_trading_day(orders_df) == expected
