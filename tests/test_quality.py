"""Test data quality rules and profiling on invalid data, including key constraint violations."""

import math
from decimal import Decimal

import pytest

from latewatch.quality import plain_sql, profile, rules
from latewatch.quality.addresses import state_corrections
from latewatch.quality.payments import find_unbalanced_orders
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import customer, item, order, payment, point, product, review, seller


@pytest.fixture
def broken(source_of):
    """Return tables that violate every rule exactly twice."""
    invalid_ids = (None, None, "twice", "twice", "twice")
    return source_of(
        customers=map(customer, ("c", *invalid_ids)),
        sellers=map(seller, ("s", *invalid_ids)),
        products=[
            *map(product, invalid_ids),
            product("p", weight_g=-1, width_cm=-1),
            product("q", height_cm=-1),
        ],
        shop_orders=[
            *map(order, invalid_ids),
            order(
                "a",
                "2024-01-02",
                approved="2024-01-01",
                delivered="2024-01-01",
                customer=None,
            ),
            order(
                "b",
                "2024-01-02",
                approved="2024-01-01",
                delivered="2024-01-01",
                customer="C",
            ),
            order(
                "simultaneous",
                "2024-01-02",
                approved="2024-01-02",
                delivered="2024-01-02",
            ),
        ],
        order_items=[
            item("a", 1, price="0.00", freight="-0.01"),
            item("a", 1, price="-1.00", freight="-1.00"),
            item("b", None, seller=None, product="unknown", freight="0.00"),
            item("b", None, seller="unknown", product=None, price=None),
        ],
        order_payments=[
            payment("a", position, value=value)
            for position, value in enumerate(("0", "-1", "1", None))
        ],
        order_reviews=[review("r", "a", score) for score in (0, 1, 5, 6, None)],
    )


def test_each_rule_detects_its_violations(broken):
    report_df = rules.quality_report(broken)
    assert collect_rows(report_df) == sorted(
        (rule.name, 2, "FAIL") for rule in rules.RULES
    )
    assert_matches_sql(report_df, broken.path, plain_sql.QUALITY_REPORT)


def test_passing_rules_are_sorted_first(source_of):
    *passed, failed = collect_rows(
        rules.quality_report(source_of(customers=[customer(None)]))
    )
    assert len(passed) == 17 and passed == sorted(passed)
    assert failed == ("CUSTOMERS_001_customer_id_not_null", 1, "FAIL")


def test_failing_rows_match_violation_counts(broken):
    rule_names = [
        rule.name
        for rule in rules.RULES
        if isinstance(rule, rules.ValueRule | rules.ForeignKeyRule)
    ]
    assert_same_rows(
        rules.find_failing_rows(broken).groupBy("check_name").count(),
        [(name, 2) for name in rule_names],
    )


def test_quality_report_supports_custom_rules(broken):
    custom_rules = [
        rules.ValueRule("free_shipping", "order_items", "freight_value = 0"),
        rules.ForeignKeyRule(
            "review_without_order", "order_reviews", "order_id", "shop_orders"
        ),
    ]
    expected = [("review_without_order", 0, "PASS"), ("free_shipping", 1, "FAIL")]
    assert collect_rows(rules.quality_report(broken, custom_rules)) == expected


def test_publish_profile_writes_all_outputs(lake, source_of):
    points = [
        point(None, 90.0, -180.0),
        point(None, math.nan, 180.1),
        point(1, None, 181.0),
    ]
    tables = source_of(
        geolocation=points,
        order_items=[item("o", price="0.01"), item("o", price="0.02")],
    )
    profile.publish_profile(tables, lake)
    outputs = lake.published("profile")

    assert set(outputs) == {
        "counts",
        "duplicate_keys",
        "duplicate_zips",
        "distributions",
        "statistics",
    }
    out_of_range_df = (
        outputs["counts"]
        .filter("metric = 'out_of_range'")
        .select("column_name", "value")
    )
    assert_same_rows(out_of_range_df, [("geolocation_lat", 1), ("geolocation_lng", 2)])
    assert_same_rows(outputs["duplicate_keys"], [("order_items", "o|1", 2)])
    assert_same_rows(outputs["duplicate_zips"], [(None, 2)])
    assert_same_rows(
        outputs["statistics"].filter("column_name = 'price'"),
        [("price", 0.01, 0.02, 0.015)],
    )


def test_payment_reconciliation_detects_one_cent_mismatch(source_of):
    tables = source_of(
        order_items=[
            item("even"),
            item("short"),
            item("unpaid", price=None, freight=None),
        ],
        order_payments=[
            payment("even", value="12"),
            payment("even", 2, value="-1"),
            payment("short", value="10.99"),
        ],
    )
    result_df = find_unbalanced_orders(
        tables["order_items"], tables["order_payments"]
    ).drop("billed", "paid")
    assert_same_rows(
        result_df,
        [
            ("short", Decimal("-0.01"), "underpaid"),
            ("unpaid", Decimal("0.00"), "no_payment"),
        ],
    )


def test_overriding_stored_state_requires_clear_majority(source_of):
    zip_states = {
        1: ("SP", "sp", "SP ", "RJ", None, None),
        2: ("SP",) * 3 + ("RJ",) * 3,
        3: ("SP", "SP"),
    }
    tables = source_of(
        geolocation=[
            point(prefix, 0.0, 0.0, state)
            for prefix, states in zip_states.items()
            for state in states
        ],
        customers=[
            customer("right", 1, "SP"),
            customer("wrong", 1, "RJ"),
            customer("split", 2, "MG"),
        ],
        sellers=[
            seller("blank", 1),
            seller("thin", 3, "MG"),
            seller("lower", None, "mg"),
        ],
    )
    expected = [
        ("wrong", "SP", "other_state"),
        ("blank", "SP", "missing"),
        ("lower", "MG", "spelling"),
    ]
    assert_same_rows(
        state_corrections(tables).select("id", "suggested_state", "reason"), expected
    )
