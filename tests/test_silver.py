"""Tests for silver tables: deduplication, snapshots, history tracking and quarantine."""

from dataclasses import replace

import pytest
from latewatch.plans.sync import sync_table
from latewatch.schemas import PURCHASE
from latewatch.session import create_local_df
from latewatch.silver import snapshots
from latewatch.silver.cleaning import deduplicate_reviews, validate_items
from latewatch.silver.current import KeyedSilverTable
from latewatch.silver.history import status_stages
from latewatch.sources.bronze import Batch
from tests.compare import assert_same_rows
from tests.rows import at, item, bronze_row, order, product, review, seller

NIGHTLY_BATCHES = [Batch.named(f"2024040{day}T020000") for day in (1, 2, 3)]
REFRESHED_TABLES = ("sellers", "shop_orders", "order_reviews")


@pytest.fixture
def copies(source_of):
    return lambda *rows: source_of(bronze_orders=rows)["bronze_orders"]


def test_rebuild_ranks_by_batch_id_before_ingestion_date(lake, copies):
    bronze_df = copies(
        bronze_row(order("a", "2024-01-01", status="retried later"), "1", "2024-09-09"),
        bronze_row(order("a", "2024-01-01", status="first try"), "2", "2024-01-02"),
        *[bronze_row(order("a", status=None), "2", "2024-01-03")] * 2,
    )
    silver = KeyedSilverTable(lake, "shop_orders")
    for _ in range(2):
        assert_same_rows(
            silver.rebuild(bronze_df).select("order_id", "order_status", PURCHASE),
            [("a", None, None)],
        )


def test_merge_reports_actions_and_is_idempotent(lake, copies):
    silver = KeyedSilverTable(lake, "shop_orders")
    initial_df = copies(
        *(
            bronze_row(order(key, "2024-01-01"), "2")
            for key in ("same", "changed", "absent", "overtaken")
        )
    )
    silver.rebuild(initial_df)
    incoming_df = copies(
        bronze_row(order("same", "2024-01-01"), "3"),
        bronze_row(order("changed", "2024-02-01", status=None), "3"),
        bronze_row(order("new"), "3"),
        bronze_row(order("overtaken", status="shipped"), "1"),
    )
    actions = [
        ("same", "unchanged"),
        ("changed", "updated"),
        ("new", "inserted"),
        ("overtaken", "untouched"),
    ]
    assert_same_rows(silver.merge_with_actions(incoming_df), actions)

    for batch_df in (incoming_df, initial_df):
        silver.merge(batch_df)
    expected = [
        ("same", "3"),
        ("changed", "3"),
        ("new", "3"),
        ("absent", "2"),
        ("overtaken", "2"),
    ]
    assert_same_rows(silver.read().select("order_id", "batch_id"), expected)
    assert silver.table.version() == 2


def make_nightly_source(source_of, night_index):
    """Build a source that adds an order and a duplicated review each night, and replaces its only seller."""
    days = [f"2024-03-0{day + 1}" for day in range(night_index + 1)]
    return source_of(
        sellers=[seller(f"s{night_index}")],
        shop_orders=[order(day, day) for day in days],
        order_reviews=[review("r", day, created=day) for day in days] * 2,
    )


def make_nightly_review_source(source_of):
    """Build three nightly review sources with inserts (some late-arriving or at the watermark) and one delete."""
    old_rows = [review("undated", "o"), review("old", "o", created="2024-01-01")]
    duplicates = [review("twice", "o", created="2024-03-20")] * 2
    late_rows = [
        review("on the mark", "o", created="2024-03-20"),
        review("at the edge", "o", created="2024-03-10"),
    ]
    new_rows = [review("new", "o", created="2024-03-31")]
    nightly_rows = [
        [*old_rows, *duplicates, review("withdrawn", "o", created="2024-03-15")],
        [*old_rows, *duplicates, *late_rows, *new_rows],
        [
            *old_rows,
            *duplicates,
            *late_rows,
            *new_rows,
            *new_rows,
            review("late again", "o", created="2024-03-21"),
        ],
    ]
    return [source_of(order_reviews=rows) for rows in nightly_rows]


@pytest.fixture
def seller_snapshots(source_of):
    zips_by_seller = {
        "steady": (None, None, None, None),
        "moves back": (1, 2, 1, 1),
        "returns": (1, ..., 1, ...),
    }
    rows = [
        bronze_row(seller(seller_id, zip_prefix), f"b{batch_number}", "2024-01-02")
        for seller_id, history in zips_by_seller.items()
        for batch_number, zip_prefix in enumerate(history, 1)
        if zip_prefix is not ...
    ]
    return source_of(
        bronze_sellers=[*rows, *rows[:4], bronze_row(seller("superseded"), "b4")]
    )["bronze_sellers"]


def test_latest_snapshot_excludes_deleted_rows(seller_snapshots):
    assert_same_rows(
        snapshots.get_latest_snapshot(seller_snapshots).select("seller_id"),
        [("steady",), ("moves back",)],
    )


def test_scd2_closes_versions_on_change_or_delete(seller_snapshots):
    expected = [
        ("steady", 1, None, "b1", None, True),
        ("moves back", 1, 1, "b1", "b2", False),
        ("moves back", 2, 2, "b2", "b3", False),
        ("moves back", 3, 1, "b3", None, True),
        ("returns", 1, 1, "b1", "b2", False),
        ("returns", 2, 1, "b3", "b4", False),
    ]
    assert_same_rows(
        snapshots.build_scd2_history(
            seller_snapshots, "seller_id", ["seller_zip_code_prefix"]
        ),
        expected,
    )


def test_diff_snapshots_reports_added_changed_and_removed_rows(seller_snapshots):
    expected = [
        ("b2", "moves back", "changed", 1, 2),
        ("b3", "moves back", "changed", 2, 1),
        ("b2", "returns", "removed", 1, None),
        ("b3", "returns", "added", None, 1),
        ("b4", "returns", "removed", 1, None),
    ]
    assert_same_rows(
        snapshots.diff_snapshots(
            seller_snapshots, "seller_id", {"seller_zip_code_prefix": "zip"}
        ),
        expected,
    )


def test_status_stages_ignore_duplicates_and_batch_gaps(copies):
    status_by_batch = {"1": "shipped", "4": "shipped", "5": None, "6": "shipped"}
    rows = [
        bronze_row(order("a", status=status), batch_id)
        for batch_id, status in status_by_batch.items()
    ]
    expected = [
        ("a", 1, "shipped", None, "1", "4", 2),
        ("a", 2, None, "shipped", "5", "5", 1),
        ("a", 3, "shipped", None, "6", "6", 1),
    ]
    assert_same_rows(status_stages(copies(*rows, *rows)), expected)


def test_deduplicate_reviews_counts_duplicates_and_quarantines_null_keys(
    lake, source_of
):
    rows = [
        review("r", "o", 5),
        review("r", "o", 1, answered="2024-01-02"),
        *[review("r", "o", 2, answered="2024-01-02")] * 2,
        review("r", "other", 9),
        review(None, "o"),
        review("r", None),
    ]
    quarantine = lake.table("quarantine", "order_reviews")
    deduplicated_df = deduplicate_reviews(
        source_of(order_reviews=rows)["order_reviews"], lake
    )
    assert_same_rows(
        deduplicated_df.select("order_id", "review_score", "copies"),
        [("o", 2, 4), ("other", 9, 1)],
    )
    assert_same_rows(
        quarantine.read().select("review_id", "order_id"), [(None, "o"), ("r", None)]
    )


def test_validate_items_quarantines_invalid_rows_with_all_reasons(lake, source_of):
    items = [
        item("o", 1, price=None, freight=None),
        item("o", 2, price="0.00", freight="0.00"),
        item("O", 1, seller="x", product="x", freight="-0.01"),
    ]
    tables = source_of(
        order_items=items,
        shop_orders=[order("o")],
        products=[product("p")],
        sellers=[seller("s")],
    )
    silver = lake.table("silver", "clean_items")
    for _ in range(2):
        quarantined_df = validate_items(tables, lake)
    reasons = [
        ("invalid_price",),
        ("invalid_freight,order_missing,product_missing,seller_missing",),
    ]
    assert_same_rows(quarantined_df.select("reasons"), reasons)
    assert_same_rows(silver.read().select("order_id", "order_item_id"), [("o", 1)])


def test_sync_table_uses_watermark_column_and_removes_deleted_keys(spark, lake):
    def run_sync(night_index, *rows, column="edited"):
        rows = [(code, discount, at(edited_at)) for code, discount, edited_at in rows]
        coupons = create_local_df(
            spark, rows, "code string, off int, edited timestamp_ntz"
        )
        return sync_table(
            {"coupons": coupons},
            lake,
            "coupons",
            ["code"],
            column,
            NIGHTLY_BATCHES[night_index].batch_id,
        )

    for column in ("off", "absent"):
        with pytest.raises(ValueError, match=column):
            run_sync(0, column=column)
    assert lake.control.history().isEmpty()

    run_sync(
        0,
        ("edited", 1, "2020-01-01"),
        ("on the mark", 2, "2024-01-01"),
        ("deleted", 3, None),
    )
    second_snapshot = [
        ("edited", None, "2024-01-02"),
        ("on the mark", 9, "2024-01-01"),
        ("undated", 4, None),
    ]
    expected = [
        ("edited", None, NIGHTLY_BATCHES[1].batch_id),
        ("on the mark", 2, NIGHTLY_BATCHES[0].batch_id),
    ]
    for _ in range(2):
        assert_same_rows(
            run_sync(1, *second_snapshot).select("code", "off", "batch_id"), expected
        )
