"""Tests that interrupted or repeated extracts neither lose nor duplicate rows."""

from dataclasses import replace
from datetime import date

import pytest

from latewatch.ingest import queries
from latewatch.ingest.plain_sql import WATERMARK_COVERAGE, MONTHLY_BATCHES
from latewatch.sources.bronze import Batch
from latewatch.sources.control import FULL, LoadControl, default_rules
from tests.rows import at, customer, item, order, review

FIRST, SECOND, THIRD = (Batch.named(f"2024040{day}T020000") for day in (1, 2, 3))
ORDERS, ITEMS, REVIEWS = INCREMENTAL_TABLES = (
    "shop_orders",
    "order_items",
    "order_reviews",
)

JANUARY_TABLES = {
    "customers": [customer("c")],
    ORDERS: [
        order("early", "2024-01-05"),
        order("itemless", "2024-01-20"),
        order("undated"),
    ],
    ITEMS: [item("early"), item("undated"), item("unknown")],
    REVIEWS: [review("r1", "early", created="2024-01-10"), review("r2", "early")],
}
MARCH_TABLES = {
    "customers": [customer("c"), customer("d")],
    ORDERS: [
        *JANUARY_TABLES[ORDERS],
        order("on the mark", "2024-01-20"),
        order("new", "2024-03-10 02:30:00.5"),
    ],
    ITEMS: [*JANUARY_TABLES[ITEMS], item("itemless"), item("new"), item("new", 2)],
    REVIEWS: [
        *JANUARY_TABLES[REVIEWS],
        *[review("r3", "new", created="2024-03-20")] * 2,
    ],
}


@pytest.fixture
def lake(lake):
    lake.control.seed(default_rules())
    return lake


def read_bronze_order_ids(lake, table, batch):
    return sorted(
        row.order_id for row in lake.bronze.read_batch(table, batch.batch_id).collect()
    )


def crash_before_success(monkeypatch, should_fail, error=RuntimeError):
    """Fail runs matching ``should_fail`` after their rows are written but before they are marked successful."""
    original_succeed = LoadControl.succeed

    def patched_succeed(control, run, *args, **kwargs):
        if should_fail(run):
            raise error("made to fail")
        return original_succeed(control, run, *args, **kwargs)

    monkeypatch.setattr(LoadControl, "succeed", patched_succeed)


def test_reseeding_preserves_configured_rules(lake):
    lake.control.configure(replace(lake.control.rule(ORDERS), load_type=FULL))
    lake.control.seed(default_rules())
    assert lake.control.state().count() == 9
    assert lake.control.rule(ORDERS).load_type == FULL
