"""The delivery performance and delivery risk fact tables, with one row per item that has a matching order."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from latewatch.gold.marketplace import Marketplace
from latewatch.gold.risk import (
    DEFAULT_POLICY,
    PICKUP_YEAR,
    RiskPolicy,
    daily_pickups,
    scored_by_own_history,
)
from latewatch.operators.ids import pack_ids, unpack_ids
from latewatch.schemas import CALENDAR_KEYS, DAY, MONTH, PICKUP_DAY, YEAR, Tables
from latewatch.session import run_concurrently
from latewatch.sources.lake import Lake
from latewatch.sources.tables import Table

GOLD_TABLES = PERFORMANCE, RISK, PICKUPS = (
    "fact_delivery_performance",
    "fact_delivery_risk",
    "seller_pickups",
)
FACT_INPUTS = (
    "shop_orders",
    "order_items",
    "order_reviews",
    "customers",
    "sellers",
    "geolocation",
)

PERFORMANCE_COLUMNS = (
    "order_id",
    "order_item_id",
    "seller_id",
    "order_status",
    "is_delivery_late",
    "is_seller_late",
    "seller_processing_days",
    "carrier_transit_days",
    "total_delivery_days",
    "avg_review_score",
    "customer_state",
    "seller_state",
    "customer_lat",
    "customer_lng",
    "distance_km",
    *CALENDAR_KEYS,
)
RISK_COLUMNS = (
    "order_id",
    "order_item_id",
    "seller_id",
    "customer_state",
    "seller_state",
    "distance_km",
    "seller_late_rate",
    "avg_processing_days",
    "risk_score",
    "risk_level",
    DAY,
    MONTH,
    YEAR,
)


class Facts(NamedTuple):
    """The performance and risk facts from a single build."""

    performance: DataFrame
    risk: DataFrame


def delivery_performance(tables: Tables) -> DataFrame:
    """Build the performance fact: lateness, stage durations, review score and distance per item."""
    return (
        Marketplace(tables)
        .routed_items(with_reviews=True)
        .selectExpr(*PERFORMANCE_COLUMNS)
    )


def delivery_risk(tables: Tables, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Build the risk fact: each item's delivery risk as of its purchase date."""
    extra_columns = ("order_id", "order_item_id", "customer_state", "seller_state")
    return (
        Marketplace(tables)
        .scored_items(*extra_columns, policy=policy)
        .selectExpr(*RISK_COLUMNS)
    )


def build_stored_performance(tables: Tables) -> DataFrame:
    """Build the performance fact for storage, adding the pickup date so the risk fact needs no other table."""
    return (
        Marketplace(tables)
        .routed_items(with_reviews=True)
        .selectExpr(*PERFORMANCE_COLUMNS, PICKUP_DAY)
    )


def fact_table(lake: Lake, name: str) -> Table:
    """Return one of the ``GOLD_TABLES``. The facts are partitioned and rewritten by purchase month."""
    return lake.table("gold", name, PICKUP_YEAR if name == PICKUPS else MONTH)


def publish_facts(
    tables: Tables, lake: Lake, policy: RiskPolicy = DEFAULT_POLICY
) -> Facts:
    """Fully rebuild both facts and the daily seller pickups, and publish them once all are written."""
    joined = build_stored_performance(
        {name: pack_ids(tables[name]) for name in FACT_INPUTS}
    )
    performance = fact_table(lake, PERFORMANCE).replace(
        unpack_ids(joined.hint("rebalance", MONTH))
    )
    items = pack_ids(performance)
    # Neither write needs a shuffle: the scores are already clustered by month, and the pickups span few years.
    derived = {
        fact_table(lake, RISK): scored_by_own_history(items, policy, True).selectExpr(
            *RISK_COLUMNS
        ),
        fact_table(lake, PICKUPS): daily_pickups(items),
    }
    risk, _ = run_concurrently(
        lake.spark, lambda table: table.replace(unpack_ids(derived[table])), derived
    )
    lake.release("gold", GOLD_TABLES)
    return Facts(performance, risk)


def read_facts(lake: Lake) -> Facts:
    """Read the facts from the last complete build. They stay consistent even while the next build is running."""
    if not (facts := lake.published("gold")):
        raise FileNotFoundError(
            f"the gold facts of {lake.root} have not been built yet"
        )
    return Facts(facts[PERFORMANCE], facts[RISK])
