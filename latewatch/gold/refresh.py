"""Incrementally refresh the gold fact tables from silver, at a cost that scales with the size of the change.

A checkpoint records the silver versions that gold was built from. Files added to or removed from silver since then
identify the changed rows, which determine the orders to recompute. A changed pickup also affects seller history,
so those sellers' later items are rescored from the stored daily pickups. A monthly fact partition is rewritten
only if one of its rows changes. Large tables are still scanned for these keys, but not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import month_label
from latewatch.functions.geo import is_valid_coordinate
from latewatch.gold import facts
from latewatch.gold.facts import (
    GOLD_TABLES,
    PERFORMANCE,
    PICKUPS,
    RISK,
    RISK_COLUMNS,
    Facts,
    fact_table,
)
from latewatch.gold.risk import (
    DEFAULT_POLICY,
    RiskPolicy,
    daily_pickups,
    pickup_outcomes,
    seller_history_for,
    sum_pickups,
    with_risk,
)
from latewatch.operators.joins import (
    lookup_join,
    matching,
    prefilter_by_keys,
    union_all,
)
from latewatch.operators.skew import HotKeys
from latewatch.schemas import (
    DAY,
    PRIMARY_KEYS,
    MONTH,
    PICKUP_DAY,
    SOURCE_SCHEMAS,
    ZIP,
    Tables,
)
from latewatch.session import materialize, run_concurrently
from latewatch.sources.lake import Lake
from latewatch.sources.merge import (
    CHANGE_COLUMN,
    distinct_values,
    replace_rows,
    diff_snapshots,
)

# Silver columns that the facts depend on. The first in each list identifies the affected order, customer, seller or zip.
INPUTS = {
    "shop_orders": SOURCE_SCHEMAS["shop_orders"].names,
    "order_items": ["order_id", "order_item_id", "seller_id", "shipping_limit_date"],
    "order_reviews": ["order_id", "review_score"],
    "customers": ["customer_id", f"customer_{ZIP}", "customer_state"],
    "sellers": ["seller_id", f"seller_{ZIP}", "seller_state"],
    "geolocation": [f"geolocation_{ZIP}", "geolocation_lat", "geolocation_lng"],
}
_ITEM_KEY = list(PRIMARY_KEYS["order_items"])


def refresh_facts(
    lake: Lake, policy: RiskPolicy = DEFAULT_POLICY, rebuild: bool = False
) -> Facts:
    """Refresh and return both fact tables. The result matches a full rebuild from silver.

    A full rebuild runs on request, on the first run, when the policy changes, or if a retention job has removed the
    files needed for the diff. An interrupted refresh is rolled back and rerun.
    """
    checkpoint_table = lake.table("checkpoints", "gold")
    checkpoint = checkpoint_table.notes()
    silver_versions = {name: lake.table("silver", name).version() for name in INPUTS}
    tables = {
        name: lake.table("silver", name)
        .read(silver_versions[name])
        .selectExpr(*INPUTS[name])
        for name in INPUTS
    }

    if (
        rebuild
        or checkpoint.get("policy") != asdict(policy)
        or not _is_readable(lake, checkpoint)
    ):
        facts.publish_facts(tables, lake, policy)
    else:
        for name, version in checkpoint["gold"].items():
            fact_table(lake, name).restore(version)
        if changed_keys := _find_changed_keys(
            lake, checkpoint["silver"], silver_versions
        ):
            _apply_changes(
                lake, tables, _find_affected_orders(tables, changed_keys), policy
            )
        if not lake.is_released("gold", GOLD_TABLES):
            lake.release("gold", GOLD_TABLES)

    gold_versions = {name: fact_table(lake, name).version() for name in GOLD_TABLES}
    checkpoint_table.annotate(
        {"silver": silver_versions, "gold": gold_versions, "policy": asdict(policy)}
    )
    return facts.read_facts(lake)


def _is_readable(lake: Lake, checkpoint: Mapping) -> bool:
    layers = ("silver", "gold")
    return all(
        lake.table(layer, name).can_read(version)
        for layer in layers
        for name, version in checkpoint[layer].items()
    )


def _find_changed_keys(
    lake: Lake, old_versions: Mapping[str, int], new_versions: Mapping[str, int]
) -> dict[str, DataFrame]:
    """Return the keys of rows whose ``INPUTS`` columns changed, by table. Unchanged tables are omitted."""

    def get_changed_keys(name: str) -> DataFrame | None:
        changes = lake.table("silver", name).read_changes(
            old_versions[name], new_versions[name]
        )
        if not any(df.inputFiles() for df in changes):
            return None
        changed_rows = diff_snapshots(*(df.selectExpr(*INPUTS[name]) for df in changes))
        if name == "geolocation":
            changed_rows = changed_rows.filter(
                is_valid_coordinate("geolocation_lat", "geolocation_lng")
            )
        keys = materialize(changed_rows.select(INPUTS[name][0]), "changed-keys")
        return keys if keys.count() else None

    results = zip(
        INPUTS, run_concurrently(lake.spark, get_changed_keys, INPUTS), strict=True
    )
    return {name: keys for name, keys in results if keys is not None}


def _find_affected_orders(
    tables: Tables, changed_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the affected order IDs. Unchanged inputs become empty relations so Spark prunes the dependent scans."""
    keys = {
        name: changed_keys.get(name, tables[name].select(INPUTS[name][0]).limit(0))
        for name in INPUTS
    }

    def get_affected_ids(role: str) -> DataFrame:
        zips = keys["geolocation"].distinct().toDF(f"{role}_{ZIP}")
        return keys[f"{role}s"].union(
            matching(tables[f"{role}s"], zips, f"{role}_{ZIP}").select(f"{role}_id")
        )

    order_id_dfs = [
        *(keys[name] for name in ("shop_orders", "order_items", "order_reviews")),
        matching(
            tables["shop_orders"], get_affected_ids("customer"), "customer_id"
        ).select("order_id"),
        matching(tables["order_items"], get_affected_ids("seller"), "seller_id").select(
            "order_id"
        ),
    ]
    return materialize(union_all(order_id_dfs).distinct(), "affected-orders")


def _apply_changes(
    lake: Lake, tables: Tables, affected_order_ids: DataFrame, policy: RiskPolicy
) -> None:
    orders = materialize(
        matching(tables["shop_orders"], affected_order_ids, "order_id"), "orders"
    )
    filtered_tables = {
        "shop_orders": orders,
        "order_items": prefilter_by_keys(tables["order_items"], orders, "order_id"),
        "order_reviews": prefilter_by_keys(tables["order_reviews"], orders, "order_id"),
        "customers": prefilter_by_keys(tables["customers"], orders, "customer_id"),
    }
    performance_table = fact_table(lake, PERFORMANCE)
    old_rows = matching(performance_table.read(), affected_order_ids, "order_id")
    changes = replace_rows(
        performance_table,
        old_rows,
        facts.build_stored_performance({**tables, **filtered_tables}),
        _ITEM_KEY,
    )
    _rescore(lake, changes, _update_pickups(lake, changes), policy)


def _update_pickups(lake: Lake, changes: DataFrame) -> DataFrame:
    """Merge item changes into the daily pickups and return each affected seller's earliest ``altered_day``."""
    has_delta = F.greatest(*map(F.abs, pickup_outcomes())) > 0
    deltas = materialize(
        daily_pickups(changes, F.col(CHANGE_COLUMN)).filter(has_delta),
        "altered-pickups",
    )
    pickups_table = fact_table(lake, PICKUPS)
    key_columns = ["seller_id", PICKUP_DAY]
    old_rows = matching(pickups_table.read(), deltas, *key_columns)
    replace_rows(
        pickups_table, old_rows, sum_pickups(old_rows.unionByName(deltas)), key_columns
    )
    return deltas.groupBy("seller_id").agg(F.min(PICKUP_DAY).alias("altered_day"))


def _rescore(
    lake: Lake, changes: DataFrame, sellers: DataFrame, policy: RiskPolicy
) -> None:
    """Rescore the changed items and any items that affected sellers sold after their ``altered_day``."""
    first_month = sellers.agg(F.min(month_label("altered_day"))).first()[0]
    recent_items = (
        fact_table(lake, PERFORMANCE).read().filter(F.col(MONTH) >= F.lit(first_month))
    )
    recent_items = prefilter_by_keys(recent_items, sellers, "seller_id")
    later_items = lookup_join(
        recent_items, sellers, "seller_id", how="inner", hot=HotKeys(recent_items)
    ).filter(f"{DAY} > altered_day")
    later_items = (
        later_items.join(changes, _ITEM_KEY, "left_anti")
        .drop("altered_day")
        .withColumn(CHANGE_COLUMN, F.lit(0))
    )
    affected_items = materialize(changes.unionByName(later_items), "rescored-items")

    items = affected_items.filter(F.col(CHANGE_COLUMN) >= 0)
    risk_table = fact_table(lake, RISK)
    history = seller_history_for(
        items, prefilter_by_keys(fact_table(lake, PICKUPS).read(), items, "seller_id")
    )
    old_rows = matching(
        risk_table.read_partitions(distinct_values(affected_items.select(MONTH))),
        affected_items,
        *_ITEM_KEY,
    )
    replace_rows(
        risk_table,
        old_rows,
        with_risk(items, history, policy, HotKeys(items)).selectExpr(*RISK_COLUMNS),
        _ITEM_KEY,
    )
