"""An item-level lateness table, updated incrementally from batches of bronze orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from latewatch.functions.clock import month_label
from latewatch.functions.delivery import delivery_late
from latewatch.operators.copies import get_latest_per_key
from latewatch.operators.joins import lookup_join, prefilter_by_keys
from latewatch.operators.skew import HotKeys
from latewatch.schemas import PRIMARY_KEYS, LANDING_COLUMNS, PURCHASE
from latewatch.sources.lake import Lake
from latewatch.sources.merge import merge_newer, replace_clustered


class ItemLateness:
    """Each item's late flag from the latest version of its order, partitioned by purchase month.

    Rows retain their ingestion metadata, so applying a batch is idempotent.
    """

    def __init__(self, lake: Lake):
        self.table = lake.table("gold", "item_lateness", "month")

    def rebuild(self, bronze_orders: DataFrame, items: DataFrame) -> None:
        replace_clustered(
            self.table, _build_item_lateness(bronze_orders, items, HotKeys(items))
        )

    def apply(self, batch: DataFrame, items: DataFrame) -> set[str | None]:
        """Upsert the items for a batch of order versions, and return the rewritten month partitions."""
        updates = _build_item_lateness(
            batch, prefilter_by_keys(items, batch, "order_id"), HotKeys(items)
        )
        return merge_newer(self.table, updates, PRIMARY_KEYS["order_items"])


def _build_item_lateness(
    bronze_orders: DataFrame, items: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    order_versions = bronze_orders.select(
        "order_id",
        *LANDING_COLUMNS,
        delivery_late().alias("is_delivery_late"),
        month_label(PURCHASE).alias("month"),
    )
    latest_orders = get_latest_per_key(order_versions, ["order_id"], LANDING_COLUMNS)
    return lookup_join(
        items.select(*PRIMARY_KEYS["order_items"]),
        latest_orders,
        "order_id",
        how="inner",
        hot=hot_keys,
    )
