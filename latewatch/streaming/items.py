"""Streaming jobs for order items: missed shipping limits and risk alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import SECONDS_PER_HOUR, calendar_date, seconds_between
from latewatch.functions.delivery import is_open, seller_late
from latewatch.gold.marketplace import Marketplace
from latewatch.gold.risk import (
    DEFAULT_POLICY,
    HIGH,
    RiskPolicy,
    seller_history_for,
    with_risk,
)
from latewatch.operators.joins import lookup_join, prefilter_by_keys, union_all
from latewatch.operators.skew import HotKeys
from latewatch.schemas import DAY, PRIMARY_KEYS, PICKUP, PURCHASE, Tables
from latewatch.session import materialize
from latewatch.sources.lake import Lake
from latewatch.sources.merge import distinct_values
from latewatch.sources.tables import Table
from latewatch.streaming.arrivals import LAYER, MicroBatch, process_available

ALERT_COLUMNS = (
    "order_id",
    "order_item_id",
    "seller_id",
    "order_status",
    DAY,
    "risk_score",
)

# Number of order_id hash buckets for pickups and pending items. Must not change once a lake has streaming state.
ORDER_BUCKETS = 32

_ITEM_COLUMNS = ("order_id", "order_item_id", "seller_id", "shipping_limit_date")


class ShippingLimitJoiner:
    """Joins a stream of items to a stream of orders, where either side may arrive first.

    A stream-stream join without a watermark would keep both streams in the state store indefinitely,
    with all items of an order in one partition. Instead, only pickup times are retained, in Parquet.
    Items are buffered only until their order arrives, and Spark can split the joins to handle skew.

    An item in the same micro-batch as its order needs no state lookup. Other items read only their
    matching buckets, and a bucket of pending items is rewritten only when one of them is matched.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self._pickups = lake.table(LAYER, "order_pickups", "bucket")
        self._waiting = lake.table(LAYER, "waiting_items", "bucket")
        self._missed = lake.table(LAYER, "missed_shipping_limits")

    def follow(self, orders: DataFrame, items: DataFrame) -> None:
        """Process all available orders and items."""
        pickups = orders.select("order_id", PICKUP, F.lit(True).alias("has_order"))
        limits = items.filter("shipping_limit_date IS NOT NULL").select(*_ITEM_COLUMNS)
        combined = limits.unionByName(pickups, allowMissingColumns=True)
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(ORDER_BUCKETS))
        process_available(
            combined.withColumn("bucket", bucket),
            self.lake,
            "missed_shipping_limits",
            self._take,
        )

    def missed(self) -> DataFrame:
        """Return items picked up after their shipping limit, with the delay in hours."""
        hours_late = seconds_between("shipping_limit_date", PICKUP) / SECONDS_PER_HOUR
        return self._missed.read().withColumn("hours_late", hours_late)

    def waiting(self) -> DataFrame:
        """Return pending items whose order has not arrived yet."""
        return self._waiting.read().drop("bucket")

    def _take(self, batch: MicroBatch) -> None:
        """Process a micro-batch. Pending items are written last so a replay still finds the ones this batch matches."""
        orders = batch.rows.filter("has_order").select(
            "order_id", PICKUP, "has_order", "bucket"
        )
        items = batch.rows.filter("has_order IS NULL").select(*_ITEM_COLUMNS, "bucket")
        batch_joined = _join_pickups(items, orders)
        unmatched = batch_joined.filter("has_order IS NULL").select(*items.columns)
        state_joined = _join_pickups(
            unmatched, _read_matching_buckets(self._pickups, unmatched, orders)
        )
        newly_matched = _join_pickups(
            _read_matching_buckets(self._waiting, orders, items), orders
        ).filter("has_order")

        missed = union_all([batch_joined, state_joined, newly_matched]).filter(
            seller_late() == 1
        )
        batch.store_once(self._missed, missed.select(*_ITEM_COLUMNS, PICKUP))
        batch.store_once(self._pickups, orders)
        pending = state_joined.filter("has_order IS NULL").select(*items.columns)
        if buckets_to_rewrite := distinct_values(newly_matched.select("bucket")):
            still_pending = self._waiting.read_partitions(buckets_to_rewrite).join(
                newly_matched, list(PRIMARY_KEYS["order_items"]), "left_anti"
            )
            pending = pending.unionByName(still_pending)
        batch.store_once(self._waiting, pending, replacing=buckets_to_rewrite)


def _join_pickups(items: DataFrame, orders: DataFrame) -> DataFrame:
    return materialize(
        lookup_join(items, orders.drop("bucket"), "order_id", hot=HotKeys(items)),
        "matched-items",
    )


def _read_matching_buckets(
    table: Table, keys_df: DataFrame, schema_df: DataFrame
) -> DataFrame:
    """Read candidate rows for the orders in ``keys_df``. A missing table yields no rows, with ``schema_df``'s schema."""
    if not table.exists():
        return schema_df.limit(0)
    return prefilter_by_keys(
        table.read_partitions(distinct_values(keys_df.select("bucket"))),
        keys_df,
        "order_id",
    )


def append_risk_alerts(
    items: DataFrame,
    tables: Tables,
    pickups: DataFrame,
    lake: Lake,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> Table:
    """Score incoming items against the static ``tables`` and daily ``pickups``; append high-risk items of open orders.

    Each item is scored on its seller's history as of the purchase date, even if the seller has no earlier
    sale that day. Orders, customers and pickups are filtered to the micro-batch's keys before shuffling.
    """
    market = Marketplace(tables)
    alerts = lake.table(LAYER, "risk_alerts")
    open_orders = tables["shop_orders"].filter(is_open())
    open_orders = open_orders.select(
        "order_id", "customer_id", "order_status", calendar_date(PURCHASE).alias(DAY)
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_orders = prefilter_by_keys(open_orders, batch.rows, "order_id")
        open_items = lookup_join(
            batch.rows, batch_orders, "order_id", how="inner", hot=HotKeys(batch.rows)
        )
        open_items = materialize(open_items, "open-items")
        history = seller_history_for(
            open_items, prefilter_by_keys(pickups, open_items, "seller_id")
        )
        scored = with_risk(
            market.with_route(open_items), history, policy, HotKeys(open_items)
        )
        batch.store_once(
            alerts, scored.filter(F.col("risk_level") == HIGH).select(*ALERT_COLUMNS)
        )

    process_available(
        items.select("order_id", "order_item_id", "seller_id"),
        lake,
        "risk_alerts",
        process_batch,
    )
    return alerts
