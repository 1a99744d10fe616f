"""Joined views of the source tables, so each query uses only the joins it needs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from latewatch.functions.clock import calendar_date
from latewatch.functions.delivery import is_open, seller_late
from latewatch.gold.dimensions import (
    with_coordinates,
    shipping_distance,
    with_review_score,
    zip_centres,
)
from latewatch.gold.orders import with_calendar, with_outcome
from latewatch.gold.risk import (
    DEFAULT_POLICY,
    HISTORY_COLUMNS,
    RiskPolicy,
    scored_by_own_history,
    seller_history,
    with_risk,
)
from latewatch.operators.joins import (
    semi_join_children,
    lookup_join,
    copartitioned_lookup_join,
    prefilter_by_keys,
)
from latewatch.operators.skew import HotKeys
from latewatch.schemas import PICKUP, PICKUP_DAY, Tables
from latewatch.session import materialize
from latewatch.sources.catalog import open_tables


class Marketplace:
    """Builds enriched orders and items using the column names of the gold facts.

    Spark prunes unused columns but not unused outer joins, so the methods add joins one step at a
    time. Order-level columns are joined and computed before the join to the larger items
    table.
    """

    def __init__(self, tables: Tables):
        self.tables = tables
        self._orders = with_outcome(tables["shop_orders"])
        self._items = tables["order_items"]
        self._hot_in_orders, self._hot_in_items = HotKeys(self._orders), HotKeys(
            self._items
        )

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Create a marketplace from a directory of Parquet tables or a lake."""
        return cls(open_tables(spark, data_dir))

    def located_customers(self) -> DataFrame:
        """Return customers with the coordinates of their zip centroid."""
        return with_coordinates(self.tables["customers"], "customer", self._zip_centres)

    def located_sellers(self) -> DataFrame:
        """Return sellers with the coordinates of their zip centroid."""
        return with_coordinates(self.tables["sellers"], "seller", self._zip_centres)

    def orders(self) -> DataFrame:
        """Return the orders that have items, with their durations, late flag and calendar keys."""
        return with_calendar(semi_join_children(self._orders, self._items, "order_id"))

    def located_orders(self) -> DataFrame:
        """Return ``orders`` with the customer's state and coordinates."""
        return self.with_customer(self.orders(), self.located_customers())

    def items(self, with_reviews: bool = False) -> DataFrame:
        """Return the items that have a matching order, with the order columns, both late flags and the pickup date."""
        return with_calendar(self._ordered(self._items, self._orders, with_reviews))

    def routed_items(self, with_reviews: bool = False) -> DataFrame:
        """Return ``items`` with the customer and seller locations and the distance between them."""
        return with_calendar(self.routed(self._items, self._orders, with_reviews))

    def scored_items(
        self, *extra_columns: str, policy: RiskPolicy = DEFAULT_POLICY
    ) -> DataFrame:
        """Return the items that have an order, with seller history, distance, risk score, risk level and calendar keys.

        Both the history and the scores derive from the items, so these are joined once and materialized. Other
        columns of ``routed_items`` are kept only if listed in ``extra_columns``.
        """
        enriched = self.routed(
            self._items, self._orders, with_reviews="avg_review_score" in extra_columns
        )
        return with_calendar(
            scored_by_own_history(
                _materialize_items(enriched, "distance_km", *extra_columns), policy
            )
        )

    def scored_open_items(self, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
        """Return the scored items of open orders, with IDs and locations. Other items only feed the seller history."""
        all_items = _materialize_items(
            self.items(), "order_id", "order_item_id", "order_status", "customer_id"
        )
        open_items = self.with_route(all_items.filter(is_open()))
        return with_calendar(
            with_risk(open_items, seller_history(all_items), policy, HotKeys(all_items))
        )

    def with_route(self, items: DataFrame) -> DataFrame:
        """Add locations and distance to a small, materialized DataFrame with ``customer_id`` and ``seller_id``."""
        hot = HotKeys(items)
        customers = prefilter_by_keys(self.tables["customers"], items, "customer_id")
        joined = lookup_join(
            items,
            with_coordinates(customers, "customer", self._zip_centres),
            "customer_id",
            hot=hot,
        )
        joined = lookup_join(joined, self.located_sellers(), "seller_id", hot=hot)
        return joined.withColumn("distance_km", shipping_distance())

    def shipments(self) -> DataFrame:
        """Return one row per matched order and seller, with the order and customer columns."""
        order_sellers = self._items.select("order_id", "seller_id").distinct()
        return self.with_order(order_sellers, self.with_customer(self._orders))

    def routed(
        self,
        items: DataFrame,
        orders: DataFrame | None = None,
        with_reviews: bool = False,
    ) -> DataFrame:
        """Add order columns, locations and distance to rows with ``order_id``, ``seller_id`` and a shipping limit."""
        orders = self.with_customer(
            self._orders if orders is None else orders, self.located_customers()
        )
        items = self.with_seller(
            self._ordered(items, orders, with_reviews), self.located_sellers()
        )
        return items.withColumn("distance_km", shipping_distance())

    def with_order(self, items: DataFrame, orders: DataFrame) -> DataFrame:
        """Inner join items or item aggregates to their orders, dropping unmatched rows."""
        return lookup_join(
            items, orders, "order_id", how="inner", hot=self._hot_in_items
        )

    def with_seller(
        self, items: DataFrame, sellers: DataFrame | None = None
    ) -> DataFrame:
        """Add the seller columns to items, with nulls where no seller matches."""
        sellers = self.tables["sellers"] if sellers is None else sellers
        return lookup_join(items, sellers, "seller_id", hot=self._hot_in_items)

    def with_customer(
        self, orders: DataFrame, customers: DataFrame | None = None
    ) -> DataFrame:
        """Add the customer columns to orders, with nulls where no customer matches."""
        customers = self.tables["customers"] if customers is None else customers
        return lookup_join(orders, customers, "customer_id", hot=self._hot_in_orders)

    def _ordered(
        self, items: DataFrame, orders: DataFrame, with_reviews: bool
    ) -> DataFrame:
        """Join items to orders. The review and item joins run consecutively because they share a join key."""
        if with_reviews:
            orders = with_review_score(orders, self.tables["order_reviews"])
            items = copartitioned_lookup_join(
                items, orders, "order_id", how="inner", hot=self._hot_in_items
            )
        else:
            items = self.with_order(items, orders)
        return items.withColumns(
            {"is_seller_late": seller_late(), PICKUP_DAY: calendar_date(PICKUP)}
        )

    @cached_property
    def _zip_centres(self) -> DataFrame:
        return zip_centres(self.tables["geolocation"])


def _materialize_items(items: DataFrame, *extra_columns: str) -> DataFrame:
    return materialize(
        items.selectExpr(*dict.fromkeys((*HISTORY_COLUMNS, *extra_columns))),
        "sold-items",
    )
