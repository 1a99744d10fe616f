"""Dashboard view over the stored gold facts, filtered by the selected year and limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.dashboard import insights, panels
from latewatch.dashboard.scopes import ALL_YEARS
from latewatch.functions.delivery import LATE_TOLERANCE_PCT, MIN_SELLER_ITEMS
from latewatch.gold.orders import roll_up_to_orders
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.schemas import DAY, MONTH, WEEK, YEAR
from latewatch.session import materialize

# Display labels for stored status values and watchlist column names.
STATUS_LABELS = {panels.LATE: "Late", panels.ON_TIME: "On schedule"}
WATCHLIST_LABELS = {
    "rank": "Rank",
    "order_id": "Order",
    "order_item_id": "Item",
    "seller_id": "Seller",
    "customer_state": "Customer state",
    "seller_state": "Seller state",
    "distance_km": "Distance (km)",
    "seller_late_rate_pct": "Seller late rate (%)",
    "avg_processing_days": "Average processing (days)",
    "risk_score": "Risk score",
    "order_purchase_date": "Purchased on",
    "order_status": "Current status",
}

_UNUSED_ORDER_COLUMNS = (
    "order_id",
    "items",
    "order_status",
    "is_seller_late",
    DAY,
    WEEK,
)


@dataclass(frozen=True)
class Selection:
    """Dashboard filters and limits. ``year`` is a year, ``"all"``, or ``None`` for the latest year with items."""

    year: int | str | None = None
    watchlist_limit: int = panels.WATCHLIST_LIMIT
    min_seller_items: int = MIN_SELLER_ITEMS
    seller_limit: int = panels.SELLER_LIMIT
    late_tolerance_pct: float = LATE_TOLERANCE_PCT
    risk_alert_pct: float = insights.RISK_ALERT_PCT

    def __post_init__(self):
        if self.year not in (None, ALL_YEARS) and not (
            str(self.year).isascii() and str(self.year).isdigit()
        ):
            raise ValueError(
                f"year must be a whole number or {ALL_YEARS!r}, not {self.year!r}"
            )
        for name in ("watchlist_limit", "min_seller_items", "seller_limit"):
            value = getattr(self, name)
            if type(value) is not int or value < 0:
                raise ValueError(f"{name} must be a whole number, not {value!r}")


DEFAULT_SELECTION = Selection()


class Dashboard:
    """Builds the panels and insights for a selection.

    The selected year and the previous year are aggregated to order level once and reused. From the
    other years' partitions, only the order IDs and late flags are read.
    """

    def __init__(
        self,
        performance: DataFrame,
        risk: DataFrame,
        selection: Selection = DEFAULT_SELECTION,
    ):
        self.selection = selection
        self._all_items = performance
        year = (
            performance.agg(F.max(YEAR)).first()[0]
            if selection.year is None
            else selection.year
        )
        self._year = None if year in (None, ALL_YEARS) else int(year)
        orders = roll_up_to_orders(self._selected(performance, years_back=1)).drop(
            *_UNUSED_ORDER_COLUMNS
        )
        self._compared_orders = materialize(orders, "order-level")
        self._orders = self._selected(self._compared_orders)
        self._items = self._selected(performance)
        self._risk = self._selected(risk)

    @property
    def scope(self) -> str:
        """The selected year as a string, or ``all``."""
        return ALL_YEARS if self._year is None else str(self._year)

    def panels(self) -> dict[str, DataFrame]:
        """Return the eleven panels by name. The available years and the yearly summary ignore the selection."""
        statuses = self._items.select("order_id", "order_status").distinct()
        risk_with_status = lookup_join(
            self._risk, statuses, "order_id", how="inner", hot=HotKeys(self._risk)
        )
        all_orders = self._all_items.select(
            "order_id", YEAR, "is_delivery_late"
        ).distinct()
        scoped_panels = {
            "kpi_overview": panels.kpi_overview(self._compared_orders, self._risk),
            "delivery_status_split": panels.delivery_status_split(self._orders),
            "delay_reason": panels.delay_reason(self._orders),
            "high_risk_watchlist": panels.high_risk_watchlist(
                risk_with_status, self.selection.watchlist_limit
            ),
            "top_risk_sellers": self._listed_sellers(),
            "state_risk": panels.state_risk(self._orders),
            "distance_vs_late_rate": panels.distance_vs_late_rate(self._items),
        }
        return {
            "available_years": panels.available_years(self._all_items),
            "yearly_summary": panels.yearly_summary(all_orders),
            "late_rate_trend": panels.late_rate_trend(self._orders),
            "risk_level_trend": panels.risk_level_trend(self._risk),
            **self._in_scope(scoped_panels),
        }

    def key_points(self) -> dict[str, DataFrame]:
        """Return the insights by name, each with at most one row."""
        selection = self.selection
        scoped_insights = {
            "late_summary": insights.late_summary(self._compared_orders),
            "risk_momentum": insights.risk_momentum(
                panels.risk_level_trend(self._risk), selection.risk_alert_pct
            ),
            "worst_seller": insights.worst_seller(
                self._listed_sellers(), selection.late_tolerance_pct
            ),
            "geography": insights.geography(
                panels.distance_vs_late_rate(self._items),
                panels.state_risk(self._orders),
            ),
        }
        return self._in_scope(scoped_insights)

    def _listed_sellers(self) -> DataFrame:
        return panels.top_risk_sellers(
            self._items, self.selection.min_seller_items, self.selection.seller_limit
        )

    def _selected(self, df: DataFrame, years_back: int = 0) -> DataFrame:
        if self._year is None:
            return df
        return df.filter(
            F.col(MONTH).between(
                f"{self._year - years_back:04d}-01", f"{self._year:04d}-12"
            )
        )

    def _in_scope(self, dfs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {
            name: df.filter(F.col("scope") == self.scope) for name, df in dfs.items()
        }


def with_display_labels(panels_by_name: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply display labels to the delivery status values and the watchlist columns."""
    statuses = panels_by_name["delivery_status_split"].replace(
        STATUS_LABELS, subset=["delivery_status"]
    )
    watchlist = panels_by_name["high_risk_watchlist"].withColumnsRenamed(
        WATCHLIST_LABELS
    )
    return {
        **panels_by_name,
        "delivery_status_split": statuses,
        "high_risk_watchlist": watchlist,
    }
