"""Unoptimized DuckDB reference queries for the outputs of the scheduled jobs."""

from latewatch.dashboard import plain_sql as panels
from latewatch.functions.plain_sql import union_all_sql
from latewatch.gold.plain_sql import DELIVERY_PERFORMANCE, DELIVERY_RISK

MONTHLY_TOTALS = f"""
SELECT p.order_purchase_month AS month, count(*) AS items, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (is_delivery_late = 1) AS late_orders,
       count(*) FILTER (is_seller_late = 1) AS seller_late_items,
       count(*) FILTER (risk_level = 'HIGH') AS high_risk_items
FROM ({DELIVERY_PERFORMANCE}) p JOIN ({DELIVERY_RISK}) USING (order_id, order_item_id) GROUP BY 1
"""

MONTHLY_METRICS = f"""
SELECT totals.*, means.* EXCLUDE (month) FROM ({MONTHLY_TOTALS}) totals JOIN (
    SELECT p.order_purchase_month AS month, avg(total_delivery_days) AS mean_delivery_days,
           avg(avg_review_score) AS mean_review_score, avg(p.distance_km) AS mean_distance_km,
           avg(seller_late_rate) AS mean_seller_late_rate
    FROM ({DELIVERY_PERFORMANCE}) p JOIN ({DELIVERY_RISK}) USING (order_id, order_item_id) GROUP BY 1
) means ON totals.month IS NOT DISTINCT FROM means.month
"""

_SELECTED_SCOPE = "(SELECT scope FROM chosen)"
_PANEL_QUERIES = {
    "available_years": (panels.AVAILABLE_YEARS, "true"),
    "yearly_summary": (panels.YEARLY_SUMMARY, "true"),
    "late_rate_trend": (
        panels.LATE_RATE_TREND,
        f"left(period, 4)::INT::VARCHAR = {_SELECTED_SCOPE}",
    ),
    "risk_level_trend": (
        panels.RISK_LEVEL_TREND,
        f"left(period, 4)::INT::VARCHAR = {_SELECTED_SCOPE}",
    ),
    "kpi_overview": (panels.KPI_OVERVIEW, f"scope = {_SELECTED_SCOPE}"),
    "delivery_status_split": (
        panels.DELIVERY_STATUS_SPLIT,
        f"scope = {_SELECTED_SCOPE}",
    ),
    "delay_reason": (panels.DELAY_REASON, f"scope = {_SELECTED_SCOPE}"),
    "high_risk_watchlist": (panels.HIGH_RISK_WATCHLIST, f"scope = {_SELECTED_SCOPE}"),
    "top_risk_sellers": (panels.TOP_RISK_SELLERS, f"scope = {_SELECTED_SCOPE}"),
    "state_risk": (panels.STATE_RISK, f"scope = {_SELECTED_SCOPE}"),
    "distance_vs_late_rate": (
        panels.DISTANCE_VS_LATE_RATE,
        f"scope = {_SELECTED_SCOPE}",
    ),
}
_ROW_COUNTS_SQL = union_all_sql(
    f"SELECT '{name}' AS panel, {_SELECTED_SCOPE} AS scope, (SELECT count(*) FROM ({query}) WHERE {predicate}) AS row_count"
    for name, (query, predicate) in _PANEL_QUERIES.items()
)

PANEL_ROW_COUNTS = f"""
WITH chosen AS (SELECT coalesce(max(year)::VARCHAR, 'all') AS scope FROM ({panels.AVAILABLE_YEARS}))
{_ROW_COUNTS_SQL}
"""
