"""Reference DuckDB SQL for the dashboard panels and insights. Not optimized for performance."""

from latewatch.functions.plain_sql import (
    SELLER_LATE,
    rate,
    round_half_up_sql,
    explode_scopes_sql,
)
from latewatch.gold.plain_sql import (
    DELIVERY_PERFORMANCE,
    DELIVERY_RISK,
    ORDER_LEVEL,
    ORDERS_WITH_ITEMS,
)

_ORDERS = f"WITH sold_orders AS ({ORDERS_WITH_ITEMS})"
_SCOPES = f"({_ORDERS} SELECT scope FROM {explode_scopes_sql('sold_orders')} UNION SELECT 'all')"
_PRIOR_YEAR_JOIN = "LEFT JOIN figures earlier ON TRY_CAST(earlier.scope AS INT) + 1 = TRY_CAST(f.scope AS INT)"

DISTANCE_BAND = """CASE WHEN distance_km >= 1000 THEN 6 WHEN distance_km >= 600 THEN 5 WHEN distance_km >= 300 THEN 4
    WHEN distance_km >= 150 THEN 3 WHEN distance_km >= 50 THEN 2 WHEN distance_km >= 0 THEN 1 END"""

AVAILABLE_YEARS = f"""
{_ORDERS}
SELECT DISTINCT order_purchase_year AS year, year = max(order_purchase_year) OVER () AS is_default
FROM sold_orders WHERE order_purchase_year IS NOT NULL ORDER BY year DESC
"""

YEARLY_SUMMARY = f"""
{_ORDERS}
SELECT order_purchase_year AS year, count(*) AS total_orders, {rate("is_delivery_late")} AS late_rate
FROM sold_orders GROUP BY 1 HAVING year IS NOT NULL
"""

LATE_RATE_TREND = f"""
{_ORDERS}
SELECT order_purchase_month AS period, count(*) AS total_orders, {rate("is_delivery_late")} AS late_rate
FROM sold_orders GROUP BY 1 HAVING period IS NOT NULL
"""

KPI_OVERVIEW = f"""
WITH sold_orders AS ({ORDER_LEVEL}), risk AS ({DELIVERY_RISK}), figures AS (
    SELECT scope, count(order_id) AS total_orders, {rate("is_delivery_late")} AS late_delivery_rate,
           {round_half_up_sql("avg(total_delivery_days)", 2)} AS avg_delivery_days,
           {round_half_up_sql("avg(avg_review_score)", 2)} AS avg_review_score,
           {round_half_up_sql("avg(distance_km)", 2)} AS avg_distance_km
    FROM {_SCOPES} LEFT JOIN {explode_scopes_sql("sold_orders")} USING (scope) GROUP BY 1
), shares AS (
    SELECT scope, {rate("(risk_level = 'HIGH')::INT")} AS high_risk_rate FROM {explode_scopes_sql("risk")} GROUP BY 1
)
SELECT f.*, high_risk_rate,
       {round_half_up_sql("f.late_delivery_rate - earlier.late_delivery_rate", 2)} AS late_delivery_rate_delta,
       {round_half_up_sql("f.avg_delivery_days - earlier.avg_delivery_days", 2)} AS avg_delivery_days_delta,
       {round_half_up_sql("f.avg_review_score - earlier.avg_review_score", 2)} AS avg_review_score_delta
FROM figures f LEFT JOIN shares USING (scope) {_PRIOR_YEAR_JOIN}
"""

DELIVERY_STATUS_SPLIT = f"""
{_ORDERS}
SELECT scope, if(is_delivery_late = 1, 'Late Delivery', 'On Time') AS delivery_status, count(*) AS orders
FROM {explode_scopes_sql("sold_orders")} GROUP BY 1, 2
"""

RISK_LEVEL_TREND = f"""
SELECT order_purchase_month AS period, count(*) AS total_items,
       {rate("(risk_level = 'HIGH')::INT")} AS high_risk_pct, {rate("(risk_level = 'MEDIUM')::INT")} AS medium_risk_pct
FROM ({DELIVERY_RISK}) GROUP BY 1 HAVING period IS NOT NULL
"""

HIGH_RISK_WATCHLIST = f"""
WITH risk AS ({DELIVERY_RISK})
SELECT scope, row_number() OVER (
           PARTITION BY scope
           ORDER BY risk_score DESC, order_purchase_date DESC NULLS LAST, order_id, seller_id, order_item_id
       )::INT AS rank,
       order_id, order_item_id, seller_id, customer_state, seller_state, distance_km,
       {round_half_up_sql("100 * seller_late_rate", 2)} AS seller_late_rate_pct, avg_processing_days, risk_score,
       order_purchase_date, order_status
FROM {explode_scopes_sql("risk")} JOIN shop_orders USING (order_id)
WHERE risk_level = 'HIGH' AND order_status NOT IN ('delivered', 'canceled')
QUALIFY rank <= 20
"""

DELAY_REASON = f"""
{_ORDERS}
SELECT *, if(seller_processing_days > carrier_transit_days, 'seller_processing', 'carrier_transit') AS dominant_stage
FROM (
    SELECT s.scope, {round_half_up_sql("avg(seller_processing_days)", 2)} AS seller_processing_days,
           {round_half_up_sql("avg(carrier_transit_days)", 2)} AS carrier_transit_days,
           {round_half_up_sql("avg(total_delivery_days)", 2)} AS total_delivery_days
    FROM {_SCOPES} s LEFT JOIN {explode_scopes_sql("sold_orders")} o ON o.scope = s.scope AND is_delivery_late = 1 GROUP BY 1
)
"""

TOP_RISK_SELLERS = f"""
WITH sold AS (
    SELECT *, year(order_purchase_timestamp) AS order_purchase_year FROM order_items JOIN shop_orders USING (order_id)
), qualified AS (
    SELECT scope, seller_id, count(*) AS total_items, {rate(SELLER_LATE)} AS late_rate
    FROM {explode_scopes_sql("sold")} GROUP BY 1, 2 HAVING total_items > 20
)
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY late_rate DESC NULLS LAST, seller_id)::INT AS rank,
       seller_id, total_items, late_rate
FROM qualified QUALIFY rank <= 15
"""

STATE_RISK = f"""
WITH sold_orders AS ({ORDER_LEVEL})
SELECT scope, customer_state, count(*) AS orders, {rate("is_delivery_late")} AS late_rate,
       {round_half_up_sql("avg(customer_lat)", 4)} AS lat, {round_half_up_sql("avg(customer_lng)", 4)} AS lng
FROM {explode_scopes_sql("sold_orders")} WHERE customer_lat IS NOT NULL GROUP BY 1, 2
"""

DISTANCE_VS_LATE_RATE = f"""
WITH sold AS (SELECT *, {DISTANCE_BAND} AS bucket_order FROM ({DELIVERY_PERFORMANCE}))
SELECT scope, bucket_order,
       ['0-50 km', '50-150 km', '150-300 km', '300-600 km', '600-1000 km', '1000+ km'][bucket_order] AS distance_bucket,
       count(*) AS items, {rate("is_seller_late")} AS late_rate
FROM {explode_scopes_sql("sold")} WHERE bucket_order IS NOT NULL GROUP BY 1, 2
"""

LATE_SUMMARY = f"""
{_ORDERS}, figures AS (
    SELECT scope, {rate("is_delivery_late")} AS rate,
           {round_half_up_sql("100 * avg(coalesce(is_delivery_late, 0))", 1)} AS late_pct
    FROM {_SCOPES} LEFT JOIN {explode_scopes_sql("sold_orders")} USING (scope) GROUP BY 1
), trend AS (SELECT *, left(period, 4)::INT AS order_purchase_year FROM ({LATE_RATE_TREND})), months AS (
    SELECT scope, last(late_rate ORDER BY period) AS last_rate, {round_half_up_sql("avg(late_rate)", 1)} AS mean_rate
    FROM {explode_scopes_sql("trend")} GROUP BY 1
)
SELECT f.scope, if(months.scope IS NULL, 0, last_rate) AS last_late_rate,
       if(months.scope IS NULL, 0, mean_rate) AS avg_late_rate, f.late_pct,
       printf('%+.2f', f.rate - earlier.rate) AS yoy_label,
       CASE WHEN f.rate > earlier.rate THEN 'up' WHEN f.rate <= earlier.rate THEN 'down' END AS yoy_direction
FROM figures f LEFT JOIN months ON months.scope = f.scope {_PRIOR_YEAR_JOIN}
"""

RISK_MOMENTUM = f"""
WITH trend AS (SELECT *, left(period, 4)::INT AS order_purchase_year FROM ({RISK_LEVEL_TREND})), series AS (
    SELECT scope, list(period ORDER BY period) AS periods, list(high_risk_pct ORDER BY period) AS shares,
           greatest(count(*) - 3, 1) AS compared
    FROM {explode_scopes_sql("trend")} GROUP BY 1
)
SELECT scope, periods[-1] AS last_period, coalesce(shares[-1], 0) AS last_risk_pct,
       periods[compared] AS compare_period, coalesce(shares[compared], 0) AS compare_risk_pct,
       {round_half_up_sql("last_risk_pct - compare_risk_pct", 2)} AS risk_delta,
       CASE WHEN risk_delta >= 0.05 THEN 'up' WHEN risk_delta <= -0.05 THEN 'down' ELSE 'stable' END AS direction,
       last_risk_pct > 15 AS over_threshold
FROM {_SCOPES} LEFT JOIN series USING (scope)
"""

WORST_SELLER = f"""
SELECT scope, seller_id, left(seller_id, 8) || '...' AS seller_label, total_items, late_rate,
       count(*) FILTER (late_rate > 25) OVER (PARTITION BY scope) AS sellers_over_threshold
FROM ({TOP_RISK_SELLERS}) WHERE late_rate IS NOT NULL QUALIFY rank = 1
"""

GEOGRAPHY = f"""
SELECT * FROM (
    SELECT scope, last(distance_bucket ORDER BY bucket_order) AS farthest_bucket,
           last(late_rate ORDER BY bucket_order) AS farthest_late_rate
    FROM ({DISTANCE_VS_LATE_RATE}) GROUP BY 1
) JOIN (
    SELECT scope, customer_state AS worst_state, late_rate AS worst_state_late_rate FROM ({STATE_RISK})
    QUALIFY row_number() OVER (PARTITION BY scope ORDER BY late_rate DESC NULLS LAST, customer_state NULLS LAST) = 1
) USING (scope)
"""
