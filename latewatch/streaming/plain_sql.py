"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from latewatch.functions.plain_sql import LATE, days
from latewatch.gold.plain_sql import DELIVERY_RISK

WEEKLY_LATE_RATE = f"""
SELECT date_trunc('week', order_purchase_timestamp)::DATE AS week_start, count(*) AS total_orders,
       count({LATE}) AS known_orders, count(*) FILTER ({LATE} = 1) AS late_orders, 100 * avg({LATE}) AS late_rate
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

MISSED_SHIPPING_LIMITS = f"""
SELECT order_id, order_item_id, seller_id, shipping_limit_date, order_delivered_carrier_date,
       24 * {days("shipping_limit_date", "order_delivered_carrier_date")} AS hours_late
FROM order_items JOIN shop_orders USING (order_id) WHERE order_delivered_carrier_date > shipping_limit_date
"""

RISK_ALERTS = f"""
SELECT order_id, order_item_id, seller_id, order_status, order_purchase_date, risk_score
FROM ({DELIVERY_RISK}) JOIN shop_orders USING (order_id)
WHERE risk_score >= 50 AND order_status NOT IN ('delivered', 'canceled')
"""

BATCH_VERDICTS = """
SELECT *, if(duplicate_keys + approved_before_purchase + delivered_before_purchase + missing_customer > 0,
             'FAIL', 'PASS') AS status
FROM (
    SELECT batch_id, count(*) AS total_rows, count(DISTINCT order_id) FILTER (copies > 1) AS duplicate_keys,
           count(*) FILTER (order_approved_at < order_purchase_timestamp) AS approved_before_purchase,
           count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp) AS delivered_before_purchase,
           count(*) - count(customer_unique_id) AS missing_customer
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, order_id) AS copies FROM bronze_orders)
    LEFT JOIN customers USING (customer_id) GROUP BY 1
)
"""

OVERDUE_ORDERS = """
SELECT order_id, min(ingestion_date) FILTER (is_overdue) AS first_overdue_date,
       max(ingestion_date) FILTER (is_overdue) AS last_overdue_date,
       last(order_status ORDER BY batch_id, ingestion_date) AS latest_status,
       NOT last(is_overdue ORDER BY batch_id, ingestion_date) AS resolved
FROM (
    SELECT *, coalesce(order_delivered_customer_date IS NULL AND order_estimated_delivery_date::DATE < ingestion_date
                       AND coalesce(order_status, '') NOT IN ('delivered', 'canceled'), false) AS is_overdue
    FROM bronze_orders
) GROUP BY 1 HAVING bool_or(is_overdue)
"""

DAILY_REVIEW_SCORE = """
SELECT review_creation_date::DATE AS review_date, count(*) AS reviews,
       count(*) FILTER (review_score BETWEEN 1 AND 5) AS scored_reviews,
       avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_review_score
FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_creation_date IS NOT NULL GROUP BY 1
"""
