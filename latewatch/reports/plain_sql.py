"""Unoptimized DuckDB SQL reference implementations of the reports."""

from latewatch.dashboard.plain_sql import DISTANCE_BAND
from latewatch.functions.plain_sql import LATE, MONTH, SELLER_LATE, days
from latewatch.gold.plain_sql import (
    DELIVERY_RISK,
    ENGLISH_CATEGORIES,
    ORDER_LEVEL,
    ORDER_REVIEW_SCORES,
)

_ITEMS_WITH_ORDERS = "order_items JOIN shop_orders USING (order_id)"

SELLER_SCORECARD = f"""
WITH by_item AS (
    SELECT seller_id, count(*) AS items, sum(price) AS revenue, avg({SELLER_LATE}) AS seller_late_rate
    FROM {_ITEMS_WITH_ORDERS} GROUP BY 1
), by_order AS (
    SELECT seller_id, count(*) AS orders, avg({LATE}) AS delivery_late_rate, avg(avg_review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM order_items)
    JOIN shop_orders USING (order_id) JOIN ({ORDER_REVIEW_SCORES}) USING (order_id) GROUP BY 1
), lines AS (
    SELECT seller_id, seller_state, coalesce(items, 0) AS items, coalesce(orders, 0) AS orders,
           coalesce(revenue, 0)::DECIMAL(20, 2) AS revenue, seller_late_rate, delivery_late_rate, avg_review_score
    FROM sellers LEFT JOIN by_item USING (seller_id) LEFT JOIN by_order USING (seller_id)
)
SELECT *, CASE WHEN items > 20 AND seller_late_rate IS NOT NULL THEN 1 + (
           SELECT count(*) FROM lines other
           WHERE other.seller_state IS NOT DISTINCT FROM lines.seller_state
             AND other.items > 20 AND other.seller_late_rate > lines.seller_late_rate
       ) END::INT AS state_rank
FROM lines
"""

SELLER_ROLLING_LATE_RATE = f"""
WITH judged AS (
    SELECT seller_id, order_delivered_carrier_date::DATE AS pickup_date, {SELLER_LATE} AS flag
    FROM {_ITEMS_WITH_ORDERS} WHERE {SELLER_LATE} IS NOT NULL
)
SELECT d.seller_id, d.pickup_date, count(*) AS window_items, sum(flag)::BIGINT AS window_late,
       100 * sum(flag) / count(*) AS late_rate, count(*) > 20 AND 4 * sum(flag) > count(*) AS alert
FROM (SELECT DISTINCT seller_id, pickup_date FROM judged) d
JOIN judged ON judged.seller_id = d.seller_id AND judged.pickup_date BETWEEN d.pickup_date - 29 AND d.pickup_date
GROUP BY 1, 2
"""

LANE_PERFORMANCE = f"""
WITH shipped AS (
    SELECT seller_state, customer_state, {LATE} AS flag,
           {days("order_delivered_carrier_date", "order_delivered_customer_date")} AS transit
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items) JOIN shop_orders USING (order_id)
    LEFT JOIN sellers USING (seller_id) LEFT JOIN customers USING (customer_id)
)
SELECT seller_state, customer_state, count(*) AS shipments, 100 * avg(flag) AS late_rate,
       list(transit ORDER BY transit NULLS LAST)[(count(transit) + 1) // 2] AS median_transit_days,
       list(transit ORDER BY transit NULLS LAST)[(9 * count(transit) + 9) // 10] AS p90_transit_days
FROM shipped GROUP BY 1, 2
"""

CATEGORY_LATE_RATE = f"""
SELECT category_english AS category, count(*) AS items,
       100 * avg({LATE}) AS delivery_late_rate, 100 * avg({SELLER_LATE}) AS seller_late_rate
FROM {_ITEMS_WITH_ORDERS} LEFT JOIN ({ENGLISH_CATEGORIES}) USING (product_id) GROUP BY 1
"""

REVIEW_SCORE_BY_DELAY = f"""
SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS days_late,
       count(*) AS orders, count(s.avg_review_score) AS reviewed_orders, avg(s.avg_review_score) AS avg_review_score,
       avg((s.avg_review_score <= 2)::INT) AS low_score_share
FROM shop_orders JOIN ({ORDER_REVIEW_SCORES}) s USING (order_id) GROUP BY 1 HAVING days_late IS NOT NULL
"""

LATE_RATE_CUBE = f"""
WITH described AS (
    SELECT year(order_purchase_timestamp)::INT AS year, customer_state, {LATE} AS flag, (
               SELECT payment_type FROM order_payments p WHERE p.order_id = o.order_id
               ORDER BY payment_sequential LIMIT 1
           ) AS payment_type
    FROM shop_orders o LEFT JOIN customers USING (customer_id) WHERE order_id IN (SELECT order_id FROM order_items)
)
SELECT grouping(year, customer_state, payment_type)::INT AS level, year, customer_state, payment_type,
       count(*) AS orders, count(*) FILTER (flag = 1) AS late_orders, 100 * avg(flag) AS late_rate
FROM described GROUP BY CUBE (year, customer_state, payment_type) HAVING count(*) > 0
"""

LATE_CAUSE_SPLIT = f"""
WITH blamed AS (
    SELECT any_value({MONTH}) AS month,
           any_value({days("order_estimated_delivery_date", "order_delivered_customer_date")}) AS days_late,
           CASE WHEN max({SELLER_LATE}) = 1 THEN 'seller' WHEN count({SELLER_LATE}) < count(*) THEN 'unknown'
                ELSE 'carrier' END AS cause
    FROM {_ITEMS_WITH_ORDERS} WHERE {LATE} = 1 GROUP BY order_id
)
SELECT month, cause, count(*) AS late_orders, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
       avg(days_late) AS avg_days_late
FROM blamed GROUP BY 1, 2
"""

OPEN_ORDER_BACKLOG = """
WITH tracked AS (
    SELECT order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS arrived,
           order_estimated_delivery_date::DATE AS due
    FROM shop_orders
    WHERE bought IS NOT NULL AND order_status IS DISTINCT FROM 'canceled' AND (arrived IS NULL OR arrived >= bought)
), calendar AS (SELECT DISTINCT unnest([bought, arrived, due]) AS day FROM tracked)
SELECT day, count(*) FILTER (bought = day) AS purchased, count(*) FILTER (arrived = day) AS delivered,
       count(bought) FILTER (arrived IS NULL OR arrived > day) AS open_orders,
       count(bought) FILTER ((arrived IS NULL OR arrived > day) AND due <= day) AS overdue_orders
FROM calendar LEFT JOIN tracked ON bought <= day WHERE day IS NOT NULL GROUP BY 1
"""

RISK_SCORE_BACKTEST = f"""
WITH judged AS (
    SELECT max(risk_score) AS score, max({LATE}) = 1 AS late
    FROM ({DELIVERY_RISK}) JOIN shop_orders USING (order_id) GROUP BY order_id
), counts AS (
    SELECT cutoff::INT AS cutoff,
           (SELECT count(*) FROM judged WHERE score >= cutoff AND late) AS true_positives,
           (SELECT count(*) FROM judged WHERE score >= cutoff AND NOT late) AS false_positives,
           (SELECT count(*) FROM judged WHERE score < cutoff AND late) AS false_negatives,
           (SELECT count(*) FROM judged WHERE score < cutoff AND NOT late) AS true_negatives
    FROM generate_series(0, 100, 5) steps(cutoff)
)
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM counts
"""

PROMISE_BY_BAND = f"""
WITH banded AS (
    SELECT {DISTANCE_BAND} AS bucket_order,
           {days("order_estimated_delivery_date", "order_delivered_customer_date")} AS days_over
    FROM ({ORDER_LEVEL}) JOIN shop_orders USING (order_id) WHERE bucket_order IS NOT NULL AND days_over IS NOT NULL
), tried AS (
    SELECT bucket_order, extra_days, count(*) AS orders, count(*) FILTER (days_over > 0) AS late_before,
           count(*) FILTER (days_over > extra_days) AS late_after
    FROM (SELECT DISTINCT bucket_order, greatest(ceil(days_over), 0)::INT AS extra_days FROM banded)
    JOIN banded USING (bucket_order) GROUP BY 1, 2
)
SELECT bucket_order, target_pct, orders, extra_days,
       100 * late_before / orders AS late_rate_before, 100 * late_after / orders AS late_rate_after
FROM (SELECT *, unnest([5, 10, 25]) AS target_pct FROM tried) WHERE 100 * late_after <= target_pct * orders
QUALIFY row_number() OVER (PARTITION BY bucket_order, target_pct ORDER BY extra_days) = 1
"""

_AS_OF_DATE = """(
    WITH daily AS (
        SELECT order_purchase_timestamp::DATE AS day, count(*) AS bought
        FROM shop_orders WHERE day IS NOT NULL GROUP BY 1
    ), volumes AS (
        SELECT *, (SELECT sum(bought) FROM daily other WHERE own.day - other.day BETWEEN 0 AND 27) AS recent
        FROM daily own
    )
    SELECT max(day) FROM volumes
    WHERE recent >= (SELECT least(max(recent), greatest(2, max(recent) / 50)) FROM volumes) AND bought >= recent / 1400
)"""

DELIVERY_TIME_CURVE = f"""
WITH waits AS (
    SELECT customer_state, coalesce(order_delivered_customer_date::DATE <= today, false) AS has_arrived,
           (if(has_arrived, order_delivered_customer_date::DATE, today) - order_purchase_timestamp::DATE)::INT AS days
    FROM (SELECT *, {_AS_OF_DATE} AS today FROM shop_orders) LEFT JOIN customers USING (customer_id)
    WHERE order_status IS DISTINCT FROM 'canceled'
      AND (order_status IS DISTINCT FROM 'delivered' OR order_delivered_customer_date IS NOT NULL)
), steps AS (
    SELECT customer_state, days,
           (SELECT count(*) FROM waits other
            WHERE other.customer_state IS NOT DISTINCT FROM own.customer_state AND other.days >= own.days) AS waiting,
           count(*) AS delivered
    FROM waits own WHERE has_arrived AND days >= 0 GROUP BY 1, 2
)
SELECT *, 1 - product(1 - delivered / waiting) OVER (PARTITION BY customer_state ORDER BY days) AS delivered_share
FROM steps
"""

REPEAT_PURCHASES = f"""
WITH bought AS (
    SELECT *, order_purchase_timestamp::DATE AS bought_on, order_delivered_customer_date::DATE AS delivered_on,
           delivered_on - order_estimated_delivery_date::DATE AS delay
    FROM shop_orders JOIN customers USING (customer_id)
), firsts AS (
    SELECT * FROM bought WHERE delay IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY delivered_on, delay DESC) = 1
), followed AS (
    SELECT delay, order_delivered_customer_date <= order_estimated_delivery_date AS is_on_time,
           EXISTS (SELECT 1 FROM bought WHERE bought.customer_unique_id = firsts.customer_unique_id
                   AND bought.bought_on - firsts.delivered_on BETWEEN 1 AND 180) AS has_returned
    FROM firsts WHERE delivered_on + 180 <= {_AS_OF_DATE}
)
SELECT CASE WHEN is_on_time THEN 'on time' WHEN delay = 0 THEN 'late on the day' WHEN delay <= 3 THEN '1-3 days late'
            WHEN delay <= 7 THEN '4-7 days late' ELSE '8+ days late' END AS first_delivery,
       count(*) AS buyers, count(*) FILTER (has_returned) AS returning_buyers,
       100 * avg(has_returned::INT) AS return_rate
FROM followed GROUP BY 1
"""

RISK_SCORE_DRIFT = f"""
WITH scored AS (
    SELECT date_trunc('month', order_purchase_date) AS start, risk_score, least(floor(risk_score / 10), 9) AS band
    FROM ({DELIVERY_RISK}) WHERE order_purchase_date IS NOT NULL
), cells AS (
    SELECT start, count(*) AS items, avg(risk_score) AS avg_risk_score, unnest(range(10)) AS band FROM scored GROUP BY 1
), shares AS (
    SELECT cells.*,
           (count(*) FILTER (s.start = cells.start AND s.band = cells.band) + 0.5) / (items + 5) AS share,
           (count(*) FILTER (s.start < cells.start AND s.band = cells.band) + 0.5)
               / (nullif(count(*) FILTER (s.start < cells.start), 0) + 5) AS baseline
    FROM cells JOIN scored s ON s.start BETWEEN cells.start - INTERVAL 12 MONTH AND cells.start GROUP BY 1, 2, 3, 4
)
SELECT strftime(start, '%Y-%m') AS month, items, avg_risk_score,
       sum((share - baseline) * ln(share / baseline)) AS stability_index,
       CASE WHEN stability_index >= 0.25 THEN 'major' WHEN stability_index >= 0.1 THEN 'moderate'
            WHEN stability_index >= 0 THEN 'none' END AS drift
FROM shares GROUP BY 1, 2, 3
"""
