"""DuckDB reference queries for the gold tables, not optimized for performance."""

from latewatch.functions.plain_sql import (
    LATE,
    MONTH,
    SELLER_LATE,
    days,
    round_half_up_sql,
)

_VALID_COORDINATES = (
    "geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180"
)

# Great-circle distance between centroids a and b, using the arctangent formula.
_DISTANCE_KM = """CASE WHEN a.zip_code_prefix = b.zip_code_prefix AND a.lat IS NOT NULL THEN 0 ELSE 6371.0088 * atan2(
    sqrt(pow(cos(radians(b.lat)) * sin(radians(b.lng - a.lng)), 2) + pow(
        cos(radians(a.lat)) * sin(radians(b.lat))
        - sin(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lng - a.lng)), 2)),
    sin(radians(a.lat)) * sin(radians(b.lat)) + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lng - a.lng))
) END"""

ZIP_CENTROIDS = f"""
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points,
       count(*) FILTER ({_VALID_COORDINATES}) AS valid_points,
       avg(geolocation_lat) FILTER ({_VALID_COORDINATES}) AS lat, avg(geolocation_lng) FILTER ({_VALID_COORDINATES}) AS lng
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
"""

ORDER_REVIEW_SCORES = """
SELECT o.order_id, count(r.order_id) AS reviews, count(*) FILTER (review_score BETWEEN 1 AND 5) AS scored_reviews,
       avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_review_score
FROM shop_orders o LEFT JOIN order_reviews r ON r.order_id = o.order_id GROUP BY 1
"""

ENGLISH_CATEGORIES = """
SELECT product_id, product_category_name,
       coalesce(min(product_category_name_english), product_category_name) AS category_english,
       count(product_category_name_english) > 0 AS translated
FROM products LEFT JOIN category_translation USING (product_category_name) GROUP BY 1, 2
"""

ORDER_DURATIONS = f"""
SELECT order_id,
       {days("order_purchase_timestamp", "order_approved_at")} AS approval_days,
       {days("order_approved_at", "order_delivered_carrier_date")} AS seller_processing_days,
       {days("order_delivered_carrier_date", "order_delivered_customer_date")} AS carrier_transit_days,
       {days("order_purchase_timestamp", "order_delivered_customer_date")} AS total_delivery_days,
       {days("order_estimated_delivery_date", "order_delivered_customer_date")} AS days_past_estimate,
       {LATE} AS is_delivery_late,
       order_purchase_timestamp::DATE AS order_purchase_date,
       strftime(order_purchase_timestamp, '%G-W%V') AS order_purchase_week,
       {MONTH} AS order_purchase_month, year(order_purchase_timestamp)::INT AS order_purchase_year
FROM shop_orders
"""

ORDERS_WITH_ITEMS = f"SELECT * FROM ({ORDER_DURATIONS}) WHERE order_id IN (SELECT order_id FROM order_items)"

DELIVERY_PERFORMANCE = f"""
WITH centres AS ({ZIP_CENTROIDS})
SELECT order_id, order_item_id, seller_id, order_status, is_delivery_late, {SELLER_LATE} AS is_seller_late,
       seller_processing_days, carrier_transit_days, total_delivery_days, avg_review_score,
       customer_state, seller_state, b.lat AS customer_lat, b.lng AS customer_lng, {_DISTANCE_KM} AS distance_km,
       order_purchase_date, order_purchase_week, order_purchase_month, order_purchase_year
FROM order_items
JOIN shop_orders USING (order_id)
JOIN ({ORDER_DURATIONS}) USING (order_id)
JOIN ({ORDER_REVIEW_SCORES}) USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN centres a ON a.zip_code_prefix = seller_zip_code_prefix
LEFT JOIN centres b ON b.zip_code_prefix = customer_zip_code_prefix
"""

ROUTE_DISTANCES = f"""
WITH centres AS ({ZIP_CENTROIDS}), routes AS (
    SELECT seller_zip_code_prefix AS seller_zip, customer_zip_code_prefix AS customer_zip, count(*) AS items
    FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id) JOIN sellers USING (seller_id)
    WHERE seller_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix IS NOT NULL GROUP BY 1, 2
)
SELECT routes.*, {_DISTANCE_KM} AS distance_km
FROM routes
LEFT JOIN centres a ON a.zip_code_prefix = seller_zip
LEFT JOIN centres b ON b.zip_code_prefix = customer_zip
"""

SELLER_HISTORY = f"""
WITH sold AS (SELECT * FROM order_items JOIN shop_orders USING (order_id)), selling_days AS (
    SELECT DISTINCT seller_id, order_purchase_timestamp::DATE AS purchase_date
    FROM sold WHERE order_purchase_timestamp IS NOT NULL
)
SELECT d.seller_id, purchase_date, count({SELLER_LATE}) AS prior_items,
       count(*) FILTER ({SELLER_LATE} = 1) AS prior_late, avg({SELLER_LATE}) AS seller_late_rate,
       avg({days("order_approved_at", "order_delivered_carrier_date")}) AS avg_processing_days
FROM selling_days d
LEFT JOIN sold ON sold.seller_id = d.seller_id AND order_delivered_carrier_date::DATE < purchase_date
GROUP BY 1, 2
"""

_SCORE = """50 * least(greatest(coalesce(seller_late_rate, 0), 0), 1)
    + 30 * least(greatest(coalesce(avg_processing_days, 0) / 7, 0), 1)
    + 20 * least(greatest(coalesce(distance_km, 0) / 1000, 0), 1)"""

DELIVERY_RISK = f"""
SELECT order_id, order_item_id, p.seller_id, customer_state, seller_state, distance_km,
       seller_late_rate, avg_processing_days, {round_half_up_sql(_SCORE, 2)} AS risk_score,
       CASE WHEN risk_score >= 50 THEN 'HIGH' WHEN risk_score >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       order_purchase_date, order_purchase_month, order_purchase_year
FROM ({DELIVERY_PERFORMANCE}) p
LEFT JOIN ({SELLER_HISTORY}) h ON h.seller_id = p.seller_id AND h.purchase_date = p.order_purchase_date
"""

ORDER_LEVEL = f"""
SELECT order_id, count(*) AS items, max(order_status) AS order_status, max(is_delivery_late) AS is_delivery_late,
       max(is_seller_late) AS is_seller_late, max(seller_processing_days) AS seller_processing_days,
       max(carrier_transit_days) AS carrier_transit_days, max(total_delivery_days) AS total_delivery_days,
       max(avg_review_score) AS avg_review_score, max(distance_km) AS distance_km,
       max(customer_state) AS customer_state, max(customer_lat) AS customer_lat, max(customer_lng) AS customer_lng,
       max(order_purchase_date) AS order_purchase_date, max(order_purchase_week) AS order_purchase_week,
       max(order_purchase_month) AS order_purchase_month, max(order_purchase_year) AS order_purchase_year
FROM ({DELIVERY_PERFORMANCE}) GROUP BY 1
"""

REFRESHED_MONTHS = f"""
WITH copies AS (
    SELECT order_id, batch_id, ingestion_date, {MONTH} AS month, {LATE} AS flag,
           batch_id = (SELECT max(batch_id) FROM bronze_orders) AS is_incoming
    FROM bronze_orders WHERE order_id IN (SELECT order_id FROM order_items)
), newest AS (
    SELECT * FROM copies
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, ingestion_date DESC) = 1
), touched AS (
    SELECT month FROM copies WHERE order_id IN (SELECT order_id FROM copies WHERE is_incoming)
    QUALIFY row_number() OVER (PARTITION BY order_id, is_incoming ORDER BY batch_id DESC, ingestion_date DESC) = 1
), months AS (
    SELECT month, count(*) AS items, count(flag) AS known_items, count(*) FILTER (flag = 1) AS late_items
    FROM newest JOIN order_items USING (order_id) GROUP BY 1
)
SELECT *, EXISTS (SELECT 1 FROM touched WHERE touched.month IS NOT DISTINCT FROM months.month) AS rewritten FROM months
"""
