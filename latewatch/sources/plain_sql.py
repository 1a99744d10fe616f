"""DuckDB reference SQL for the direct source queries."""

SHIPPED_ORDERS_BY_STATE = """
SELECT (SELECT customer_state FROM customers c WHERE c.customer_id = o.customer_id) AS customer_state,
       count(*) AS orders,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM shop_orders o WHERE order_status = 'shipped' AND order_purchase_timestamp >= '2023-01-01' GROUP BY 1
"""

PRODUCT_IDS = "SELECT product_id FROM products"

LATEST_BATCH = "SELECT * FROM bronze_orders WHERE batch_id = (SELECT max(batch_id) FROM bronze_orders)"
