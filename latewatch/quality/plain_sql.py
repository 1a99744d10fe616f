"""Unoptimized DuckDB reference queries for the data quality checks and profiles."""

from latewatch.functions.plain_sql import union_all_sql


def _orphan_predicate(column: str, parent: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {parent} parent WHERE parent.{column} = checked.{column})"


# Per table: the columns that identify a row, and the failure predicate for each check.
_ROW_CHECKS = {
    "products": (
        "product_id, NULL",
        {
            "PRODUCTS_002_negative_dimension": (
                "product_weight_g < 0 OR product_length_cm < 0 OR product_height_cm < 0 OR product_width_cm < 0"
            )
        },
    ),
    "shop_orders": (
        "order_id, NULL",
        {
            "ORDERS_003_invalid_purchase_approved_time": "order_approved_at < order_purchase_timestamp",
            "ORDERS_004_invalid_delivery_time": "order_delivered_customer_date < order_purchase_timestamp",
            "FK_003_orders_customer_missing": _orphan_predicate(
                "customer_id", "customers"
            ),
        },
    ),
    "order_items": (
        "order_id, order_item_id",
        {
            "ORDER_ITEMS_002_invalid_price": "price <= 0",
            "ORDER_ITEMS_003_invalid_freight": "freight_value < 0",
            "FK_001_order_items_product_missing": _orphan_predicate(
                "product_id", "products"
            ),
            "FK_002_order_items_seller_missing": _orphan_predicate(
                "seller_id", "sellers"
            ),
        },
    ),
    "order_payments": (
        "order_id, payment_sequential",
        {"PAYMENT_001_invalid_payment_value": "payment_value <= 0"},
    ),
    "order_reviews": (
        "review_id, NULL",
        {"REVIEW_001_invalid_review_score": "review_score NOT BETWEEN 1 AND 5"},
    ),
}

# Per table: the expected unique key, as a string expression.
_KEYS = {
    "customers": "customer_id",
    "shop_orders": "order_id",
    "order_items": "order_id || '|' || order_item_id",
    "order_reviews": "review_id",
    "category_translation": "product_category_name",
    "bronze_orders": "order_id || '|' || batch_id",
}


def _null_count_sql(table: str, column: str) -> str:
    return f"SELECT count(*) - count({column}) FROM {table}"


def _duplicate_count_sql(table: str, key: str) -> str:
    return f"SELECT count(*) FILTER (copies > 1) FROM (SELECT count(*) AS copies FROM {table} GROUP BY {key})"


_FAILURE_COUNTS = {
    "CUSTOMERS_001_customer_id_not_null": _null_count_sql("customers", "customer_id"),
    "CUSTOMERS_002_customer_id_duplicate": _duplicate_count_sql(
        "customers", "customer_id"
    ),
    "SELLERS_001_seller_id_not_null": _null_count_sql("sellers", "seller_id"),
    "SELLERS_002_seller_id_duplicate": _duplicate_count_sql("sellers", "seller_id"),
    "PRODUCTS_001_product_id_not_null": _null_count_sql("products", "product_id"),
    "ORDERS_001_order_id_not_null": _null_count_sql("shop_orders", "order_id"),
    "ORDERS_002_order_id_duplicate": _duplicate_count_sql("shop_orders", "order_id"),
    "ORDER_ITEMS_001_duplicate_order_item": _duplicate_count_sql(
        "order_items", "order_id, order_item_id"
    ),
} | {
    name: f"SELECT count(*) FROM {table} checked WHERE {predicate}"
    for table, (_, checks) in _ROW_CHECKS.items()
    for name, predicate in checks.items()
}

QUALITY_REPORT = f"""
SELECT *, if(failed_count > 0, 'FAIL', 'PASS') AS status
FROM ({union_all_sql(f"SELECT '{name}', ({count_sql})" for name, count_sql in _FAILURE_COUNTS.items())})
    AS found(check_name, failed_count)
ORDER BY failed_count > 0, check_name
"""

_FAILING_ROWS_UNION = union_all_sql(
    f"SELECT '{name}', '{table}', {id_columns}::BIGINT FROM {table} checked WHERE {predicate}"
    for table, (id_columns, checks) in _ROW_CHECKS.items()
    for name, predicate in checks.items()
)
FAILING_ROWS = f"SELECT * FROM ({_FAILING_ROWS_UNION}) found(check_name, table_name, row_id, line_number)"

MISSING_REFERENCES = union_all_sql(
    f"SELECT '{table}.{column}' AS reference, {column} AS missing_id, count(*) AS affected_rows"
    f" FROM {table} checked WHERE {_orphan_predicate(column, parent)} GROUP BY 2"
    for table, column, parent in (
        ("order_items", "product_id", "products"),
        ("order_items", "seller_id", "sellers"),
        ("shop_orders", "customer_id", "customers"),
        ("order_items", "order_id", "shop_orders"),
        ("order_payments", "order_id", "shop_orders"),
        ("order_reviews", "order_id", "shop_orders"),
    )
)

UNBALANCED_ORDERS = """
SELECT order_id, billed, paid, (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(20, 2) AS difference,
       CASE WHEN paid IS NULL THEN 'no_payment' WHEN billed IS NULL THEN 'no_items'
            WHEN paid > billed THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM (
    SELECT order_id, (coalesce(sum(price), 0) + coalesce(sum(freight_value), 0))::DECIMAL(20, 2) AS billed
    FROM order_items GROUP BY 1
) FULL JOIN (
    SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS paid FROM order_payments GROUP BY 1
) USING (order_id)
WHERE billed IS DISTINCT FROM paid
"""

_NULLABLE = {
    "customers": "customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state",
    "geolocation": "geolocation_zip_code_prefix geolocation_lat geolocation_lng",
    "shop_orders": (
        "order_purchase_timestamp order_approved_at order_delivered_carrier_date order_delivered_customer_date"
    ),
    "order_items": "",
    "order_payments": "",
    "order_reviews": "review_comment_message",
    "products": "product_category_name product_weight_g product_length_cm product_height_cm product_width_cm",
    "sellers": "",
    "category_translation": "product_category_name_english",
}
_PROFILE_COUNTS_UNION = union_all_sql(
    [
        *(
            f"SELECT '{table}', 'rows', '*', count(*) FROM {table}"
            for table in _NULLABLE
        ),
        *(
            f"SELECT '{table}', 'nulls', '{column}', ({_null_count_sql(table, column)})"
            for table, columns in _NULLABLE.items()
            for column in columns.split()
        ),
        *(
            f"SELECT 'geolocation', 'out_of_range', '{column}', count(*) FROM geolocation WHERE abs({column}) > {bound}"
            for column, bound in (("geolocation_lat", 90), ("geolocation_lng", 180))
        ),
    ]
)
PROFILE_COUNTS = f"SELECT * FROM ({_PROFILE_COUNTS_UNION}) found(table_name, metric, column_name, value)"

DUPLICATE_KEYS = union_all_sql(
    f"SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS occurrences"
    f" FROM {table} GROUP BY 2 HAVING occurrences > 1"
    for table, key in _KEYS.items()
)

DUPLICATE_ZIPS = """
SELECT geolocation_zip_code_prefix, count(*) AS occurrences
FROM geolocation GROUP BY 1 HAVING occurrences > 1 ORDER BY 2 DESC
"""

VALUE_DISTRIBUTIONS = union_all_sql(
    f"SELECT '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS total FROM {table} GROUP BY 2"
    for table, column in (
        ("customers", "customer_state"),
        ("shop_orders", "order_status"),
        ("order_payments", "payment_type"),
        ("order_reviews", "review_score"),
        ("sellers", "seller_state"),
    )
)

NUMERIC_STATISTICS = union_all_sql(
    f"SELECT '{column}' AS column_name, min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value,"
    f" avg({column}) AS avg_value FROM {table}"
    for table, column in (
        ("order_items", "price"),
        ("order_items", "freight_value"),
        ("order_payments", "payment_value"),
        ("products", "product_weight_g"),
    )
)

STATE_CORRECTIONS = """
WITH zips AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, upper(trim(geolocation_state, ' ')) AS zip_state
    FROM geolocation WHERE trim(geolocation_state, ' ') <> '' GROUP BY 1, 2
    QUALIFY count(*) >= 3 AND count(*) * 2 > sum(count(*)) OVER (PARTITION BY geolocation_zip_code_prefix)
), addresses AS (
    SELECT 'customer' AS role, customer_id AS id, customer_zip_code_prefix AS zip_code_prefix,
           customer_state AS stored_state
    FROM customers
    UNION ALL SELECT 'seller', seller_id, seller_zip_code_prefix, seller_state FROM sellers
)
SELECT addresses.*, coalesce(zip_state, nullif(upper(trim(stored_state, ' ')), '')) AS suggested_state,
       CASE WHEN coalesce(trim(stored_state, ' '), '') = '' THEN 'missing'
            WHEN upper(trim(stored_state, ' ')) = suggested_state THEN 'spelling' ELSE 'other_state' END AS reason
FROM addresses LEFT JOIN zips USING (zip_code_prefix)
WHERE suggested_state IS NOT NULL AND suggested_state IS DISTINCT FROM stored_state
"""
