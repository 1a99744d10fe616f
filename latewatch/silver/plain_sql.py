"""Reference DuckDB SQL for the silver tables, not optimized for performance."""

_QUALIFY_LATEST = "QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, ingestion_date DESC) = 1"

# One row per seller and snapshot, with the address (null if the seller is absent) and the previous address.
_SELLER_TIMELINE = """
WITH snapshots AS (
    SELECT DISTINCT * FROM bronze_sellers QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY batch_id)
), expected AS (
    SELECT seller_id, unnest((SELECT list(DISTINCT batch_id) FROM snapshots)) AS batch_id
    FROM (SELECT DISTINCT seller_id FROM snapshots)
), addresses AS (
    SELECT seller_id, batch_id, CASE WHEN ingestion_date IS NOT NULL
           THEN {'zip': seller_zip_code_prefix, 'city': seller_city, 'state': seller_state} END AS address
    FROM expected LEFT JOIN snapshots USING (seller_id, batch_id)
), timeline AS (
    SELECT *, lag(address) OVER (PARTITION BY seller_id ORDER BY batch_id) AS former FROM addresses
)
"""

LATEST_ORDER_RECORDS = f"SELECT * FROM bronze_orders {_QUALIFY_LATEST}"

MERGED_ORDERS = f"""
WITH copies AS (
    SELECT *, batch_id = (SELECT max(batch_id) FROM bronze_orders) AS is_incoming,
           (customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date) AS content
    FROM bronze_orders
)
SELECT merged.* EXCLUDE (is_incoming, content),
       CASE WHEN NOT merged.is_incoming THEN 'untouched' WHEN held.order_id IS NULL THEN 'inserted'
            WHEN merged.content IS DISTINCT FROM held.content THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT * FROM copies {_QUALIFY_LATEST}) merged
LEFT JOIN (SELECT * FROM copies WHERE NOT is_incoming {_QUALIFY_LATEST}) held ON held.order_id = merged.order_id
"""

LATEST_SELLER_SNAPSHOT = """
SELECT DISTINCT * FROM bronze_sellers QUALIFY rank() OVER (ORDER BY batch_id DESC, ingestion_date DESC) = 1
"""

DEDUPLICATED_REVIEWS = """
SELECT *, count(*) OVER (PARTITION BY review_id, order_id) AS copies
FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_score DESC NULLS LAST,
             review_creation_date DESC NULLS LAST,
             review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST
) = 1
"""

QUARANTINED_ITEMS = """
SELECT * FROM (
    SELECT i.*, concat_ws(',',
        CASE WHEN freight_value < 0 THEN 'invalid_freight' END, CASE WHEN price <= 0 THEN 'invalid_price' END,
        CASE WHEN o.order_id IS NULL THEN 'order_missing' END,
        CASE WHEN p.product_id IS NULL THEN 'product_missing' END,
        CASE WHEN s.seller_id IS NULL THEN 'seller_missing' END) AS reasons
    FROM order_items i
    LEFT JOIN shop_orders o ON o.order_id = i.order_id
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
) WHERE reasons <> ''
"""

SELLER_CHANGES = f"""
{_SELLER_TIMELINE}
SELECT batch_id, seller_id,
       CASE WHEN former IS NULL THEN 'added' WHEN address IS NULL THEN 'removed' ELSE 'changed' END AS change,
       former.zip AS old_zip, former.city AS old_city, former.state AS old_state,
       address.zip AS new_zip, address.city AS new_city, address.state AS new_state
FROM timeline WHERE address IS DISTINCT FROM former AND batch_id > (SELECT min(batch_id) FROM snapshots)
"""

SELLER_ADDRESS_VERSIONS = f"""
{_SELLER_TIMELINE}
SELECT seller_id, row_number() OVER (PARTITION BY seller_id ORDER BY batch_id)::INT AS version,
       address.zip AS seller_zip_code_prefix, address.city AS seller_city, address.state AS seller_state,
       batch_id AS valid_from_batch, valid_to_batch, valid_to_batch IS NULL AS is_current
FROM (
    SELECT *, lead(batch_id) OVER (PARTITION BY seller_id ORDER BY batch_id) AS valid_to_batch
    FROM timeline WHERE address IS DISTINCT FROM former
) WHERE address IS NOT NULL
"""

ORDER_STATUS_STAGES = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id, ingestion_date) AS place,
           row_number() OVER (PARTITION BY order_id, order_status ORDER BY batch_id, ingestion_date) AS place_in_status
    FROM (SELECT DISTINCT order_id, order_status, batch_id, ingestion_date FROM bronze_orders)
)
SELECT order_id, (row_number() OVER in_time)::INT AS stage, order_status,
       lag(order_status) OVER in_time AS previous_status,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, count(*) AS copies
FROM islands GROUP BY order_id, order_status, place - place_in_status
WINDOW in_time AS (PARTITION BY order_id ORDER BY min(place))
"""
