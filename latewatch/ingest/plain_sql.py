"""Unoptimized DuckDB reference queries for the extract and audit reports."""

from latewatch.functions.plain_sql import MONTH, union_all_sql
from latewatch.schemas import TIMESTAMP_NTZ, SOURCE_SCHEMAS, SOURCE_TABLES
from latewatch.silver.plain_sql import LATEST_ORDER_RECORDS

# Subqueries that select the event time of each row in the incremental tables.
EVENT_TIME_QUERIES = {
    "shop_orders": "(SELECT order_purchase_timestamp AS moment FROM shop_orders)",
    "order_items": (
        "(SELECT order_purchase_timestamp AS moment FROM order_items LEFT JOIN shop_orders USING (order_id))"
    ),
    "order_reviews": "(SELECT review_creation_date AS moment FROM order_reviews)",
}


def _watermark_sql(table: str) -> str:
    return f"(SELECT TRY_CAST(last_watermark AS TIMESTAMP) FROM load_control WHERE table_name = '{table}')"


def _extract_attempt_sql(position: int, table: str) -> str:
    timestamp_columns = [
        column.name
        for column in SOURCE_SCHEMAS[table]
        if column.dataType == TIMESTAMP_NTZ
    ]
    when_clauses = "".join(
        f" WHEN watermark_column = '{name}' THEN {name}" for name in timestamp_columns
    )
    event_time_query = f"(SELECT CASE WHEN false THEN NULL::TIMESTAMP{when_clauses} END AS moment FROM {table})"
    has_event_time = f"list_contains({timestamp_columns}::VARCHAR[], watermark_column)"
    if table == "order_items":
        event_time_query = EVENT_TIME_QUERIES[table]
        has_event_time = "true"
    from_clause = f"FROM {event_time_query} WHERE load_type = 'full' OR mark IS NULL OR moment > mark"
    return f"""
    SELECT {position} AS position, table_name, load_type,
           coalesce(load_type = 'full' OR (load_type = 'incremental' AND {has_event_time}
                    AND (mark IS NOT NULL OR coalesce(last_watermark, '') = '')), false) AS is_valid,
           (SELECT count(*) {from_clause}) AS found,
           CASE WHEN load_type <> 'full' THEN coalesce((SELECT max(moment) {from_clause}), mark) END AS reached
    FROM (SELECT '{table}' AS table_name, {_watermark_sql(table)} AS mark) LEFT JOIN load_control USING (table_name)"""


EXTRACT_RUNS = f"""
WITH attempts AS ({union_all_sql(_extract_attempt_sql(position, table) for position, table in enumerate(SOURCE_TABLES))})
SELECT table_name, load_type, if(is_valid, 'SUCCESS', 'FAILED') AS status,
       if(is_valid, found, NULL) AS rows_extracted, if(is_valid, reached, NULL) AS watermark
FROM attempts WHERE position <= ALL (SELECT position FROM attempts WHERE NOT is_valid)
"""

_INITIAL_LOAD = union_all_sql(
    (
        f"SELECT '{table}', 'incremental', count(*), max(moment) FROM {EVENT_TIME_QUERIES[table]}"
        if table in EVENT_TIME_QUERIES
        else f"SELECT '{table}', 'full', count(*), NULL::TIMESTAMP FROM {table}"
    )
    for table in SOURCE_TABLES
)

FIRST_LOAD_RUNS = f"""
WITH first_night(table_name, load_type, rows_extracted, watermark) AS ({_INITIAL_LOAD})
SELECT '20241101T020000' AS batch_id, * FROM first_night
UNION ALL SELECT '20241102T020000', * REPLACE (if(watermark IS NULL, rows_extracted, 0) AS rows_extracted)
FROM first_night
"""

NEW_ITEMS = f"""
SELECT order_items.* FROM order_items LEFT JOIN shop_orders USING (order_id)
WHERE {_watermark_sql("order_items")} IS NULL OR order_purchase_timestamp > {_watermark_sql("order_items")}
"""

NEW_REVIEWS = f"""
SELECT * FROM order_reviews
WHERE {_watermark_sql("order_reviews")} IS NULL OR review_creation_date > {_watermark_sql("order_reviews")}
"""

ORDERS_WITH_OVERLAP = """
SELECT *, order_purchase_timestamp <= TIMESTAMP '2024-09-29 01:58:41' AS is_reread
FROM shop_orders WHERE order_purchase_timestamp >= TIMESTAMP '2024-09-29 01:58:41' - INTERVAL 21 DAY
"""

MONTHLY_BATCHES = f"""
SELECT {MONTH} AS month, count(DISTINCT order_id) AS orders, count(order_item_id) AS items,
       lag(max(order_purchase_timestamp)) OVER (ORDER BY month) AS low_watermark,
       max(order_purchase_timestamp) AS high_watermark
FROM shop_orders LEFT JOIN order_items USING (order_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

WATERMARK_COVERAGE = union_all_sql(
    f"""
    SELECT '{table}' AS table_name, {_watermark_sql(table)} AS watermark, count(*) - count(moment) AS rows_undated,
           count(*) FILTER (moment < mark) AS rows_before, count(*) FILTER (moment = mark) AS rows_on,
           count(moment) FILTER (mark IS NULL OR moment > mark) AS rows_after
    FROM (SELECT moment, {_watermark_sql(table)} AS mark FROM {event_time_query})"""
    for table, event_time_query in EVENT_TIME_QUERIES.items()
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM lake.{name} THEN '{name}' END"
    for name in SOURCE_SCHEMAS["shop_orders"].names[1:]
)

STALE_ORDERS = f"""
WITH compared AS (
    SELECT coalesce(o.order_id, lake.order_id) AS order_id, concat_ws(',', {_CHANGED_COLUMNS}) AS differing,
           o.order_status AS source_status, lake.order_status AS lake_status,
           CASE WHEN o.order_id IS NULL THEN 'deleted'
                WHEN lake.order_id IS NOT NULL THEN if(differing <> '', 'stale', NULL)
                WHEN o.order_purchase_timestamp >= (SELECT min(order_purchase_timestamp) FROM bronze_orders)
                 AND o.order_purchase_timestamp <= (SELECT max(order_purchase_timestamp) FROM bronze_orders)
                THEN 'missed'
           END AS finding
    FROM shop_orders o FULL JOIN ({LATEST_ORDER_RECORDS}) lake ON lake.order_id = o.order_id
)
SELECT order_id, finding, source_status, lake_status, if(finding = 'stale', differing, NULL) AS differing_columns
FROM compared WHERE finding IS NOT NULL
"""

CONTROL_AFTER_EXTRACT = f"""
SELECT table_name, before.load_type, watermark_column,
       coalesce(run.watermark, TRY_CAST(last_watermark AS TIMESTAMP)) AS watermark,
       if(status = 'SUCCESS', '20241101T020000', last_batch_id) AS last_batch_id, coalesce(status, 'NOT_RUN') AS status
FROM load_control before FULL JOIN ({EXTRACT_RUNS}) run USING (table_name)
"""

MONTHLY_RECONCILIATION = f"""
WITH sides AS (
    SELECT *, 1 AS sign FROM shop_orders
    UNION ALL SELECT * EXCLUDE (batch_id, ingestion_date), -1 FROM ({LATEST_ORDER_RECORDS})
), contents AS (
    SELECT * EXCLUDE (sign), count(*) FILTER (sign = 1) AS in_source, count(*) FILTER (sign = -1) AS in_lake
    FROM sides GROUP BY ALL
)
SELECT {MONTH} AS month, sum(in_source)::BIGINT AS source_rows, sum(in_lake)::BIGINT AS lake_rows,
       bool_and(in_source = in_lake) AS is_equal
FROM contents GROUP BY 1
"""

LANDING_CALENDAR = """
WITH marked AS (
    SELECT *, min(ingestion_date) OVER (PARTITION BY order_id) AS first_seen,
           min(ingestion_date) OVER (PARTITION BY batch_id) AS first_try
    FROM bronze_orders
), nights AS (
    SELECT ingestion_date AS day, count(DISTINCT batch_id) AS batches, count(*) AS landed_rows,
           count(*) - count(DISTINCT (order_id, batch_id)) AS repeated_rows,
           count(DISTINCT order_id) FILTER (first_seen = ingestion_date) AS new_orders,
           bool_or(first_try < ingestion_date) AS is_retried
    FROM marked GROUP BY 1
), intakes AS (
    SELECT *, new_orders / coalesce(day - lag(day) OVER (ORDER BY day), 1) AS intake FROM nights
), compared AS (
    SELECT *, if(count(*) OVER earlier >= 7, quantile_disc(intake, 0.5) OVER earlier, NULL) AS usual_intake
    FROM intakes WINDOW earlier AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM nights
)
SELECT day, coalesce(batches, 0) AS batches, coalesce(landed_rows, 0) AS landed_rows,
       coalesce(repeated_rows, 0) AS repeated_rows, coalesce(new_orders, 0) AS new_orders, usual_intake,
       CASE WHEN intake IS NULL THEN 'missing' WHEN is_retried THEN 'retried' WHEN repeated_rows > 0 THEN 'repeated'
            WHEN intake * 2 < usual_intake THEN 'low' WHEN intake > usual_intake * 2 THEN 'high'
            ELSE 'ok' END AS finding
FROM calendar LEFT JOIN compared USING (day)
"""

OVERLAP_COVERAGE = """
WITH tried AS (
    SELECT *, unnest([0, 3, 7, 14, 21, 30, 45, 60, 90]) AS overlap_days, order_purchase_timestamp::DATE AS bought
    FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
)
SELECT overlap_days, count(*) AS orders,
       count(*) FILTER (greatest(order_approved_at, order_delivered_carrier_date, order_delivered_customer_date)
                        > order_purchase_timestamp + to_days(overlap_days)) AS stale_orders,
       100 * stale_orders / count(*) AS stale_pct,
       overlap_days * count(*) / (max(bought) - min(bought) + 1) AS reread_per_night
FROM tried GROUP BY 1
"""
