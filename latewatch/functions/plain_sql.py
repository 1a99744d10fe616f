"""DuckDB SQL fragments shared by the ``plain_sql`` reference queries used to test the Spark jobs."""

LATE = "(order_delivered_customer_date > order_estimated_delivery_date)::INT"
SELLER_LATE = "(order_delivered_carrier_date > shipping_limit_date)::INT"
MONTH = "strftime(order_purchase_timestamp, '%Y-%m')"


def days(start: str, end: str) -> str:
    """Build SQL for the elapsed fractional days."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


def round_half_up_sql(value: str, digits: int) -> str:
    """Build SQL that rounds a double half up. Casting to decimal removes floating-point error around a tie."""
    return f"round(({value})::DECIMAL(28, 9), {digits})::DOUBLE"


def rate(flag: str) -> str:
    """Build SQL for the percentage of non-null flags that equal 1, rounded to two decimals."""
    return round_half_up_sql(f"100 * avg({flag})", 2)


def explode_scopes_sql(relation: str) -> str:
    """Build SQL that emits each row once per scope: its purchase year, if not null, and ``all``."""
    return f"""(
    SELECT order_purchase_year::VARCHAR AS scope, * FROM {relation} WHERE order_purchase_year IS NOT NULL
    UNION ALL SELECT 'all', * FROM {relation}
)"""


def union_all_sql(queries) -> str:
    """Combine queries with ``UNION ALL``, keeping duplicates."""
    return "\nUNION ALL ".join(queries)
