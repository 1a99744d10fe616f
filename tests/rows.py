"""Row builders for the marketplace tables. Omitted columns default to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from latewatch.schemas import APPROVAL, DELIVERY, ESTIMATE, PICKUP, PURCHASE, SCHEMAS


def at(timestamp: str | datetime | None) -> datetime | None:
    """Parse a string such as ``2024-01-31`` or ``2024-01-31 08:00`` into a naive datetime."""
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def order(
    order_id,
    bought=None,
    *,
    approved=None,
    picked_up=None,
    delivered=None,
    due=None,
    status="delivered",
    customer="c",
) -> dict:
    timestamps = {
        PURCHASE: bought,
        APPROVAL: approved,
        PICKUP: picked_up,
        DELIVERY: delivered,
        ESTIMATE: due,
    }
    return {"order_id": order_id, "customer_id": customer, "order_status": status} | {
        column: at(timestamp) for column, timestamp in timestamps.items()
    }


def item(
    order_id,
    position=1,
    *,
    seller="s",
    product="p",
    limit=None,
    price="10.00",
    freight="1.00",
) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": position,
        "product_id": product,
        "seller_id": seller,
        "shipping_limit_date": at(limit),
        "price": price and Decimal(price),
        "freight_value": freight and Decimal(freight),
    }


def payment(order_id, position=1, *, value="11.00", kind="voucher") -> dict:
    return {
        "order_id": order_id,
        "payment_sequential": position,
        "payment_type": kind,
        "payment_value": value and Decimal(value),
    }


def review(
    review_id,
    order_id,
    score=5,
    *,
    created=None,
    answered=None,
    title=None,
    message=None,
) -> dict:
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_comment_title": title,
        "review_comment_message": message,
        "review_creation_date": at(created),
        "review_answer_timestamp": at(answered),
    }


def customer(
    customer_id, zip_prefix=None, state=None, *, city=None, buyer=None
) -> dict:
    return {
        "customer_id": customer_id,
        "customer_unique_id": buyer or customer_id,
        "customer_zip_code_prefix": zip_prefix,
        "customer_city": city,
        "customer_state": state,
    }


def seller(seller_id, zip_prefix=None, state=None, *, city=None) -> dict:
    return {
        "seller_id": seller_id,
        "seller_zip_code_prefix": zip_prefix,
        "seller_city": city,
        "seller_state": state,
    }


def product(product_id, category=None, **measures) -> dict:
    return {"product_id": product_id, "product_category_name": category} | {
        f"product_{name}": value for name, value in measures.items()
    }


def point(zip_prefix, lat, lng, state=None, *, city=None) -> dict:
    values = {
        "zip_code_prefix": zip_prefix,
        "lat": lat,
        "lng": lng,
        "city": city,
        "state": state,
    }
    return {f"geolocation_{name}": value for name, value in values.items()}


def translation(name, english_name) -> dict:
    return {
        "product_category_name": name,
        "product_category_name_english": english_name,
    }


def control_row(table, load_type, column=None, watermark=None) -> dict:
    return {
        "table_name": table,
        "load_type": load_type,
        "watermark_column": column,
        "last_watermark": watermark,
    }


def bronze_row(row: Mapping, batch_id: str, ingestion_date: str = "2024-01-01") -> dict:
    """Return a source row with the bronze ingestion metadata added."""
    return {
        **row,
        "batch_id": batch_id,
        "ingestion_date": date.fromisoformat(ingestion_date),
    }


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with a table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write one Parquet file per table to ``output_dir``. Tables missing from ``tables`` are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(output_dir)
