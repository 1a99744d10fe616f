"""Explicit schemas and keys for the marketplace tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# DataFrames by table name, backed by a Parquet directory, a lake's silver layer or a plain dict.
Tables = Mapping[str, DataFrame]

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns from keyword arguments."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The nine tables of the order database, in extraction order.
SOURCE_SCHEMAS = {
    "customers": build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=BIGINT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "geolocation": build_schema(
        geolocation_zip_code_prefix=BIGINT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "shop_orders": build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIMESTAMP_NTZ,
        order_approved_at=TIMESTAMP_NTZ,
        order_delivered_carrier_date=TIMESTAMP_NTZ,
        order_delivered_customer_date=TIMESTAMP_NTZ,
        order_estimated_delivery_date=TIMESTAMP_NTZ,
    ),
    "order_items": build_schema(
        order_id=TEXT,
        order_item_id=BIGINT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIMESTAMP_NTZ,
        price=MONEY,
        freight_value=MONEY,
    ),
    "order_payments": build_schema(
        order_id=TEXT,
        payment_sequential=BIGINT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=MONEY,
    ),
    "order_reviews": build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIMESTAMP_NTZ,
        review_answer_timestamp=TIMESTAMP_NTZ,
    ),
    "products": build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    "sellers": build_schema(
        seller_id=TEXT,
        seller_zip_code_prefix=BIGINT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "category_translation": build_schema(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
}
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Primary keys. Geolocation, reviews and the translation lookup have none.
PRIMARY_KEYS = {
    "customers": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}

# Metadata columns identifying a bronze row's ingestion batch. Later batches sort higher.
LANDING_COLUMNS = ("batch_id", "ingestion_date")


def bronze_schema(
    table: str, schemas: Mapping[str, StructType] = SOURCE_SCHEMAS
) -> StructType:
    """Return a source table's bronze schema, including the ingestion metadata columns."""
    return StructType(
        schemas[table].fields + build_schema(batch_id=TEXT, ingestion_date=DATE).fields
    )


# Table aliases that the history jobs use to read all ingested batches of a source table.
LANDED_TABLES = {"bronze_orders": "shop_orders", "bronze_sellers": "sellers"}

SCHEMAS = {
    **SOURCE_SCHEMAS,
    **{name: bronze_schema(table) for name, table in LANDED_TABLES.items()},
    "load_control": build_schema(
        table_name=TEXT,
        load_type=TEXT,
        watermark_column=TEXT,
        last_watermark=TEXT,
        last_batch_id=TEXT,
        last_run_time=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
    ),
}

# Column name suffix shared by the customers, sellers and geolocation tables.
ZIP = "zip_code_prefix"

# Order lifecycle timestamp columns.
PURCHASE = "order_purchase_timestamp"
APPROVAL = "order_approved_at"
PICKUP = "order_delivered_carrier_date"
DELIVERY = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"

# Calendar keys of the gold fact tables, all derived from the purchase timestamp.
DAY = "order_purchase_date"
WEEK = "order_purchase_week"
MONTH = "order_purchase_month"
YEAR = "order_purchase_year"
CALENDAR_KEYS = (DAY, WEEK, MONTH, YEAR)

# Carrier pickup date, after which an item counts towards its seller's performance history.
PICKUP_DAY = "pickup_date"
