"""Optional maintenance jobs to run after the nightly batch: quarantine, lateness refresh and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import month_label
from latewatch.gold.incremental import ItemLateness
from latewatch.ingest.audit import blind_spots, stale_orders
from latewatch.ingest.checksums import compare_parts
from latewatch.schemas import PURCHASE, Tables
from latewatch.silver.cleaning import QUARANTINE, deduplicate_reviews, validate_items
from latewatch.silver.current import KeyedSilverTable
from latewatch.sources.catalog import LakeTables
from latewatch.sources.control import WATERMARK_COLUMNS
from latewatch.sources.lake import Lake


def clean_silver(lake: Lake) -> DataFrame:
    """Write valid items and deduplicated reviews next to their silver tables, and count quarantined rows by reason."""
    tables = LakeTables(lake)
    quarantined_items = validate_items(tables, lake).select(
        F.lit("order_items").alias("table_name"), "reasons"
    )
    deduplicate_reviews(tables["order_reviews"], lake)
    quarantined_reviews = (
        lake.table(QUARANTINE, "order_reviews")
        .read()
        .select(F.lit("order_reviews"), F.lit("id_missing"))
    )
    return (
        quarantined_items.union(quarantined_reviews)
        .groupBy("table_name", "reasons")
        .agg(F.count("*").alias("quarantined_rows"))
    )


def refresh_item_lateness(lake: Lake, batch_id: str) -> set[str | None]:
    """Apply one bronze batch of orders to the lateness table and return the rewritten month partitions.

    If the table does not exist yet, build it from all batches loaded so far.
    """
    lateness = ItemLateness(lake)
    items = LakeTables(lake)["order_items"]
    if lateness.table.exists():
        return lateness.apply(lake.bronze.read_batch("shop_orders", batch_id), items)
    lateness.rebuild(KeyedSilverTable(lake, "shop_orders").read(), items)
    return lateness.table.partitions()


def audit_lake(source: Tables, lake: Lake) -> dict[str, DataFrame]:
    """Publish audits of watermark coverage gaps, months where silver orders differ from the source, and stale orders."""
    source_orders = source["shop_orders"]
    silver_orders = KeyedSilverTable(lake, "shop_orders").read()
    audit_tables = {
        "blind_spots": blind_spots(
            source, {table: lake.control.rule(table) for table in WATERMARK_COLUMNS}
        ),
        "order_months": compare_parts(
            source_orders, silver_orders, month=month_label(PURCHASE)
        ),
        "stale_orders": stale_orders(source_orders, silver_orders),
    }
    return lake.publish("audit", audit_tables)
