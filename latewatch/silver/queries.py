"""Silver tables built from a directory of bronze and source tables, each written to a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.silver import snapshots
from latewatch.silver.cleaning import deduplicate_reviews, validate_items
from latewatch.silver.current import KeyedSilverTable, split_latest_batch
from latewatch.silver.history import status_stages
from latewatch.sources.catalog import open_tables
from latewatch.sources.lake import Lake

SELLER_ADDRESS = {
    "seller_zip_code_prefix": "zip",
    "seller_city": "city",
    "seller_state": "state",
}


def bronze_to_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver orders from all bronze batches, keeping the latest record for each order."""
    return KeyedSilverTable(Lake.scratch(spark), "shop_orders").rebuild(
        open_tables(spark, data_dir)["bronze_orders"]
    )


def silver_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from earlier batches, upsert the latest batch, and return each order with its merge action."""
    earlier_df, incoming_df = split_latest_batch(
        open_tables(spark, data_dir)["bronze_orders"]
    )
    silver = KeyedSilverTable(Lake.scratch(spark), "shop_orders")
    silver.rebuild(earlier_df)
    actions_df = silver.merge_with_actions(incoming_df)
    return (
        silver.read()
        .join(actions_df, "order_id", "left")
        .fillna("untouched", ["action"])
    )


def silver_sellers_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver sellers with the latest snapshot."""
    latest_df = snapshots.get_latest_snapshot(
        open_tables(spark, data_dir)["bronze_sellers"]
    )
    return KeyedSilverTable(Lake.scratch(spark), "sellers").replace(latest_df)


def silver_reviews_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews by keeping the latest answer per key, and quarantine rows with null IDs."""
    return deduplicate_reviews(
        open_tables(spark, data_dir)["order_reviews"], Lake.scratch(spark)
    )


def quarantine_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order items for silver and return the quarantined rows with their rejection reasons."""
    return validate_items(open_tables(spark, data_dir), Lake.scratch(spark))


def seller_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller additions, removals and address changes in each snapshot."""
    return snapshots.diff_snapshots(
        open_tables(spark, data_dir)["bronze_sellers"], "seller_id", SELLER_ADDRESS
    )


def seller_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of seller addresses, with the batch range in which each was valid."""
    history_df = snapshots.build_scd2_history(
        open_tables(spark, data_dir)["bronze_sellers"],
        "seller_id",
        list(SELLER_ADDRESS),
    )
    return Lake.scratch(spark).table("silver", "seller_addresses").replace(history_df)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each order's status history from its bronze records."""
    return status_stages(open_tables(spark, data_dir)["bronze_orders"])
