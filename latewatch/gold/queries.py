"""Queries that build the gold tables and their intermediate results from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.gold import dimensions, facts, orders
from latewatch.gold.incremental import ItemLateness
from latewatch.gold.marketplace import Marketplace
from latewatch.gold.risk import DEFAULT_POLICY, RiskPolicy, seller_history
from latewatch.schemas import CALENDAR_KEYS, DAY, ZIP
from latewatch.silver.current import split_latest_batch
from latewatch.sources.catalog import open_tables
from latewatch.sources.lake import Lake
from latewatch.sources.merge import replace_clustered


def gold_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the delivery performance fact table."""
    performance = facts.delivery_performance(open_tables(spark, data_dir))
    return replace_clustered(
        facts.fact_table(Lake.scratch(spark), facts.PERFORMANCE), performance
    )


def gold_delivery_risk(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build and write the delivery risk fact table."""
    risk = facts.delivery_risk(open_tables(spark, data_dir), policy)
    return replace_clustered(facts.fact_table(Lake.scratch(spark), facts.RISK), risk)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch into a lateness table built from all earlier batches, and return monthly counts."""
    tables = open_tables(spark, data_dir)
    earlier_batches, latest_batch = split_latest_batch(tables["bronze_orders"])
    lateness = ItemLateness(Lake.scratch(spark))
    lateness.rebuild(earlier_batches, tables["order_items"])
    rewritten = lateness.apply(latest_batch, tables["order_items"])

    month = F.col("month")
    was_rewritten = F.when(month.isNull(), None in rewritten).otherwise(
        month.isin(list(rewritten - {None}))
    )
    return (
        lateness.table.read()
        .groupBy("month")
        .agg(
            F.count("*").alias("items"),
            F.count("is_delivery_late").alias("known_items"),
            F.count_if(F.col("is_delivery_late") == 1).alias("late_items"),
        )
        .withColumn("rewritten", was_rewritten)
    )


def zip_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each zip prefix's geolocation points."""
    return dimensions.zip_centroids(open_tables(spark, data_dir)["geolocation"])


def order_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review counts and mean review score for each order."""
    tables = open_tables(spark, data_dir)
    return dimensions.with_review_score(
        tables["shop_orders"].select("order_id"), tables["order_reviews"]
    )


def product_category_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's English category name, falling back to the original."""
    tables = open_tables(spark, data_dir)
    products = tables["products"].select("product_id", "product_category_name")
    return dimensions.with_english_category(products, tables["category_translation"])


def order_delivery_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage durations, late flag and calendar keys for each order."""
    timeline = orders.with_timeline(open_tables(spark, data_dir)["shop_orders"])
    return timeline.select(
        "order_id", *orders.STAGES, "is_delivery_late", *CALENDAR_KEYS
    )


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item count and distance for each distinct pair of seller and customer zip prefixes."""
    tables = open_tables(spark, data_dir)
    coords = dimensions.zip_centres(tables["geolocation"])
    market = Marketplace(tables)
    items = market.with_seller(
        market.with_order(
            tables["order_items"], market.with_customer(tables["shop_orders"])
        )
    )
    zip_columns = [f"seller_{ZIP}", f"customer_{ZIP}"]
    routes = (
        items.dropna(subset=zip_columns)
        .groupBy(*zip_columns)
        .agg(F.count("*").alias("items"))
    )
    routes = dimensions.with_coordinates(
        dimensions.with_coordinates(routes, "seller", coords), "customer", coords
    )
    return routes.select(*zip_columns, "items", dimensions.shipping_distance()).toDF(
        "seller_zip", "customer_zip", "items", "distance_km"
    )


def seller_history_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's point-in-time history as of the start of each day on which they made a sale."""
    return seller_history(Marketplace.at(spark, data_dir).items()).withColumnRenamed(
        DAY, "purchase_date"
    )


def order_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the performance fact up to one row per order."""
    return orders.roll_up_to_orders(
        facts.delivery_performance(open_tables(spark, data_dir))
    )
