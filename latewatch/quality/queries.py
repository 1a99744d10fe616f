"""Run data quality checks and profiling on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.quality import addresses, profile, rules, sketches
from latewatch.quality.payments import find_unbalanced_orders
from latewatch.sources.catalog import open_tables
from latewatch.sources.lake import Lake


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and pass/fail status for each of the 18 quality rules."""
    return rules.quality_report(open_tables(spark, data_dir))


def failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that violate each value or foreign key rule so they can be fixed."""
    return rules.find_failing_rows(open_tables(spark, data_dir))


def missing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that are missing from their parent table."""
    return rules.find_missing_references(open_tables(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total payments do not match item prices plus freight."""
    tables = open_tables(spark, data_dir)
    return find_unbalanced_orders(tables["order_items"], tables["order_payments"])


def state_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers and sellers whose state is missing, misspelled or inconsistent with their zip prefix."""
    return addresses.state_corrections(open_tables(spark, data_dir))


def source_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full profile and return its row, null and out-of-range counts."""
    return profile.publish_profile(open_tables(spark, data_dir), Lake.scratch(spark))[
        "counts"
    ]


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the source tables and within each bronze batch of orders."""
    keys = {**profile.EXPECTED_KEYS, "bronze_orders": ("order_id", "batch_id")}
    return profile.duplicate_keys(open_tables(spark, data_dir), keys)


def profile_duplicate_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zip prefixes with multiple geolocation rows, most frequent first."""
    return profile.duplicate_zips(open_tables(spark, data_dir))


def profile_value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the state, status, payment type and score columns."""
    return profile.distributions(open_tables(spark, data_dir))


def profile_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean of price, freight, payment value and product weight."""
    return profile.statistics(open_tables(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the large tables."""
    return sketches.column_cardinality(open_tables(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers, products and zip prefixes that account for roughly 1% or more of their table's rows."""
    return sketches.find_heavy_hitters(open_tables(spark, data_dir))
