"""Extract and audit queries over a directory of source tables. Any writes go to a scratch lake."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.clock import timestamp_ntz_literal, month_label
from latewatch.ingest import health
from latewatch.ingest.audit import blind_spots, stale_orders
from latewatch.ingest.backfill import backfill_by_month
from latewatch.ingest.checksums import compare_parts
from latewatch.operators.copies import get_latest_per_key
from latewatch.schemas import TIMESTAMP_NTZ, LANDING_COLUMNS, PURCHASE, SOURCE_TABLES
from latewatch.sources.bronze import Batch
from latewatch.sources.catalog import open_tables
from latewatch.sources.control import (
    INCREMENTAL,
    LoadRule,
    default_rules,
    parse_load_rules,
)
from latewatch.sources.increments import parse_watermark
from latewatch.sources.lake import Lake
from latewatch.sources.parquet import ParquetSource

log = logging.getLogger(__name__)

INITIAL_BATCH_IDS = ("20241101T020000", "20241102T020000")


def extract_backfill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all dated orders and their items as consecutive monthly batches."""
    return backfill_by_month(ParquetSource(spark, data_dir), Lake.scratch(spark))


def watermark_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows pending the next extract and those that a strict watermark filter would miss."""
    source = ParquetSource(spark, data_dir)
    return blind_spots(source, parse_load_rules(source["load_control"]))


def stale_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are stale in the lake, missing from it, or still present after deletion from the source."""
    source = ParquetSource(spark, data_dir)
    return stale_orders(source["shop_orders"], source["bronze_orders"])


def order_checksums_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest bronze order records with the source by purchase month."""
    source = ParquetSource(spark, data_dir)
    latest_orders = get_latest_per_key(
        source["bronze_orders"], ["order_id"], LANDING_COLUMNS
    )
    return compare_parts(
        source["shop_orders"], latest_orders, month=month_label(PURCHASE)
    )


def landing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with missing loads, duplicate loads or anomalous order volume."""
    return health.landing_calendar(open_tables(spark, data_dir)["bronze_orders"])


def overlap_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between stale and reread orders for each overlap window length."""
    return health.overlap_coverage(open_tables(spark, data_dir)["shop_orders"])
