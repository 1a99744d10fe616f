"""Run the scheduled jobs on a directory of source tables, writing to a scratch lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.dashboard.view import DEFAULT_SELECTION, Selection
from latewatch.gold.facts import publish_facts, read_facts
from latewatch.ingest.queries import INITIAL_BATCH_IDS
from latewatch.models.features import FEATURE_TABLES
from latewatch.models.queries import TRAINING_CUTOFF
from latewatch.operators.joins import union_all
from latewatch.plans.dashboard import refresh_dashboard
from latewatch.plans.nightly import monthly_totals, run_nightly
from latewatch.plans.scoring import build_lake_features, score_open_orders, train_models
from latewatch.schemas import DAY
from latewatch.sources.lake import Lake
from latewatch.sources.parquet import ParquetSource


def nightly_batch_end_to_end(
    spark: SparkSession, data_dir: str, batch_ids: Sequence[str] = INITIAL_BATCH_IDS
) -> DataFrame:
    """Run the initial nightly batches on a new lake and return monthly totals from the resulting fact tables."""
    source = ParquetSource(spark, data_dir)
    lake = Lake.scratch(spark)
    for batch_id in batch_ids:
        run_nightly(source, lake, batch_id)
    return monthly_totals(read_facts(lake))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Build the fact tables, write every dashboard panel, and return the row count per panel."""
    lake = Lake.scratch(spark)
    publish_facts(ParquetSource(spark, data_dir), lake)
    scope, panels = refresh_dashboard(lake, selection)
    return union_all(
        panel_df.agg(
            F.lit(name).alias("panel"),
            F.lit(scope).alias("scope"),
            F.count("*").alias("row_count"),
        )
        for name, panel_df in panels.items()
    )


def open_order_predictions(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train both delivery models, save them to a scratch lake, and score its open, undelivered orders."""
    source = ParquetSource(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.publish("silver", {table: source[table] for table in FEATURE_TABLES})
    features = build_lake_features(lake)
    train_models(lake, cutoff, features)
    return score_open_orders(lake, features).drop(DAY)
