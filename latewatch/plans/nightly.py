"""Nightly batch job: load the source through bronze and silver into both gold fact tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.gold.facts import Facts
from latewatch.gold.refresh import refresh_facts
from latewatch.gold.risk import DEFAULT_POLICY, HIGH, RiskPolicy
from latewatch.ingest.extract import extract_batch
from latewatch.operators.ids import pack_ids
from latewatch.schemas import MONTH, SOURCE_TABLES
from latewatch.silver.refresh import refresh_silver
from latewatch.sources.bronze import Batch
from latewatch.sources.control import default_rules
from latewatch.sources.increments import Source
from latewatch.sources.lake import Lake


def run_nightly(
    source: Source,
    lake: Lake,
    batch_id: str,
    tables: Sequence[str] = SOURCE_TABLES,
    overlaps: Mapping[str, timedelta] | None = None,
    policy: RiskPolicy = DEFAULT_POLICY,
    fail_fast: bool = False,
) -> Facts:
    """Run one batch and return the stored facts. A lake's first batch is a full load.

    Each step starts only after the previous one succeeds. Retrying with the same batch id is
    idempotent: completed tables are skipped, and no rows are lost or duplicated. Tables not listed
    in ``tables`` are left unchanged in silver. Gold is rewritten only where silver changed.

    Tables are extracted concurrently, so one failure does not block the others. With ``fail_fast``
    they are extracted sequentially, stopping at the first failure.
    """
    lake.control.seed(default_rules())
    extract_batch(
        source,
        lake,
        Batch.named(batch_id),
        tables,
        overlaps,
        side_by_side=not fail_fast,
    )
    refresh_silver(lake, batch_id, tables)
    return refresh_facts(lake, policy)


def monthly_totals(facts: Facts) -> DataFrame:
    """Compute control totals of both fact tables per purchase month. Undated orders have a null month."""
    items = pack_ids(facts.performance)
    orders = items.groupBy(MONTH, "order_id").agg(
        F.count("*").alias("items"),
        F.max("is_delivery_late").alias("late_orders"),
        F.sum("is_seller_late").alias("seller_late_items"),
    )
    high_risk = facts.risk.filter(F.col("risk_level") == HIGH).select(
        MONTH, F.lit(1).alias("high_risk_items")
    )
    count_cols = (
        "items",
        "orders",
        "late_orders",
        "seller_late_items",
        "high_risk_items",
    )
    return (
        orders.withColumn("orders", F.lit(1))
        .unionByName(high_risk, allowMissingColumns=True)
        .groupBy(F.col(MONTH).alias("month"))
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
    )


def monthly_metrics(facts: Facts) -> DataFrame:
    """Return ``monthly_totals`` plus monthly item-level means, which also reflect address and review changes."""
    performance = facts.performance.selectExpr(
        MONTH,
        "total_delivery_days AS delivery_days",
        "avg_review_score AS review_score",
        "distance_km",
    )
    combined_df = performance.unionByName(
        facts.risk.select(MONTH, "seller_late_rate"), allowMissingColumns=True
    )
    means = combined_df.groupBy(MONTH).agg(
        *(F.avg(name).alias(f"mean_{name}") for name in combined_df.columns[1:])
    )
    return (
        monthly_totals(facts)
        .join(means, F.col("month").eqNullSafe(F.col(MONTH)))
        .drop(MONTH)
    )
