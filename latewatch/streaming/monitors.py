"""Streaming monitors for bronze batch quality and the daily review score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import calendar_date, month_label
from latewatch.functions.delivery import valid_review_score
from latewatch.operators.joins import lookup_join, prefilter_by_keys
from latewatch.operators.skew import HotKeys
from latewatch.quality.rules import (
    APPROVED_BEFORE_PURCHASE,
    DELIVERED_BEFORE_PURCHASE,
    pass_fail_status,
)
from latewatch.sources.lake import Lake
from latewatch.sources.tables import Table
from latewatch.streaming.arrivals import StreamSource, maintain_summary

TIME_RULES = {
    "approved_before_purchase": APPROVED_BEFORE_PURCHASE,
    "delivered_before_purchase": DELIVERED_BEFORE_PURCHASE,
}
ROW_RULE_NAMES = (*TIME_RULES, "missing_customer")


def update_batch_quality(
    bronze_orders: StreamSource, customers: DataFrame, lake: Lake
) -> Table:
    """Update rule failure counts and pass/fail status per bronze batch, even if it spans multiple micro-batches."""
    known_customers = customers.select("customer_id", F.lit(True).alias("has_customer"))

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        failure_flags = (
            F.expr(rule.fails_when).alias(name) for name, rule in TIME_RULES.items()
        )
        df = df.select("batch_id", "order_id", "customer_id", *failure_flags)
        return (
            lookup_join(
                df,
                prefilter_by_keys(known_customers, df, "customer_id"),
                "customer_id",
                hot=HotKeys(df),
            )
            .withColumn("missing_customer", F.col("has_customer").isNull())
            .groupBy("batch_id", "order_id")
            .agg(
                F.count("*").alias("total_rows"),
                *(F.count_if(name).alias(name) for name in ROW_RULE_NAMES),
            )
        )

    def aggregate_by_batch(state_df: DataFrame) -> DataFrame:
        total_rows, *failure_counts = (
            F.sum(name).alias(name) for name in ("total_rows", *ROW_RULE_NAMES)
        )
        return (
            state_df.groupBy("batch_id", "order_id")
            .agg(total_rows, *failure_counts)
            .groupBy("batch_id")
            .agg(
                total_rows,
                F.count_if(F.col("total_rows") > 1).alias("duplicate_keys"),
                *failure_counts,
            )
            .withColumn(
                "status",
                pass_fail_status(F.greatest("duplicate_keys", *ROW_RULE_NAMES)),
            )
        )

    return maintain_summary(
        bronze_orders,
        lake,
        "batch_quality",
        "batch_id",
        F.col("batch_id"),
        aggregate_by_order,
        aggregate_by_batch,
    )


def update_daily_review_score(reviews: DataFrame, lake: Lake) -> Table:
    """Update the daily review count and mean score. Exact duplicates count once; an edited review counts as new.

    Reviews are deduplicated on a SHA-256 digest of all columns, so comment text is never shuffled or stored.
    """
    content = F.to_json(
        F.array(*(F.col(name).cast("string") for name in reviews.columns))
    )
    hashed_reviews = reviews.filter("review_creation_date IS NOT NULL").select(
        calendar_date("review_creation_date").alias("review_date"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        valid_review_score().alias("score"),
    )

    def aggregate_by_day(state_df: DataFrame) -> DataFrame:
        by_date = state_df.distinct().groupBy("review_date")
        return by_date.agg(
            F.count("*").alias("reviews"),
            F.count("score").alias("scored_reviews"),
            F.avg("score").alias("avg_review_score"),
        )

    month = month_label("review_date")
    return maintain_summary(
        hashed_reviews,
        lake,
        "daily_review_score",
        "review_date",
        month,
        lambda df: df.distinct(),
        aggregate_by_day,
    )
