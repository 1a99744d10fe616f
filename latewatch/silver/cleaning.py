"""Deduplication and validation for the silver layer. Rejected rows are quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.operators.copies import get_latest_per_key
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.quality.rules import INVALID_FREIGHT, INVALID_PRICE
from latewatch.schemas import Tables
from latewatch.session import materialize, run_concurrently
from latewatch.sources.lake import Lake

QUARANTINE = "quarantine"

REVIEW_KEY = ("review_id", "order_id")

# Sort columns for deduplicating reviews, in priority order. The row with the highest value is kept.
REVIEW_PRECEDENCE = (
    "review_answer_timestamp",
    "review_score",
    "review_creation_date",
    "review_comment_title",
    "review_comment_message",
)

# Referential integrity checks for order items: (quarantine reason, foreign key, parent table).
ITEM_REFERENCES = (
    ("order_missing", "order_id", "shop_orders"),
    ("product_missing", "product_id", "products"),
    ("seller_missing", "seller_id", "sellers"),
)


def deduplicate_reviews(reviews: DataFrame, lake: Lake) -> DataFrame:
    """Write and return the latest answer per review key, with the key's row count in ``copies``.

    Rows with a null ``review_id`` or ``order_id`` have no valid key and are quarantined.
    """
    has_ids = F.col("review_id").isNotNull() & F.col("order_id").isNotNull()
    latest_df = get_latest_per_key(
        reviews.filter(has_ids), REVIEW_KEY, REVIEW_PRECEDENCE, copies=F.count("*")
    )
    null_key_df = reviews.filter(~has_ids)
    outputs = {
        lake.table("silver", "keyed_reviews"): latest_df,
        lake.table(QUARANTINE, "order_reviews"): null_key_df,
    }
    return run_concurrently(
        lake.spark, lambda table: table.replace(outputs[table]), outputs
    )[0]


def with_item_validation_errors(tables: Tables) -> DataFrame:
    """Return order items with failed checks listed alphabetically in ``reasons``, which is empty for valid items."""
    items = tables["order_items"]
    errors = {
        "invalid_freight": F.expr(INVALID_FREIGHT.fails_when),
        "invalid_price": F.expr(INVALID_PRICE.fails_when),
    }
    joined_df = items
    for reason, column, parent_table in ITEM_REFERENCES:
        parent_keys = tables[parent_table].select(
            column, F.lit(True).alias(f"_has_{column}")
        )
        joined_df = lookup_join(joined_df, parent_keys, column, hot=HotKeys(items))
        errors[reason] = F.col(f"_has_{column}").isNull()
    reasons = F.concat_ws(
        ",", *(F.when(errors[reason], reason) for reason in sorted(errors))
    )
    return joined_df.select(*items.columns, reasons.alias("reasons"))


def validate_items(tables: Tables, lake: Lake) -> DataFrame:
    """Write valid items to silver, quarantine the rest, and return the quarantined rows.

    The result is materialized before it is split, so the joins run only once. Silver is published
    only if the valid and quarantined row counts sum to the input row count.
    """
    items = tables["order_items"]
    silver = lake.table("silver", "clean_items")
    quarantine = lake.table(QUARANTINE, "order_items")
    validated_df = materialize(with_item_validation_errors(tables), "checked-items")
    quarantined_df = quarantine.replace(validated_df.filter("reasons != ''"))

    def reconcile_row_counts(valid_df: DataFrame) -> None:
        expected, *counts = run_concurrently(
            lake.spark, lambda df: df.count(), (items, valid_df, quarantined_df)
        )
        if sum(counts) != expected:
            raise RuntimeError(
                f"{counts[0]} clean and {counts[1]} quarantined items do not add up to {expected}"
            )

    silver.replace(
        validated_df.filter("reasons = ''").drop("reasons"), check=reconcile_row_counts
    )
    return quarantined_df
