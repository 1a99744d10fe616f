"""Business rules shared by all reports: lateness, open orders and valid review scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from latewatch.schemas import DELIVERY, ESTIMATE, PICKUP

# A late rate above this percentage requires action.
LATE_TOLERANCE_PCT = 25

# Only sellers with more than this many items are evaluated.
MIN_SELLER_ITEMS = 20


def delivery_late() -> Column:
    """Return 1 if the order arrived after its estimated delivery time, 0 if not, null if either time is null."""
    return F.expr(f"int({DELIVERY} > {ESTIMATE})")


def seller_late() -> Column:
    """Return 1 if carrier pickup was after the item's shipping deadline, 0 if not, null if either time is null."""
    return F.expr(f"int({PICKUP} > shipping_limit_date)")


def is_open() -> Column:
    """Return whether the order status is non-terminal, or null if it is null. Matching is exact and case-sensitive."""
    return F.expr("order_status NOT IN ('delivered', 'canceled')")


def valid_review_score() -> Column:
    """Return the review score if it is between 1 and 5, otherwise null."""
    return F.expr("if(review_score BETWEEN 1 AND 5, review_score, NULL)")
