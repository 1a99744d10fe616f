"""Reconcile billed amounts with payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20,2)"


def find_unbalanced_orders(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose payments differ from item prices plus freight by at least one cent.

    Both inputs are unioned and summed in a single aggregation to avoid a join. Null amounts
    count as 0, but an order's total stays null for an input in which it has no rows.
    """
    billed = items.select(
        "order_id",
        (F.zeroifnull("price") + F.zeroifnull("freight_value")).alias("billed"),
    )
    paid = payments.select("order_id", F.zeroifnull("payment_value").alias("paid"))
    totals = (
        billed.unionByName(paid, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.sum("billed").cast(AMOUNT_TYPE).alias("billed"),
            F.sum("paid").cast(AMOUNT_TYPE).alias("paid"),
        )
        .withColumn(
            "difference",
            (F.zeroifnull("paid") - F.zeroifnull("billed")).cast(AMOUNT_TYPE),
        )
    )
    finding = (
        F.when(F.col("paid").isNull(), "no_payment")
        .when(F.col("billed").isNull(), "no_items")
        .when(F.col("difference") > 0, "overpaid")
        .when(F.col("difference") < 0, "underpaid")
    )
    return totals.withColumn("finding", finding).filter(F.col("finding").isNotNull())
