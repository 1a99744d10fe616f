"""Data quality rules and violation reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.operators.joins import lookup_join, union_all
from latewatch.operators.skew import HotKeys
from latewatch.schemas import APPROVAL, DELIVERY, PRIMARY_KEYS, PURCHASE, Tables


@dataclass(frozen=True)
class NotNullRule:
    """A column must not be null."""

    name: str
    table: str
    column: str

    @property
    def fails_when(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class ValueRule:
    """No row may match the ``fails_when`` SQL predicate. Rows where it evaluates to null pass."""

    name: str
    table: str
    fails_when: str


@dataclass(frozen=True)
class UniqueKeyRule:
    """The primary key must be unique. Each duplicated key is one failure; nulls are grouped as a single key."""

    name: str
    table: str


@dataclass(frozen=True)
class ForeignKeyRule:
    """Each value must exist in the parent table's column of the same name. Nulls fail."""

    name: str
    table: str
    column: str
    parent: str


Rule = NotNullRule | ValueRule | UniqueKeyRule | ForeignKeyRule

APPROVED_BEFORE_PURCHASE = ValueRule(
    "ORDERS_003_invalid_purchase_approved_time",
    "shop_orders",
    f"{APPROVAL} < {PURCHASE}",
)
DELIVERED_BEFORE_PURCHASE = ValueRule(
    "ORDERS_004_invalid_delivery_time", "shop_orders", f"{DELIVERY} < {PURCHASE}"
)
INVALID_PRICE = ValueRule("ORDER_ITEMS_002_invalid_price", "order_items", "price <= 0")
INVALID_FREIGHT = ValueRule(
    "ORDER_ITEMS_003_invalid_freight", "order_items", "freight_value < 0"
)

# Each rule's result is reported under its name.
RULES: tuple[Rule, ...] = (
    NotNullRule("CUSTOMERS_001_customer_id_not_null", "customers", "customer_id"),
    UniqueKeyRule("CUSTOMERS_002_customer_id_duplicate", "customers"),
    NotNullRule("SELLERS_001_seller_id_not_null", "sellers", "seller_id"),
    UniqueKeyRule("SELLERS_002_seller_id_duplicate", "sellers"),
    NotNullRule("PRODUCTS_001_product_id_not_null", "products", "product_id"),
    ValueRule(
        "PRODUCTS_002_negative_dimension",
        "products",
        "least(product_weight_g, product_length_cm, product_height_cm, product_width_cm) < 0",
    ),
    NotNullRule("ORDERS_001_order_id_not_null", "shop_orders", "order_id"),
    UniqueKeyRule("ORDERS_002_order_id_duplicate", "shop_orders"),
    APPROVED_BEFORE_PURCHASE,
    DELIVERED_BEFORE_PURCHASE,
    UniqueKeyRule("ORDER_ITEMS_001_duplicate_order_item", "order_items"),
    INVALID_PRICE,
    INVALID_FREIGHT,
    ForeignKeyRule(
        "FK_001_order_items_product_missing", "order_items", "product_id", "products"
    ),
    ForeignKeyRule(
        "FK_002_order_items_seller_missing", "order_items", "seller_id", "sellers"
    ),
    ForeignKeyRule(
        "FK_003_orders_customer_missing", "shop_orders", "customer_id", "customers"
    ),
    ValueRule(
        "PAYMENT_001_invalid_payment_value", "order_payments", "payment_value <= 0"
    ),
    ValueRule(
        "REVIEW_001_invalid_review_score",
        "order_reviews",
        "review_score NOT BETWEEN 1 AND 5",
    ),
)

# All foreign keys between the source tables, as (child table, column, parent table).
FOREIGN_KEYS = (
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_payments", "order_id", "shop_orders"),
    ("order_reviews", "order_id", "shop_orders"),
)

# Columns that identify a failing row so it can be fixed: its id and, for order lines, the line number.
_ROW_ID_COLUMNS = {**PRIMARY_KEYS, "order_reviews": ("review_id",)}


def pass_fail_status(failed_count: Column) -> Column:
    """Return ``PASS`` if the failure count is zero, otherwise ``FAIL``."""
    return F.when(failed_count == 0, "PASS").otherwise("FAIL")


def quality_report(tables: Tables, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each rule's failure count and status, with passing rules first.

    A table's key and value rules share one scan. Foreign keys are checked once per distinct id.
    """
    counts = [
        _count_table_failures(tables, table, table_rules)
        for table, table_rules in _group_rules_by_table(
            rule for rule in rules if not isinstance(rule, ForeignKeyRule)
        ).items()
    ]
    counts += [
        find_orphan_keys(tables, rule.table, rule.column, rule.parent).agg(
            F.lit(rule.name).alias("check_name"),
            F.sum("affected_rows").alias("failed_count"),
        )
        for rule in rules
        if isinstance(rule, ForeignKeyRule)
    ]
    report = (
        union_all(counts)
        .fillna(0, ["failed_count"])
        .withColumn("status", pass_fail_status(F.col("failed_count")))
    )
    return report.orderBy(F.desc("status"), "check_name").limit(len(rules))


def _count_table_failures(
    tables: Tables, table: str, rules: Sequence[Rule]
) -> DataFrame:
    df = tables[table]
    counts = {
        rule.name: (
            F.count("*") > 1
            if isinstance(rule, UniqueKeyRule)
            else F.count_if(F.expr(rule.fails_when))
        )
        for rule in rules
    }
    if any(isinstance(rule, UniqueKeyRule) for rule in rules):
        df = df.groupBy(*PRIMARY_KEYS[table]).agg(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )
        counts = {name: F.sum(name) for name in counts}
    totals = df.agg(*(count.alias(name) for name, count in counts.items()))
    return totals.unpivot([], list(counts), "check_name", "failed_count")


def find_failing_rows(tables: Tables, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return value and foreign key violations, one per rule and failing source row."""

    def format_violations(df: DataFrame, table: str, check_name: Column) -> DataFrame:
        id_column, *line_columns = _ROW_ID_COLUMNS[table]
        line_number = (
            F.col(*line_columns) if line_columns else F.lit(None).cast("bigint")
        )
        return df.select(check_name, F.lit(table), id_column, line_number).toDF(
            "check_name", "table_name", "row_id", "line_number"
        )

    violations = []
    for table, table_rules in _group_rules_by_table(
        rule for rule in rules if isinstance(rule, ValueRule)
    ).items():
        failed_check = F.explode(
            F.array(
                *(F.when(F.expr(rule.fails_when), rule.name) for rule in table_rules)
            )
        )
        invalid_rows = tables[table].filter(
            " OR ".join(f"({rule.fails_when})" for rule in table_rules)
        )
        violations.append(
            format_violations(invalid_rows, table, failed_check).filter(
                F.col("check_name").isNotNull()
            )
        )
    for rule in rules:
        if isinstance(rule, ForeignKeyRule):
            child_df = tables[rule.table]
            parent_keys = tables[rule.parent].select(rule.column)
            orphan_rows = lookup_join(
                child_df,
                parent_keys,
                rule.column,
                how="left_anti",
                hot=HotKeys(child_df),
            )
            violations.append(
                format_violations(orphan_rows, rule.table, F.lit(rule.name))
            )
    return union_all(violations)


def find_orphan_keys(tables: Tables, table: str, column: str, parent: str) -> DataFrame:
    """Return key values with no match in the parent table, including null, and the row count for each."""
    key_counts = tables[table].groupBy(column).agg(F.count("*").alias("affected_rows"))
    return key_counts.join(tables[parent], column, "left_anti").withColumnRenamed(
        column, "missing_id"
    )


def find_missing_references(tables: Tables) -> DataFrame:
    """Return the orphan keys for every foreign key between the source tables."""
    return union_all(
        find_orphan_keys(tables, table, column, parent).select(
            F.lit(f"{table}.{column}").alias("reference"), "*"
        )
        for table, column, parent in FOREIGN_KEYS
    )


def _group_rules_by_table(rules: Iterable[Rule]) -> dict[str, list[Rule]]:
    grouped: dict[str, list[Rule]] = {}
    for rule in rules:
        grouped.setdefault(rule.table, []).append(rule)
    return grouped
