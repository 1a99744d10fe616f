"""Decompose delivery time into seller and destination effects using ridge regression.

Given the state effects, each seller effect has a closed form. Substituting it leaves a linear
system with one unknown per state, solved by conjugate gradients with one Spark pass over the
seller-state pairs per iteration. States are free text with unbounded cardinality, so the state
vectors are also DataFrames, and only scalars are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from latewatch.gold.marketplace import Marketplace
from latewatch.models.errors import ConvergenceError
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.schemas import Tables
from latewatch.session import create_local_df, materialize

L2_PENALTY = 10.0

_STATE = "customer_state"
_EFFECTS_SCHEMA = "kind string, name string, observations bigint, effect_days double"


def delivery_times(tables: Tables) -> DataFrame:
    """Return ``days`` from purchase to delivery per order and seller, where the customer state is known."""
    shipments = (
        Marketplace(tables).shipments().withColumnRenamed("total_delivery_days", "days")
    )
    return shipments.select("order_id", "seller_id", "customer_state", "days").dropna(
        subset=["customer_state", "days"]
    )


def fit_effects(
    deliveries: DataFrame,
    penalty: float = L2_PENALTY,
    tolerance_days: float = 0.001,
    max_steps: int = 200,
) -> DataFrame:
    """Fit ``days = mean + seller effect + state effect`` with an L2 ``penalty`` on the effects.

    Every effect is within ``tolerance_days`` of the exact solution.
    """
    cells = deliveries.groupBy("seller_id", _STATE).agg(
        F.count("*").alias("n"), F.sum("days").alias("days")
    )
    cells = materialize(cells, "seller-destinations")
    mean = cells.agg(F.sum("days") / F.sum("n")).first()[0]
    effects = create_local_df(deliveries.sparkSession, [], _EFFECTS_SCHEMA)
    if mean is None:
        return effects

    system = _StateEffectEquations(
        cells.withColumn("days", F.col("days") - F.col("n") * mean), penalty
    )
    states = system.solve(tolerance_days, max_steps)
    seller_effects = system.sellers_given(states, "effect").selectExpr(
        "'seller'", "seller_id", "n", "own - explained"
    )
    return effects.union(states.selectExpr("'state'", _STATE, "n", "effect")).union(
        seller_effects
    )


class _StateEffectEquations:
    """Linear system for the state effects, built from the count and centred days of each seller-state pair."""

    def __init__(self, cells: DataFrame, penalty: float):
        self.cells = cells
        self.penalty = penalty
        self.hot = HotKeys(cells)

    def sellers_given(self, states: DataFrame, effect_col: str) -> DataFrame:
        """Return each seller's regularized mean days (``own``) and regularized mean state effect (``explained``)."""
        cells = lookup_join(
            self.cells, states.select(_STATE, effect_col), _STATE, hot=self.hot
        )
        return self._per_seller(cells, own="days", explained=f"n * {effect_col}")

    def solve(self, tolerance: float, max_steps: int) -> DataFrame:
        """Solve by preconditioned conjugate gradients and return each state's ``n`` and ``effect``.

        Off-diagonal entries are non-positive and row sums are positive, so each effect's error is
        bounded by the largest ratio of residual to row sum. The diagonal preconditioner has a
        rank-one correction for the one slowly converging direction: a uniform shift of all states.
        """
        states, residual_norm_sq = self._start(), 1.0
        for _ in range(max_steps):
            error_bound, scaled_sum_sq, residual_sum, row_sum_total = states.selectExpr(
                "max(abs(residual / row_sum))",
                "sum(residual * residual / diagonal)",
                "sum(residual)",
                "sum(row_sum)",
            ).first()
            if error_bound <= tolerance:
                return states
            residual_norm_sq, prev_norm_sq = (
                scaled_sum_sq + residual_sum**2 / row_sum_total,
                residual_norm_sq,
            )
            direction = (
                F.expr("residual / diagonal")
                + residual_sum / row_sum_total
                + F.col("direction") * (residual_norm_sq / prev_norm_sq)
            )
            states = self._with_response(states.withColumn("direction", direction))
            step_size = (
                residual_norm_sq
                / states.selectExpr("sum(direction * response)").first()[0]
            )
            states = states.withColumn(
                "effect", F.col("effect") + step_size * F.col("direction")
            )
            states = states.withColumn(
                "residual", F.col("residual") - step_size * F.col("response")
            )
        raise ConvergenceError(
            f"the effects are not within {tolerance} days after {max_steps} steps"
        )

    def _start(self) -> DataFrame:
        sellers = self._per_seller(self.cells, own="days")
        sellers = sellers.select(
            "seller_id", "own", (1 / (F.col("n") + self.penalty)).alias("shrink")
        )
        states = self._by_state(sellers).agg(
            F.sum("n").alias("n"),
            F.expr("sum(days - n * own)").alias("residual"),
            (F.expr("sum(n - n * shrink * n)") + self.penalty).alias("diagonal"),
            (F.expr("1 + sum(n * shrink)") * self.penalty).alias("row_sum"),
        )
        return materialize(
            states.withColumns({"effect": F.lit(0.0), "direction": F.lit(0.0)}),
            "state-effects",
        )

    def _with_response(self, states: DataFrame) -> DataFrame:
        """Add a ``response`` column with the product of the system matrix and ``direction``."""
        sellers = self.sellers_given(states, "direction").select(
            "seller_id", "explained"
        )
        absorbed = self._by_state(sellers).agg(F.expr("sum(n * explained) AS absorbed"))
        response = (F.col("n") + self.penalty) * F.col("direction") - F.col("absorbed")
        states = states.join(absorbed, _STATE).withColumn("response", response)
        return materialize(states.drop("absorbed"), "state-effects")

    def _per_seller(self, cells: DataFrame, **exprs: str) -> DataFrame:
        regularized_means = (
            (F.sum(F.expr(expr)) / (F.sum("n") + self.penalty)).alias(name)
            for name, expr in exprs.items()
        )
        return cells.groupBy("seller_id").agg(*regularized_means, F.sum("n").alias("n"))

    def _by_state(self, sellers: DataFrame) -> GroupedData:
        return lookup_join(self.cells, sellers, "seller_id", hot=self.hot).groupBy(
            _STATE
        )
