"""Fit the risk score's factor weights to observed outcomes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.gold.risk import DEFAULT_POLICY, RiskPolicy
from latewatch.models.errors import ConvergenceError
from latewatch.session import create_local_df, materialize

L2_PENALTY = 0.0005


def fit_risk_weights(
    scored_items: DataFrame,
    policy: RiskPolicy = DEFAULT_POLICY,
    penalty: float = L2_PENALTY,
    max_iter: int = 200,
) -> DataFrame:
    """Fit a logistic regression of late delivery on the three risk factors, using labelled items.

    The fit minimises the mean log loss plus ``penalty`` times the squared weights. Returns the
    intercept and a weight per factor, all null unless there are both late and on-time items.
    """
    factors = policy.factors()
    train_df = scored_items.filter("is_delivery_late IS NOT NULL").select(
        F.col("is_delivery_late").alias("label"),
        *(factor.alias(name) for name, factor in factors.items()),
    )
    train_df = materialize(train_df, "risk-examples")
    train_count, late_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()

    terms = ("intercept", *factors)
    weights = [None] * len(terms)
    if 0 < late_count < train_count:
        # Spark ML halves the L2 penalty, and by default applies it to standardised features.
        estimator = LogisticRegression(
            regParam=2 * penalty, standardization=False, maxIter=max_iter, tol=1e-9
        )
        model = estimator.fit(
            train_df.select(
                "label", array_to_vector(F.array(*factors)).alias("features")
            )
        )
        if model.summary.totalIterations >= max_iter:
            raise ConvergenceError(
                f"the risk weights still move after {max_iter} steps"
            )
        weights = [model.intercept, *model.coefficients.tolist()]
    rows = (
        (term, train_count, weight) for term, weight in zip(terms, weights, strict=True)
    )
    return create_local_df(
        scored_items.sparkSession, rows, "term string, examples bigint, weight double"
    )
