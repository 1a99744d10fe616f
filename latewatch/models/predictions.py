"""Models that predict late delivery and delivery duration at purchase time."""

from __future__ import annotations

import logging
from datetime import date
from math import log1p
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.numbers import clip
from latewatch.models.features import FEATURE_GROUPS, FEATURES
from latewatch.schemas import DAY

log = logging.getLogger(__name__)

L2_PENALTY = 0.01
MAX_PREDICTION_DAYS = 365


class Predictions(NamedTuple):
    """Scored orders, evaluation metrics on the labelled ones, and the fallback prediction used without a model."""

    orders: DataFrame
    quality: dict[str, float | None]
    constant: float | None = None


def split_by_cutoff(features: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split orders into a training set (purchased and delivered before ``cutoff``) and a scoring set (purchased since)."""
    purchased_before_cutoff = F.col(DAY) < cutoff
    return features.filter(
        purchased_before_cutoff & (F.col("delivered_on") < cutoff)
    ), features.filter(~purchased_before_cutoff)


def predict_lateness(features: DataFrame, cutoff: date, model_path: str) -> Predictions:
    """Fit a logistic regression up to ``cutoff``, save it to a new directory and score later orders with the saved model.

    Unless the training set has both late and on-time orders, every order gets the same probability.
    """
    train_df, scoring_df = split_by_cutoff(features, cutoff)
    train_df = train_df.filter("is_delivery_late IS NOT NULL")
    train_count, late_count = _class_counts(train_df)
    fallback_probability = (late_count + 1) / (train_count + 2)
    if 0 < late_count < train_count:
        _fit_pipeline(_build_classifier(), train_df).save(model_path)
        scored_df = score_lateness(scoring_df, model_path)
    else:
        scored_df = scoring_df.withColumn(
            "late_probability", F.lit(fallback_probability)
        )
    scored_df = scored_df.select("order_id", "is_delivery_late", "late_probability")

    holdout_df = scored_df.filter("is_delivery_late IS NOT NULL")
    holdout_count, holdout_late_count = _class_counts(holdout_df)
    auc = (
        _area_under_curve(holdout_df)
        if 0 < holdout_late_count < holdout_count
        else None
    )
    metrics = {
        "training_orders": train_count,
        "held_out_orders": holdout_count,
        "auc": auc,
    }
    log.info("late delivery model: %s", metrics)
    return Predictions(scored_df, metrics, fallback_probability)


def score_lateness(features: DataFrame, model_path: str) -> DataFrame:
    """Add a ``late_probability`` column using the saved model."""
    scored_df = PipelineModel.load(model_path).transform(features)
    return scored_df.select(
        *features.columns, vector_to_array("probability")[1].alias("late_probability")
    )


def predict_days(features: DataFrame, cutoff: date, model_path: str) -> Predictions:
    """Fit a delivery time model up to ``cutoff``, save it to a new directory and score later orders with the saved model.

    The linear regression uses log-transformed days, so it targets the median and is robust to outliers
    such as lost parcels. Its mean absolute error is reported alongside a training-median baseline.
    """
    train_df, scoring_df = split_by_cutoff(
        features.withColumnRenamed("total_delivery_days", "actual_days"), cutoff
    )
    train_df = train_df.filter("actual_days >= 0").withColumn(
        "log_days", F.log1p("actual_days")
    )
    train_count, median = train_df.agg(
        F.count("*"), F.percentile_approx("actual_days", 0.5)
    ).first()
    if train_count:
        _fit_pipeline(
            LinearRegression(labelCol="log_days", regParam=L2_PENALTY, solver="normal"),
            train_df,
        ).save(model_path)
        scored_df = score_days(scoring_df, model_path)
    else:
        scored_df = scoring_df.withColumn("predicted_days", F.lit(None).cast("double"))
    scored_df = scored_df.select("order_id", "actual_days", "predicted_days")

    errors = scored_df.filter("actual_days >= 0").agg(
        F.count("*").alias("held_out_orders"),
        F.avg(F.abs(F.col("actual_days") - F.col("predicted_days"))).alias(
            "mean_error_days"
        ),
        F.avg(F.abs(F.col("actual_days") - F.lit(median))).alias(
            "mean_error_of_median_days"
        ),
    )
    metrics = {"training_orders": train_count, **errors.first().asDict()}
    log.info("delivery days model: %s", metrics)
    return Predictions(scored_df, metrics)


def score_days(features: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted_days`` column using the saved model."""
    days = F.expm1(clip("prediction", 0, log1p(MAX_PREDICTION_DAYS)))
    return (
        PipelineModel.load(model_path)
        .transform(features)
        .select(*features.columns, days.alias("predicted_days"))
    )


def explain_open_orders(features: DataFrame) -> DataFrame:
    """Decompose each open, undelivered order's predicted lateness into feature group contributions.

    The model is trained on all labelled orders. It is linear in the log odds, so the ``baseline``
    of an average order plus the contribution columns is exactly the logit of ``late_probability``.
    ``main_cause`` is the group with the largest contribution, or null if none is positive.
    """
    train_df = features.filter("is_delivery_late IS NOT NULL")
    train_count, late_count = _class_counts(train_df)
    weights = means = dict.fromkeys(FEATURES, 0.0)
    baseline = log1p(late_count) - log1p(train_count - late_count)
    if 0 < late_count < train_count:
        model = _fit_pipeline(_build_classifier(), train_df).stages[-1]
        weights = dict(zip(FEATURES, model.coefficients.tolist(), strict=True))
        means = (
            train_df.agg(*(F.avg(name).alias(name) for name in FEATURES))
            .first()
            .asDict()
        )
        baseline = model.intercept + sum(
            weights[name] * means[name] for name in FEATURES
        )

    contributions = (
        sum(
            (F.col(name) - means[name]) * weights[name] for name in feature_names
        ).alias(cause)
        for cause, feature_names in FEATURE_GROUPS.items()
    )
    explained_df = features.filter("is_open").select(
        "order_id", DAY, F.lit(baseline).alias("baseline"), *contributions
    )
    log_odds = sum(map(F.col, FEATURE_GROUPS), F.col("baseline"))
    top_cause = F.greatest(
        *(
            F.struct(F.col(cause).alias("part"), F.lit(cause).alias("cause"))
            for cause in FEATURE_GROUPS
        )
    )
    return explained_df.withColumns(
        {
            "late_probability": 1 / (1 + F.exp(-log_odds)),
            "main_cause": F.when(top_cause["part"] > 0, top_cause["cause"]),
        }
    )


def _build_classifier() -> LogisticRegression:
    return LogisticRegression(
        labelCol="is_delivery_late", family="binomial", regParam=L2_PENALTY, tol=1e-4
    )


def _fit_pipeline(estimator: Estimator, train_df: DataFrame) -> PipelineModel:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            estimator,
        ]
    ).fit(train_df)


def _class_counts(orders: DataFrame) -> tuple[int, int]:
    return tuple(
        orders.agg(F.count("*"), F.count_if(F.col("is_delivery_late") == 1)).first()
    )


def _area_under_curve(scored_df: DataFrame) -> float:
    """Compute ROC AUC. Rounding lets each task pre-aggregate to a few thousand probabilities before the sort."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rounded", labelCol="is_delivery_late", numBins=0
    )
    return evaluator.evaluate(
        scored_df.withColumn("rounded", F.round("late_probability", 4))
    )
