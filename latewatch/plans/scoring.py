"""Train the delivery models on a lake and score its open orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from latewatch.functions.delivery import is_open
from latewatch.models.features import order_features
from latewatch.models.saved import DELIVERY_DAYS, LATE_DELIVERY
from latewatch.operators.joins import union_all
from latewatch.schemas import DAY
from latewatch.sources.catalog import LakeTables
from latewatch.sources.lake import Lake

MODELS = (LATE_DELIVERY, DELIVERY_DAYS)


def build_lake_features(lake: Lake) -> DataFrame:
    """Build features from current silver data. This is the costliest step, so reuse them for training and scoring."""
    return order_features(LakeTables(lake))


def train_models(
    lake: Lake, cutoff: date, features: DataFrame | None = None
) -> DataFrame:
    """Fit and save both models using the same ``build_lake_features`` output, and return their holdout metrics."""
    features = build_lake_features(lake) if features is None else features
    for model in MODELS:
        model.train(features, lake, cutoff)
    return union_all(model.quality(lake).read() for model in MODELS)


def score_open_orders(lake: Lake, features: DataFrame | None = None) -> DataFrame:
    """Write the late probability and predicted delivery days of each open, undelivered order to gold."""
    features = build_lake_features(lake) if features is None else features
    statuses = (
        LakeTables(lake)["shop_orders"]
        .filter(is_open())
        .select("order_id", "order_status")
    )
    orders = features.filter("is_open").join(statuses, "order_id")
    for model in MODELS:
        orders = model.score(orders, lake)
    predictions = orders.select(
        "order_id", "order_status", DAY, "late_probability", "predicted_days"
    )
    return lake.table("gold", "open_order_predictions").replace(predictions)
