"""Delivery model persistence in the lake: one directory per model version, plus evaluation metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.models.predictions import (
    Predictions,
    predict_days,
    predict_lateness,
    score_days,
    score_lateness,
)
from latewatch.session import create_local_df
from latewatch.sources.files import Folder
from latewatch.sources.lake import Lake
from latewatch.sources.tables import Table

LAYER = "models"


@dataclass(frozen=True)
class SavedModel:
    """A persisted model's name, prediction column, and training and scoring functions."""

    name: str
    prediction: str
    fit: Callable[[DataFrame, date, str], Predictions]
    apply: Callable[[DataFrame, str], DataFrame]

    def quality(self, lake: Lake) -> Table:
        """Return the holdout metrics table of the latest training run. Committing it activates that model version."""
        return lake.table(LAYER, f"{self.name}_quality")

    def train(self, features: DataFrame, lake: Lake, cutoff: date) -> DataFrame:
        """Train on orders before ``cutoff`` and return the scores of orders placed since.

        If there is not enough training data, any previous version stays active. If there is no previous
        version, a constant fallback prediction is saved instead.
        """
        version = f"{cutoff}-{uuid4().hex[:8]}"
        path = lake.path(LAYER, self.name, version)
        scored_df, metrics, fallback = self.fit(features, cutoff, path)
        rows = ((self.name, metric, value) for metric, value in metrics.items())
        metadata = (
            {"in_use": version}
            if Folder(lake.spark, path).exists()
            else {"constant": fallback}
        )
        self.quality(lake).replace(
            create_local_df(
                lake.spark, rows, "model string, metric string, value double"
            ),
            metadata,
        )
        return scored_df

    def score(self, features: DataFrame, lake: Lake) -> DataFrame:
        """Add the prediction column using the active model version, or the constant fallback."""
        metadata = self.quality(lake).notes()
        if "in_use" in metadata:
            return self.apply(features, lake.path(LAYER, self.name, metadata["in_use"]))
        if "constant" in metadata:
            return features.withColumn(
                self.prediction, F.lit(metadata["constant"]).cast("double")
            )
        raise FileNotFoundError(f"{lake.root} has no trained {self.name} model")


LATE_DELIVERY = SavedModel(
    "late_delivery", "late_probability", predict_lateness, score_lateness
)
DELIVERY_DAYS = SavedModel("delivery_days", "predicted_days", predict_days, score_days)
