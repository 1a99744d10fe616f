"""Entry points that fit the models on a directory of source tables. Models are saved to a scratch lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from latewatch.gold.marketplace import Marketplace
from latewatch.gold.orders import last_trading_day
from latewatch.models import effects, forecast, predictions, zones
from latewatch.models.features import order_features
from latewatch.models.medians import geometric_medians
from latewatch.models.saved import DELIVERY_DAYS, LATE_DELIVERY
from latewatch.models.weights import fit_risk_weights
from latewatch.sources.catalog import open_tables
from latewatch.sources.lake import Lake

TRAINING_CUTOFF = date(2024, 3, 1)


def zip_geometric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip's geometric median, which is robust to missing signs and swapped coordinates."""
    return geometric_medians(open_tables(spark, data_dir)["geolocation"])


def delivery_zones(
    spark: SparkSession, data_dir: str, count: int = zones.NUM_ZONES
) -> DataFrame:
    """Cluster customer zips into compact delivery zones, weighted by demand."""
    return zones.assign_zones(zones.zip_demand(open_tables(spark, data_dir)), count)


def seller_and_state_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of seller and destination state on delivery time."""
    return effects.fit_effects(effects.delivery_times(open_tables(spark, data_dir)))


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train the late delivery classifier on orders before ``cutoff`` and score orders placed since."""
    return LATE_DELIVERY.train(
        order_features(open_tables(spark, data_dir)), Lake.scratch(spark), cutoff
    )


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train the delivery time regression on orders before ``cutoff`` and score orders placed since."""
    return DELIVERY_DAYS.train(
        order_features(open_tables(spark, data_dir)), Lake.scratch(spark), cutoff
    )


def open_order_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each open order's predicted lateness by seller, distance, destination, product, season and promised date."""
    return predictions.explain_open_orders(order_features(open_tables(spark, data_dir)))


def risk_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of the risk score's three factors to observed outcomes."""
    return fit_risk_weights(
        Marketplace.at(spark, data_dir).scored_items("is_delivery_late")
    )


def late_rate_forecast(
    spark: SparkSession,
    data_dir: str,
    today: date | None = None,
    weeks_ahead: int = forecast.WEEKS_AHEAD,
) -> DataFrame:
    """Forecast each customer state's weekly late rate from ``today``, which defaults to the last trading day."""
    market = Marketplace.at(spark, data_dir)
    today = today or last_trading_day(market.tables["shop_orders"])
    return forecast.forecast_late_rates(
        market.with_customer(market.orders()), today, weeks_ahead
    )
