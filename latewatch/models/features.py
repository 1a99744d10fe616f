"""What is known about an order at the moment of its purchase, as numbers for the models."""

from __future__ import annotations

from math import log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.clock import calendar_date, days_between
from latewatch.functions.delivery import is_open
from latewatch.functions.numbers import clip
from latewatch.gold.marketplace import Marketplace
from latewatch.operators.asof import totals_before_day
from latewatch.operators.ids import pack_ids, unpack_ids
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.schemas import DAY, DELIVERY, ESTIMATE, PICKUP_DAY, PURCHASE, Tables
from latewatch.session import materialize

FEATURE_TABLES = (
    "shop_orders",
    "order_items",
    "customers",
    "sellers",
    "geolocation",
    "products",
)

# The predictors, by the cause of delay that each stands for.
FEATURE_GROUPS = {
    "seller": (
        "seller_pace",
        "seller_recent_pace",
        "slowest_seller_pace",
        "seller_miss_rate",
    ),
    "distance": ("distance", "log_distance", "lacks_distance"),
    "destination": ("state_pace", "state_recent_pace"),
    "product": ("log_items", "log_weight", "log_volume"),
    "season": ("is_peak_season",),
    "promise": ("log_promised_days", "lacks_promise"),
}
FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)

# Carried along for training and reporting. None of these is a predictor.
OUTCOMES = ("is_open", "delivered_on", "is_delivery_late", "total_delivery_days")

# ISO weeks from the late-November sales until Christmas.
PEAK_WEEKS = (47, 51)
RECENT_DAYS = 45

# Assumed until a seller or state has a record of its own, with the weight of PRIOR_SHIPMENTS.
PRIOR_PROCESSING_DAYS = 2.0
PRIOR_MISS_RATE = 0.1
PRIOR_TRANSIT_SHARE = 0.35
DEFAULT_PROMISED_DAYS = 12.0
PRIOR_SHIPMENTS = 4
_COLD_START_DEFAULTS = {
    "seller_pace": log1p(PRIOR_PROCESSING_DAYS),
    "seller_recent_pace": log1p(PRIOR_PROCESSING_DAYS),
    "seller_miss_rate": PRIOR_MISS_RATE,
    "state_pace": log(PRIOR_TRANSIT_SHARE),
    "state_recent_pace": log(PRIOR_TRANSIT_SHARE),
}

# Longer durations count as this long, so that one lost parcel cannot spoil a record.
MAX_DURATION_DAYS = 60


def order_features(tables: Tables) -> DataFrame:
    """One stored row per order with items: its purchase day, ``OUTCOMES`` and ``FEATURES``.

    No feature is ever null. Records hold only what had happened before the purchase day, and never
    the order itself, even if its times are out of order; an undated order gets the usual values.
    An order's own shipping limit is left out, as it is counted from the approval.
    """
    shipments = materialize(
        _build_shipments({name: pack_ids(tables[name]) for name in FEATURE_TABLES}),
        "shipments",
    )
    # Stored, the states' records are known to be small, which spares the shipments a shuffle.
    states = materialize(_state_history_features(shipments), "state-records")
    known = lookup_join(
        shipments,
        _seller_history_features(shipments),
        "seller_id",
        DAY,
        hot=HotKeys(shipments),
    )
    known = lookup_join(known, states, "customer_state", DAY).fillna(
        _COLD_START_DEFAULTS
    )
    orders = known.groupBy("order_id").agg(
        *(
            F.max(name).alias(name)
            for name in (DAY, *OUTCOMES, "promised_days", "distance_km")
        ),
        *(F.sum(name).alias(name) for name in ("items", "weight_kg", "volume_litres")),
        *(
            F.avg(name).alias(name)
            for name in ("seller_pace", "seller_recent_pace", "seller_miss_rate")
        ),
        *(F.max(name).alias(name) for name in FEATURE_GROUPS["destination"]),
        F.max("seller_pace").alias("slowest_seller_pace"),
    )
    derived = {
        "distance": clip("distance_km / 1000", 0, 3),
        "log_distance": F.log1p(clip("distance_km / 100", 0, 30)),
        "lacks_distance": F.col("distance_km").isNull().cast("double"),
        "log_items": F.log(clip("items", 1, 100)),
        "log_weight": F.log1p(clip("weight_kg", 0, 100)),
        "log_volume": F.log1p(clip("volume_litres", 0, 1000)),
        "is_peak_season": F.zeroifnull(
            F.weekofyear(DAY).between(*PEAK_WEEKS).cast("double")
        ),
        "log_promised_days": F.log(_promised_days()),
        "lacks_promise": F.col("promised_days").isNull().cast("double"),
    }
    features = orders.withColumns(derived).select("order_id", DAY, *OUTCOMES, *FEATURES)
    return materialize(unpack_ids(features), "order-features")


def _build_shipments(tables: Tables) -> DataFrame:
    """What each seller sends for each order. Items collapse to these before they meet their order."""
    sizes = tables["products"].selectExpr(
        "product_id",
        "greatest(product_weight_g, 0) / 1000 AS weight_kg",
        "greatest(double(product_length_cm) * product_height_cm * product_width_cm, 0) / 1000 AS volume_litres",
    )
    parcels = (
        lookup_join(
            tables["order_items"],
            sizes,
            "product_id",
            hot=HotKeys(tables["order_items"]),
        )
        .groupBy("order_id", "seller_id")
        .agg(
            F.count("*").alias("items"),
            F.sum("weight_kg").alias("weight_kg"),
            F.sum("volume_litres").alias("volume_litres"),
            F.min("shipping_limit_date").alias("shipping_limit_date"),
        )
    )
    routed = Marketplace(tables).routed(parcels)
    return routed.select(
        *("order_id", "seller_id", "customer_state", DAY, PICKUP_DAY),
        *(
            "items",
            "weight_kg",
            "volume_litres",
            "distance_km",
            "is_delivery_late",
            "is_seller_late",
        ),
        *("seller_processing_days", "carrier_transit_days", "total_delivery_days"),
        (is_open() & F.col(DELIVERY).isNull()).alias("is_open"),
        calendar_date(DELIVERY).alias("delivered_on"),
        days_between(PURCHASE, ESTIMATE).alias("promised_days"),
    )


def _seller_history_features(shipments: DataFrame) -> DataFrame:
    """A seller's pace is the mean logarithm of the days from approval to pickup."""
    pace = _when_not_null(
        "seller_processing_days",
        F.log1p(clip("seller_processing_days", 0, MAX_DURATION_DAYS)),
    )
    totals = _point_in_time_totals(
        shipments, "seller_id", PICKUP_DAY, pace=pace, missed=F.col("is_seller_late")
    )
    lasting = _smoothed_mean("pace", _COLD_START_DEFAULTS["seller_pace"])
    return totals.select(
        "seller_id",
        DAY,
        lasting.alias("seller_pace"),
        _smoothed_mean("recent_pace", lasting).alias("seller_recent_pace"),
        _smoothed_mean("missed", PRIOR_MISS_RATE).alias("seller_miss_rate"),
    )


def _state_history_features(shipments: DataFrame) -> DataFrame:
    """A state's pace is the mean logarithm of the share of the promised time that carriers took."""
    share = clip("carrier_transit_days", 0.25, MAX_DURATION_DAYS) / _promised_days()
    totals = _point_in_time_totals(
        shipments,
        "customer_state",
        "delivered_on",
        pace=_when_not_null("carrier_transit_days", F.log(share)),
    )
    lasting = _smoothed_mean("pace", _COLD_START_DEFAULTS["state_pace"])
    recent = _smoothed_mean("recent_pace", lasting)
    return totals.select(
        "customer_state",
        DAY,
        lasting.alias("state_pace"),
        recent.alias("state_recent_pace"),
    )


def _point_in_time_totals(
    shipments: DataFrame, key: str, happened_on: str, **values: Column
) -> DataFrame:
    counts = {
        f"{name}_count": value.isNotNull().cast("int") for name, value in values.items()
    }
    known_on = _when_not_null(happened_on, F.greatest(happened_on, DAY))
    totals = totals_before_day(
        shipments, key, F.col(DAY), known_on, values | counts, RECENT_DAYS
    )
    return totals.withColumnRenamed("day", DAY)


def _smoothed_mean(total: str, prior: Column | float) -> Column:
    return (F.col(total) + prior * PRIOR_SHIPMENTS) / (
        F.col(f"{total}_count") + PRIOR_SHIPMENTS
    )


def _promised_days() -> Column:
    return clip(
        f"coalesce(promised_days, {DEFAULT_PROMISED_DAYS})", 1, MAX_DURATION_DAYS
    )


def _when_not_null(column: str, value: Column) -> Column:
    return F.when(F.col(column).isNotNull(), value)
