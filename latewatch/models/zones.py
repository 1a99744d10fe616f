"""Delivery zones: k-means clusters of customer zips, weighted by order count."""

from __future__ import annotations

from math import dist

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.gold.dimensions import zip_centroids
from latewatch.models.errors import ConvergenceError
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.schemas import ZIP, Tables
from latewatch.session import materialize

NUM_ZONES = 12

Coordinates = tuple[float, float]


def zip_demand(tables: Tables) -> DataFrame:
    """Return the order count and centroid of each customer zip that has both."""
    orders = tables["shop_orders"]
    orders = lookup_join(
        orders, tables["customers"], "customer_id", how="inner", hot=HotKeys(orders)
    )
    demand = orders.groupBy(F.col(f"customer_{ZIP}").alias(ZIP)).agg(
        F.count("*").alias("orders")
    )
    return demand.join(
        zip_centroids(tables["geolocation"]).select(ZIP, "lat", "lng").dropna(), ZIP
    )


def assign_zones(
    demand: DataFrame,
    num_zones: int = NUM_ZONES,
    tolerance_degrees: float = 0.001,
    max_iter: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Add each zip's ``zone`` and that zone's centroid, treating degrees as planar coordinates.

    Spark ML's k-means can leave a cluster empty, so its centroids are validated against the zips and
    any empty cluster is reinitialised at a zip far from its assigned centroid. Returns fewer than
    ``num_zones`` zones only if there are fewer distinct zip centroids.
    """
    demand = materialize(demand, "zip-demand")
    centroids = [
        tuple(row)
        for row in demand.select("lat", "lng").distinct().limit(num_zones + 1).collect()
    ]
    if len(centroids) <= num_zones:
        return _assign_nearest_zone(demand, centroids or [(0.0, 0.0)])

    points = demand.select(
        "orders", array_to_vector(F.array("lat", "lng")).alias("features")
    )
    k_means = KMeans(
        k=num_zones,
        weightCol="orders",
        tol=tolerance_degrees,
        maxIter=max_iter,
        seed=seed,
    )
    centroids = [
        tuple(map(float, centroid)) for centroid in k_means.fit(points).clusterCenters()
    ]
    for _ in range(max_iter):
        assigned_df = _assign_nearest_zone(demand, centroids)
        means, max_shift, outliers = _evaluate_zones(assigned_df)
        if len(means) == num_zones and max_shift <= tolerance_degrees:
            return assigned_df
        centroids = means + outliers[: num_zones - len(means)]
    raise ConvergenceError(f"the zones still move after {max_iter} passes")


def _assign_nearest_zone(demand: DataFrame, centroids: list[Coordinates]) -> DataFrame:
    """Assign each zip to its nearest centroid. Zones are numbered from south to north."""
    candidates = ", ".join(
        f"struct(hypot(lat - ({lat!r}D), lng - ({lng!r}D)) AS degrees, {zone} AS zone,"
        f" {lat!r}D AS zone_lat, {lng!r}D AS zone_lng)"
        for zone, (lat, lng) in enumerate(sorted(centroids), 1)
    )
    nearest_df = demand.withColumn("nearest", F.expr(f"array_min(array({candidates}))"))
    return nearest_df.select(
        *demand.columns, "nearest.zone", "nearest.zone_lat", "nearest.zone_lng"
    )


def _evaluate_zones(
    assigned_df: DataFrame,
) -> tuple[list[Coordinates], float, list[Coordinates]]:
    """Return the zones' weighted means, the maximum centroid shift, and each zone's farthest zip, farthest first."""
    distance = F.hypot(
        F.col("lat") - F.col("zone_lat"), F.col("lng") - F.col("zone_lng")
    )
    zone_stats = (
        assigned_df.groupBy("zone_lat", "zone_lng")
        .agg(
            *(
                (F.sum(F.col(name) * F.col("orders")) / F.sum("orders")).alias(name)
                for name in ("lat", "lng")
            ),
            F.max(F.struct(distance, "lat", "lng")).alias("remotest"),
        )
        .collect()
    )
    max_shift = max(
        dist((zone.lat, zone.lng), (zone.zone_lat, zone.zone_lng))
        for zone in zone_stats
    )
    outliers = sorted((zone.remotest for zone in zone_stats), reverse=True)
    return (
        [(zone.lat, zone.lng) for zone in zone_stats],
        max_shift,
        [(point.lat, point.lng) for point in outliers],
    )
