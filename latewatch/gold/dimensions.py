"""Dimension lookups that aggregate source tables to one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.delivery import valid_review_score
from latewatch.functions.geo import great_circle_km, is_valid_coordinate
from latewatch.operators.joins import lookup_join
from latewatch.schemas import ZIP
from latewatch.session import materialize


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Average the valid coordinates of each zip prefix. The centroid is null if there are none."""
    is_valid = is_valid_coordinate("geolocation_lat", "geolocation_lng")
    return (
        geolocation.filter(F.col(f"geolocation_{ZIP}").isNotNull())
        .groupBy(F.col(f"geolocation_{ZIP}").alias(ZIP))
        .agg(
            F.count("*").alias("points"),
            F.count_if(is_valid).alias("valid_points"),
            F.avg(F.when(is_valid, F.col("geolocation_lat"))).alias("lat"),
            F.avg(F.when(is_valid, F.col("geolocation_lng"))).alias("lng"),
        )
    )


def zip_centres(geolocation: DataFrame) -> DataFrame:
    """Materialize the non-null zip centroids.

    Once materialized, the table is known to be small, so joining it to customers needs no shuffle by zip.
    Sellers and customers also get identical coordinates, so the distance within a zip prefix is 0 km.
    """
    return materialize(
        zip_centroids(geolocation).select(ZIP, "lat", "lng").dropna(), "zip-centres"
    )


def with_coordinates(rows: DataFrame, role: str, centroids: DataFrame) -> DataFrame:
    """Add ``<role>_lat`` and ``<role>_lng`` by joining on the zip prefix of the ``customer`` or ``seller``."""
    return lookup_join(
        rows,
        centroids.toDF(*(f"{role}_{name}" for name in centroids.columns)),
        f"{role}_{ZIP}",
    )


def shipping_distance() -> Column:
    """Return the distance in kilometres between the seller and customer coordinates."""
    return great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def review_scores(reviews: DataFrame) -> DataFrame:
    """Return one row per reviewed order with the mean of its valid scores. Reviews are not deduplicated."""
    score = valid_review_score()
    return (
        reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reviews"),
            F.count(score).alias("scored_reviews"),
            F.avg(score).alias("avg_review_score"),
        )
    )


def with_review_score(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add review counts and the mean score to order-level rows."""
    return orders.join(review_scores(reviews), "order_id", "left").fillna(
        0, ["reviews", "scored_reviews"]
    )


def with_english_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name, falling back to the original. Multiple translations resolve to the minimum."""
    names = translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("_english")
    )
    return (
        lookup_join(products, names, "product_category_name")
        .withColumn("category_english", F.coalesce("_english", "product_category_name"))
        .withColumn("translated", F.col("_english").isNotNull())
        .drop("_english")
    )
