"""Outlier-robust zip code centres, computed as geometric medians."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.geo import is_valid_coordinate
from latewatch.models.errors import ConvergenceError
from latewatch.models.median_solver import solve
from latewatch.operators.joins import lookup_join, union_all
from latewatch.schemas import ZIP
from latewatch.session import materialize

# A cell's width as a fraction of its distance from the current centre.
CELL_WIDTH = 0.04

_RESULT_SCHEMA = (
    f"{ZIP} bigint, points bigint, lat double, lng double, is_proven boolean"
)


def geometric_medians(
    geolocation: DataFrame,
    relative_error: float = 1e-3,
    error_per_point: float = 1e-5,
    max_passes: int = 8,
) -> DataFrame:
    """Compute the geometric median of each zip's points, treating degrees as planar coordinates.

    Each pass aggregates the points into a polar grid around the current centre, with cells that
    widen with distance. This bounds a zip at about 80,000 cells regardless of its point count, so
    it can be solved in one task. A zip has converged once its result is proven to be within
    ``relative_error`` plus ``error_per_point``; the rest are re-binned around their updated centre.
    """
    points = geolocation.selectExpr(
        *(f"geolocation_{name} AS {name}" for name in (ZIP, "lat", "lng"))
    )
    points = points.where(F.col(ZIP).isNotNull() & is_valid_coordinate("lat", "lng"))

    def solve_zip(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [
                (
                    *key,
                    cells["points"].sum(),
                    *solve(cells, relative_error, error_per_point),
                )
            ]
        )

    approx_medians = (
        F.percentile_approx(name, 0.5, 100).alias(name) for name in ("lat", "lng")
    )
    centres = materialize(points.groupBy(ZIP).agg(*approx_medians), "zip-middles")
    converged_dfs = []
    for _ in range(max_passes):
        cells = _aggregate_polar_cells(points, centres, innermost=error_per_point / 10)
        estimates = materialize(
            cells.groupBy(ZIP).applyInPandas(solve_zip, _RESULT_SCHEMA), "zip-medians"
        )
        converged_dfs.append(estimates.where("is_proven").drop("is_proven"))
        centres = estimates.where("NOT is_proven")
        if centres.isEmpty():
            return union_all(converged_dfs)
    raise ConvergenceError(
        f"{centres.count()} zips have no proven median after {max_passes} passes"
    )


def _aggregate_polar_cells(
    points: DataFrame, centres: DataFrame, innermost: float
) -> DataFrame:
    centre_lookup = centres.selectExpr(ZIP, "lat AS centre_lat", "lng AS centre_lng")
    delta_lat = F.col("lat") - F.col("centre_lat")
    delta_lng = F.col("lng") - F.col("centre_lng")
    ring = F.floor(
        F.log(F.greatest(F.hypot(delta_lat, delta_lng), F.lit(innermost))) / CELL_WIDTH
    )
    sector = F.floor(F.atan2(delta_lat, delta_lng) / CELL_WIDTH)
    return (
        lookup_join(points, centre_lookup, ZIP, how="inner")
        .groupBy(ZIP, ring.alias("ring"), sector.alias("sector"))
        .agg(
            F.count("*").alias("points"),
            F.avg("lat").alias("lat"),
            F.avg("lng").alias("lng"),
            (F.var_pop("lat") + F.var_pop("lng")).alias("variance"),
        )
        .drop("ring", "sector")
    )
