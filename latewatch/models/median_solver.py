"""Compute the geometric median of one zip code's cells. Runs on executors, with positions as complex numbers."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_STEPS = 100_000


def solve(
    cells: pd.DataFrame, rel_tolerance: float, abs_tolerance: float
) -> tuple[float, float, bool]:
    """Run Weiszfeld's algorithm on cells with a ``points`` count, a centroid and the ``variance`` around it.

    Returns latitude, longitude and whether the mean distance from there to the underlying points is
    provably within tolerance of the optimum. Replacing points with their cell centroid never increases
    that distance, so the dual objective over the cells is a lower bound on the true optimum, while
    the variances give an upper bound on the true mean distance.
    """
    weights = cells["points"].to_numpy() / cells["points"].sum()
    centroids = cells["lat"].to_numpy() + 1j * cells["lng"].to_numpy()
    median = weights @ centroids
    for _ in range(MAX_STEPS):
        offsets = centroids - median
        distances = np.abs(offsets)
        # Clamp the distances to avoid division by zero when the estimate coincides with a centroid.
        inv_dist_weights = weights / np.maximum(distances, abs_tolerance / 10)
        neg_gradient = inv_dist_weights @ offsets
        lower_bound = (
            inv_dist_weights @ distances**2
            - (neg_gradient.conjugate() * (weights @ offsets)).real
        ) / (1 + abs(neg_gradient))
        tolerance = lower_bound * rel_tolerance + abs_tolerance
        if weights @ distances - lower_bound <= tolerance / 4:
            break
        median += neg_gradient / inv_dist_weights.sum()
    upper_bound = weights @ np.sqrt(
        np.abs(centroids - median) ** 2 + cells["variance"].to_numpy()
    )
    return median.real, median.imag, bool(upper_bound - lower_bound <= tolerance)
