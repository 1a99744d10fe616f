"""Coordinate validation, great-circle distances and the distance bands used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
MAX_LATITUDE = 90
MAX_LONGITUDE = 180

# Lower bound in kilometres and label of each distance band, in ascending order.
DISTANCE_BANDS = (
    (0, "0-50 km"),
    (50, "50-150 km"),
    (150, "150-300 km"),
    (300, "300-600 km"),
    (600, "600-1000 km"),
    (1000, "1000+ km"),
)


def is_valid_coordinate(lat: str, lng: str) -> Column:
    """Return whether both coordinates are in range. NaN is out of range; a null coordinate never yields true."""
    return F.expr(f"abs({lat}) <= {MAX_LATITUDE} AND abs({lng}) <= {MAX_LONGITUDE}")


def great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    hav_lat, hav_lng = (
        f"pow(sin(radians({end} - {start}) / 2), 2)"
        for start, end in ((lat1, lat2), (lng1, lng2))
    )
    half_chord = (
        f"sqrt({hav_lat} + cos(radians({lat1})) * cos(radians({lat2})) * {hav_lng})"
    )
    # For antipodal points, floating-point error can push the half chord just above 1, where asin is undefined.
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * asin({half_chord} * {1 - 1e-15!r}D)")


def distance_band(distance_km: str) -> Column:
    """Return the 1-based band index for a distance. Lower bounds are inclusive."""
    return F.expr(
        " + ".join(
            f"int({distance_km} >= {lower_bound})" for lower_bound, _ in DISTANCE_BANDS
        )
    )


def distance_band_label(band_index: str) -> Column:
    """Return the label for a band index."""
    return F.expr(
        f"elt({band_index}, {', '.join(repr(label) for _, label in DISTANCE_BANDS)})"
    )
