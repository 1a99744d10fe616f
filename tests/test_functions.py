"""Edge-case tests for the column expressions."""

import math
from datetime import date

import pytest

from latewatch.functions import clock, geo, numbers
from latewatch.functions.delivery import delivery_late, is_open, valid_review_score
from latewatch.schemas import DELIVERY, ESTIMATE
from latewatch.session import create_local_df
from tests.rows import at


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression on each input row."""
    return lambda column, schema, *rows: [
        row[0] for row in create_local_df(spark, rows, schema).select(column).collect()
    ]


def test_elapsed_time_ignores_dst_transitions(evaluate):
    intervals = [
        (at("2024-03-09 12:00"), at("2024-03-10 12:00")),
        (at("2024-11-03 12:00"), at("2024-11-02 00:00")),
        (None, at("2024-01-01")),
    ]
    assert evaluate(
        clock.days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", *intervals
    ) == [1.0, -1.5, None]


def test_elapsed_time_preserves_microseconds(evaluate):
    interval = (at("2024-01-01"), at("2024-01-02 00:00:00.000001"))
    assert evaluate(
        clock.micros_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", interval
    ) == [86_400_000_001]


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(evaluate):
    dst_gap_time = at("2024-03-10 02:30")
    assert evaluate(clock.timestamp_ntz_literal(dst_gap_time), "unused int", (0,)) == [
        dst_gap_time
    ]


def test_calendar_labels_at_year_boundary(evaluate):
    timestamps = [
        (at("2023-01-01 23:59:59.999999"),),
        (at("2024-12-30"),),
        (at("2021-01-03"),),
        (None,),
    ]
    assert evaluate(clock.week_label("t"), "t timestamp_ntz", *timestamps) == [
        "2022-W52",
        "2025-W01",
        "2020-W53",
        None,
    ]
    assert evaluate(clock.month_label("t"), "t timestamp_ntz", *timestamps) == [
        "2023-01",
        "2024-12",
        "2021-01",
        None,
    ]
    assert evaluate(clock.week_start("t"), "t timestamp_ntz", *timestamps[:2]) == [
        date(2022, 12, 26),
        date(2024, 12, 30),
    ]


def test_delivery_is_late_only_after_estimated_timestamp(evaluate):
    due = at("2024-01-10")
    rows = [
        (due, due),
        (at("2024-01-10 00:00:00.000001"), due),
        (None, due),
        (due, None),
    ]
    assert evaluate(
        delivery_late(), f"{DELIVERY} timestamp_ntz, {ESTIMATE} timestamp_ntz", *rows
    ) == [0, 1, None, None]


def test_terminal_statuses_require_exact_match(evaluate):
    statuses = [("delivered",), ("canceled",), ("Delivered",), ("delivered ",), (None,)]
    assert evaluate(is_open(), "order_status string", *statuses) == [
        False,
        False,
        True,
        True,
        None,
    ]


def test_out_of_range_review_scores_are_null(evaluate):
    assert evaluate(
        valid_review_score(), "review_score int", (0,), (1,), (5,), (6,)
    ) == [None, 1, 5, None]


def test_great_circle_distances(evaluate):
    routes = [
        (-23.5, -46.6, -23.5, -46.6),
        (0.0, 179.5, 0.0, -179.5),
        (12.3, 45.6, -12.3, -134.4),
        (0.0, 0.0, 1.0, None),
    ]
    same_point, across_date_line, antipodes, null_coordinate = evaluate(
        geo.great_circle_km("a", "b", "c", "d"),
        "a double, b double, c double, d double",
        *routes,
    )
    assert (same_point, null_coordinate) == (0.0, None)
    assert across_date_line == pytest.approx(math.radians(1) * geo.EARTH_RADIUS_KM)
    assert antipodes == pytest.approx(math.pi * geo.EARTH_RADIUS_KM)


def test_distance_bands_include_their_lower_bound(evaluate):
    distances = [(0.0,), (49.999,), (50.0,), (999.999,), (1000.0,), (None,)]
    assert evaluate(geo.distance_band("km"), "km double", *distances) == [
        1,
        1,
        2,
        5,
        6,
        None,
    ]
    assert evaluate(geo.distance_band_label("band"), "band int", (1,), (6,)) == [
        "0-50 km",
        "1000+ km",
    ]


def test_ties_round_away_from_zero_despite_floating_point_error(evaluate):
    values = [
        (1.005,),
        (0.125,),
        (-0.125,),
        (math.nextafter(1.875, 0),),
        (1.8749,),
        (-0.001,),
        (None,),
    ]
    actual = evaluate(numbers.round_half_up("x", 2), "x double", *values)
    assert actual == [1.01, 0.13, -0.13, 1.88, 1.87, 0.0, None]
    assert str(actual[5]) == "0.0"


def test_percent_is_null_for_zero_denominator(evaluate):
    assert evaluate(numbers.percent("a", "b", 1), "a int, b int", (1, 3), (0, 0)) == [
        33.3,
        None,
    ]


def test_clip_maps_null_to_lower_bound(evaluate):
    assert evaluate(
        numbers.clip("x", 0, 1), "x double", (-2.0,), (0.5,), (3.0,), (None,)
    ) == [0.0, 0.5, 1.0, 0.0]
