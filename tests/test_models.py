"""Test fitted models against NumPy reference solutions and held-out orders."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from latewatch.functions.plain_sql import LATE, days
from latewatch.gold.plain_sql import DELIVERY_RISK, ORDERS_WITH_ITEMS, ZIP_CENTROIDS
from latewatch.models import effects, queries
from latewatch.models.errors import ConvergenceError, InsufficientHistoryError
from latewatch.models.features import FEATURE_GROUPS, FEATURES, order_features
from latewatch.models.medians import geometric_medians
from latewatch.models.queries import TRAINING_CUTOFF
from latewatch.models.saved import LATE_DELIVERY
from latewatch.plans import scoring
from latewatch.plans.queries import open_order_predictions
from latewatch.reports.queries import repeat_purchase_by_delay
from latewatch.schemas import APPROVAL, DAY, DELIVERY, PICKUP, PURCHASE
from latewatch.sources.parquet import ParquetSource
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb
from tests.rows import customer, item, order, point

RECENT_ORDERS = f"FROM ({ORDERS_WITH_ITEMS}) WHERE {DAY} >= '{TRAINING_CUTOFF}'"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(data_dir, sql):
    columns, rows = run_duckdb(data_dir, sql)
    return pd.DataFrame(rows, columns=list(columns))


@pytest.mark.parametrize(
    "job",
    [
        queries.zip_geometric_median,
        queries.delivery_zones,
        queries.seller_and_state_effects,
        queries.late_delivery_model,
        queries.delivery_days_model,
        queries.late_rate_forecast,
        queries.open_order_delay_causes,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def min_distance_sum(points):
    """Return the minimum total distance, using a Weiszfeld estimate and the first 300 points as candidates."""
    centre = points.mean()
    for _ in range(2_000):
        weights = 1 / np.maximum(np.abs(points - centre), 1e-12)
        centre = weights @ points / weights.sum()
    return min(
        np.abs(points - candidate).sum() for candidate in (centre, *points[:300])
    )


def assert_geometric_medians(medians, data_dir):
    sql = """SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
        FROM geolocation WHERE zip IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"""
    points = {
        key: (group.lat + 1j * group.lng).to_numpy()
        for key, group in query_to_pandas(data_dir, sql).groupby("zip")
    }
    medians = medians.collect()
    assert sorted(row[:2] for row in medians) == sorted(
        (key, len(coords)) for key, coords in points.items()
    )
    for key, count, lat, lng in medians:
        assert (
            np.abs(points[key] - complex(lat, lng)).sum()
            <= min_distance_sum(points[key]) * 1.001 + 1e-5 * count
        )


def test_zip_medians(spark, data_dir):
    assert_geometric_medians(queries.zip_geometric_median(spark, data_dir), data_dir)


def test_zip_medians_of_degenerate_point_sets(source_of):
    rng = Random(6)
    point_sets = [
        [(1.0, 2.0)],
        [(1.0, 2.0)] * 50,
        [(-90.0, -180.0), (90.0, 180.0)],
        [(0.0, 0.0)] * 501 + [(-23.0, -46.0)] * 500,
        [(0.0, float(step)) for step in range(9)],
        [(0.0, 0.0), (0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (1.0, 1.0)],
        [
            (sign * rng.gauss(23, 1e-4), rng.gauss(-46, 1e-4))
            for sign in (1, -1)
            for _ in range(2_000)
        ],
    ]
    source = source_of(
        geolocation=[
            point(key, *coords)
            for key, points in enumerate(point_sets)
            for coords in points
        ]
    )
    assert_geometric_medians(geometric_medians(source["geolocation"]), source.path)


@pytest.mark.parametrize("count", [3, 12])
def test_zones_converge_to_weighted_k_means_solution(spark, data_dir, count):
    zones_df = queries.delivery_zones(spark, data_dir, count)
    demand_sql = f"""SELECT zip_code_prefix, count(*) AS orders, lat, lng
        FROM shop_orders JOIN customers USING (customer_id)
        JOIN ({ZIP_CENTROIDS}) ON zip_code_prefix = customer_zip_code_prefix WHERE lat IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(zones_df.select(zones_df.columns[:4]), data_dir, demand_sql)

    zips = zones_df.toPandas()
    zips = zips.assign(
        place=zips.lat + 1j * zips.lng, centre=zips.zone_lat + 1j * zips.zone_lng
    )
    assert set(zips.zone) == set(range(1, min(count, zips.place.nunique()) + 1))
    for _, cluster in zips.groupby("zone"):
        (centroid,) = cluster.centre.unique()
        assert abs(np.average(cluster.place, weights=cluster.orders) - centroid) <= 0.01
    min_distances = np.abs(zips.place.to_numpy()[:, None] - zips.centre.unique()).min(
        axis=1
    )
    assert (np.abs(zips.place - zips.centre) <= min_distances + 0.01).all()


def test_effects_match_ridge_regression_solution(spark, data_dir):
    sql = f"""SELECT DISTINCT order_id, seller_id AS seller, customer_state AS state,
        {days(PURCHASE, DELIVERY)} AS days
        FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
        WHERE state IS NOT NULL AND days IS NOT NULL"""
    times = query_to_pandas(data_dir, sql)
    design = pd.get_dummies(times[["seller", "state"]], dtype=float)
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    expected = dict(
        zip(
            design,
            np.linalg.solve(normal_matrix, design.T @ (times.days - times.days.mean())),
            strict=True,
        )
    )

    actual = {
        f"{row.kind}_{row.name}": row
        for row in queries.seller_and_state_effects(spark, data_dir).collect()
    }
    assert {
        name: row.observations for name, row in actual.items()
    } == design.sum().to_dict()
    assert {name: row.effect_days for name, row in actual.items()} == pytest.approx(
        expected, abs=0.001
    )


def test_fit_raises_convergence_error_at_iteration_limit(spark, medium_dir):
    tables = ParquetSource(spark, medium_dir)
    with pytest.raises(ConvergenceError):
        effects.fit_effects(effects.delivery_times(tables), max_steps=1)
    with pytest.raises(ConvergenceError):
        geometric_medians(
            tables["geolocation"],
            relative_error=1e-7,
            error_per_point=1e-9,
            max_passes=1,
        )


def test_risk_weights_minimise_penalised_log_loss(spark, data_dir):
    sql = f"""SELECT {LATE} AS label, 1 AS intercept, seller_late_rate, avg_processing_days / 7 AS processing,
        distance_km / 1000 AS distance FROM ({DELIVERY_RISK}) JOIN shop_orders USING (order_id) WHERE label >= 0"""
    examples = query_to_pandas(data_dir, sql).fillna(0).clip(0, 1)
    labels = examples.pop("label").to_numpy()
    features = examples.to_numpy()
    weights = np.zeros(4)
    penalty = np.diag([0, 1, 1, 1]) * 2 * 0.0005 * len(labels)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ weights
        )

    actual = queries.risk_weights_fit(spark, data_dir).collect()
    assert {row.examples for row in actual} == {len(labels)}
    expected = dict(zip(examples, weights, strict=True))
    assert {row.term: row.weight for row in actual} == pytest.approx(
        expected, abs=0.001
    )


def test_single_class_training_data_yields_null_or_constant_outputs(spark, source_of):
    orders = [
        order("punctual", "2024-01-01", delivered="2024-01-05", due="2024-01-09"),
        order("open", "2024-04-01", due="2024-04-02", status="shipped"),
        order("bare", "2024-05-01", status=None),
    ]
    path = source_of(
        shop_orders=orders, order_items=[item(row["order_id"]) for row in orders]
    ).path
    assert_same_rows(
        queries.risk_weights_fit(spark, path).drop("term"), [(1, None)] * 4
    )
    assert (
        len(
            {
                row.late_probability
                for row in queries.late_delivery_model(spark, path).collect()
            }
        )
        == 1
    )
    assert_same_rows(
        queries.delivery_days_model(spark, path),
        [("open", None, 4.0), ("bare", None, 4.0)],
    )
    assert_same_rows(
        queries.open_order_delay_causes(spark, path).select("order_id", "main_cause"),
        [("open", None)],
    )


def test_features_do_not_leak_events_on_or_after_purchase_date(spark, medium_dir):
    tables = dict(ParquetSource(spark, medium_dir))
    cutoff = date(2023, 11, 24)
    masked = {
        name: F.when(F.col(name).cast("date") < cutoff, F.col(name))
        for name in (APPROVAL, PICKUP, DELIVERY)
    }
    masked[APPROVAL] = F.when(masked[PICKUP].isNotNull(), F.col(APPROVAL))
    snapshot = tables | {
        "shop_orders": tables["shop_orders"].withColumns(
            masked | {"order_status": F.lit("created")}
        )
    }
    current_df, snapshot_df = (
        order_features(source).where(F.col(DAY) <= cutoff).select("order_id", *FEATURES)
        for source in (tables, snapshot)
    )
    assert current_df.count() > 1_000
    assert_same_rows(current_df, snapshot_df)


def test_all_recent_orders_are_scored_despite_missing_values(spark, awkward_dir):
    lateness_df = queries.late_delivery_model(spark, awkward_dir).where(
        "late_probability BETWEEN 0 AND 1"
    )
    labels_sql = f"SELECT order_id, is_delivery_late {RECENT_ORDERS}"
    assert_matches_sql(lateness_df.drop("late_probability"), awkward_dir, labels_sql)
    durations_df = queries.delivery_days_model(spark, awkward_dir).where(
        "predicted_days BETWEEN 0 AND 366"
    )
    durations_sql = (
        f"SELECT order_id, total_delivery_days AS actual_days {RECENT_ORDERS}"
    )
    assert_matches_sql(durations_df.drop("predicted_days"), awkward_dir, durations_sql)


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_classifier_meets_min_auc_and_saved_model_reproduces_scores(
    spark, lake, request, tables
):
    features_df = order_features(ParquetSource(spark, request.getfixturevalue(tables)))
    scored_df = LATE_DELIVERY.train(features_df, lake, TRAINING_CUTOFF)
    labelled = scored_df.dropna().toPandas()
    is_late = labelled.is_delivery_late == 1
    auc = (
        labelled.late_probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2
    ) / (~is_late).sum()
    assert auc >= 0.65
    assert LATE_DELIVERY.quality(lake).read().where(
        "metric = 'auc'"
    ).first().value == pytest.approx(auc, abs=0.001)
    rescored_df = LATE_DELIVERY.score(
        features_df.where(F.col(DAY) >= TRAINING_CUTOFF), lake
    )
    assert_same_rows(rescored_df.select(*scored_df.columns), scored_df)


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_predicted_days_beat_training_median_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""SELECT median(total_delivery_days) FROM ({ORDERS_WITH_ITEMS}) JOIN shop_orders USING (order_id)
        WHERE total_delivery_days >= 0 AND {DELIVERY} < '{TRAINING_CUTOFF}'"""
    [(median,)] = run_duckdb(data_dir, sql)[1]
    holdout = (
        queries.delivery_days_model(spark, data_dir)
        .where("actual_days >= 0")
        .toPandas()
    )
    assert (holdout.predicted_days - holdout.actual_days).abs().mean() <= 0.95 * (
        median - holdout.actual_days
    ).abs().mean()


def test_contributions_and_baseline_sum_to_log_odds_of_each_open_order(spark, data_dir):
    explanations_df = queries.open_order_delay_causes(spark, data_dir)
    open_orders_sql = f"""SELECT order_id FROM ({ORDERS_WITH_ITEMS}) JOIN shop_orders USING (order_id)
        WHERE order_status NOT IN ('delivered', 'canceled') AND {DELIVERY} IS NULL"""
    assert_matches_sql(explanations_df.select("order_id"), data_dir, open_orders_sql)

    orders = explanations_df.toPandas()
    contributions = orders[list(FEATURE_GROUPS)]
    odds = orders.late_probability / (1 - orders.late_probability)
    assert np.allclose(orders.baseline + contributions.sum(axis=1), np.log(odds))
    assert list(orders.main_cause) == list(
        contributions.idxmax(axis=1).where(contributions.max(axis=1) > 0, None)
    )


def test_forecasts_beat_naive_baseline_and_meet_interval_coverage(spark, large_dir):
    sql = f"""SELECT customer_state, date_trunc('week', {DAY})::DATE AS week_start, count(is_delivery_late) AS known,
        100 * avg(is_delivery_late) AS actual FROM ({ORDERS_WITH_ITEMS}) JOIN shop_orders USING (order_id)
        JOIN customers USING (customer_id) WHERE customer_state IS NOT NULL GROUP BY ALL HAVING known > 0"""
    weekly = query_to_pandas(large_dir, sql)
    folds = []
    for as_of in (
        date(2023, 10, 16),
        date(2024, 1, 15),
        date(2024, 4, 15),
        date(2024, 7, 15),
    ):
        last_month = weekly[
            weekly.week_start.between(
                as_of - timedelta(weeks=7), as_of - timedelta(weeks=4)
            )
        ]
        by_state = last_month.assign(late=last_month.actual * last_month.known).groupby(
            "customer_state"
        )
        baseline = (by_state.late.sum() / by_state.known.sum()).rename("naive")
        forecast = queries.late_rate_forecast(spark, large_dir, as_of).toPandas()
        folds.append(
            forecast.merge(weekly).join(baseline, on="customer_state", how="inner")
        )
    backtest = pd.concat(folds)

    def weighted_mse(column):
        return np.average(
            (backtest[column] - backtest.actual) ** 2, weights=backtest.known
        )

    assert weighted_mse("late_rate") < 0.9 * weighted_mse("naive")
    assert (
        backtest.actual.between(backtest.late_rate_low, backtest.late_rate_high).mean()
        >= 0.7
    )


def test_forecasts_are_valid_percentages_on_edge_case_data(spark, awkward_dir):
    forecast = queries.late_rate_forecast(spark, awkward_dir).collect()
    assert forecast and all(
        0 <= row.late_rate_low <= row.late_rate <= row.late_rate_high <= 100
        for row in forecast
    )
    assert all((row.warning == "breach") == (row.late_rate > 25) for row in forecast)


def test_effects_handle_high_cardinality_states(spark):
    df = spark.range(10_002).selectExpr(
        "'s' AS seller_id", "string(id) AS customer_state", "id % 2 * 22D AS days"
    )
    result_df = (
        effects.fit_effects(df).groupBy("kind", F.round("effect_days", 2)).count()
    )
    assert_same_rows(
        result_df, [("seller", 0.0, 1), ("state", -1.0, 5001), ("state", 1.0, 5001)]
    )


def test_outlier_years_do_not_affect_forecast_or_repeat_purchases(spark, source_of):
    dates = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(30)]
    orders = [
        order(str(day), str(day), delivered=str(day), due=str(day), customer=str(day))
        for day in dates
    ]
    orders += [order("mistyped", "2042-01-01"), order("badly mistyped", "2204-01-01")]
    items = [item(row["order_id"]) for row in orders]
    customers = [customer(str(day)) for day in dates]
    path = source_of(shop_orders=orders, order_items=items, customers=customers).path
    assert queries.late_rate_forecast(spark, path).agg(F.min("week_start")).first()[
        0
    ] == date(2024, 7, 29)
    assert_same_rows(repeat_purchase_by_delay(spark, path), [("on time", 4, 0, 0.0)])


def test_forecast_raises_on_insufficient_history(spark, source_of):
    path = source_of(
        shop_orders=[order("o", "2024-01-01")], order_items=[item("o")]
    ).path
    with pytest.raises(InsufficientHistoryError):
        queries.late_rate_forecast(spark, path)


def test_open_order_predictions_match_saved_models(spark, medium_dir):
    predictions_df = open_order_predictions(spark, medium_dir)
    open_orders_sql = f"""SELECT order_id, order_status FROM shop_orders SEMI JOIN order_items USING (order_id)
        WHERE order_status NOT IN ('delivered', 'canceled') AND {DELIVERY} IS NULL"""
    valid_df = predictions_df.where(
        "late_probability BETWEEN 0 AND 1 AND predicted_days >= 0"
    )
    assert_matches_sql(
        valid_df.select("order_id", "order_status"), medium_dir, open_orders_sql
    )
    jobs = {
        "late_probability": queries.late_delivery_model,
        "predicted_days": queries.delivery_days_model,
    }
    for column, job in jobs.items():
        merged = predictions_df.toPandas().merge(
            job(spark, medium_dir).toPandas(), on="order_id"
        )
        assert len(merged) > 50 and np.allclose(
            merged[f"{column}_x"], merged[f"{column}_y"], atol=1e-3
        )


def test_open_orders_are_scored_without_training_data(spark, source_of):
    path = source_of(
        shop_orders=[order("o", status="shipped")], order_items=[item("o")]
    ).path
    assert_same_rows(open_order_predictions(spark, path), [("o", "shipped", 0.5, None)])


def test_features_are_built_once_for_training_and_scoring(
    spark, source_of, monkeypatch
):
    calls = []

    def spy_order_features(tables):
        calls.append(tables)
        return order_features(tables)

    monkeypatch.setattr(scoring, "order_features", spy_order_features)
    path = source_of(
        shop_orders=[order("0a", status="shipped")], order_items=[item("0a")]
    ).path
    assert_same_rows(
        open_order_predictions(spark, path), [("0a", "shipped", 0.5, None)]
    )
    assert len(calls) == 1
