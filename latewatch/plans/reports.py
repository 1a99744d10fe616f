"""Registry of reports that can be run on demand against a lake, keyed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from latewatch.gold import queries as gold
from latewatch.ingest import queries as ingest
from latewatch.models import queries as models
from latewatch.quality import queries as quality
from latewatch.reports import queries as reports
from latewatch.silver import queries as silver
from latewatch.sources.lake import Lake

REPORTS = {
    report.__name__: report
    for report in (
        reports.seller_scorecard,
        reports.seller_rolling_late_rate,
        reports.lane_performance,
        reports.delivery_promise_by_band,
        reports.open_order_backlog,
        reports.delivery_time_curve,
        reports.category_late_rate,
        reports.review_score_by_delay,
        reports.repeat_purchase_by_delay,
        reports.late_rate_cube,
        reports.late_cause_split,
        reports.risk_score_backtest,
        reports.risk_score_drift,
        reports.approx_delivery_percentiles,
        reports.approx_distinct_buyers,
        gold.order_delivery_durations,
        gold.product_category_english,
        gold.seller_customer_distance,
        gold.seller_history_asof,
        quality.failing_rows,
        quality.missing_references,
        quality.payment_reconciliation,
        quality.state_corrections,
        quality.approx_column_cardinality,
        quality.approx_heavy_keys,
        silver.order_status_history,
        silver.seller_address_history,
        silver.seller_snapshot_changes,
        ingest.landing_calendar,
        ingest.overlap_window_coverage,
        models.delivery_zones,
        models.late_rate_forecast,
        models.open_order_delay_causes,
        models.risk_weights_fit,
        models.seller_and_state_effects,
        models.zip_geometric_median,
    )
}


def publish_report(lake: Lake, name: str) -> DataFrame:
    """Compute a report from the lake's tables, write it under ``reports/`` and return it."""
    if not lake.has_layer("silver"):
        raise FileNotFoundError(f"{lake.root} has no silver tables yet")
    return lake.table("reports", name).replace(REPORTS[name](lake.spark, lake.root))
