"""Tests for the CLI and its config file."""

from datetime import timedelta
from pathlib import Path

import pytest

from latewatch.cli import FAILED, FOUND_FAULTS, SUCCEEDED, main
from latewatch.config import Config, ConfigError
from latewatch.dashboard.view import DEFAULT_SELECTION
from latewatch.gold.facts import read_facts
from latewatch.gold.plain_sql import DELIVERY_RISK
from latewatch.gold.risk import DEFAULT_POLICY
from latewatch.plans.reports import REPORTS
from latewatch.plans.streams import STREAMING_JOBS
from latewatch.reports.plain_sql import SELLER_SCORECARD
from latewatch.schemas import SOURCE_TABLES
from latewatch.silver.plain_sql import QUARANTINED_ITEMS
from latewatch.sources.lake import Lake
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import item, order, seller

BATCH = "20241101T020000"


class Installation:
    """A test deployment with a lake and a config file in one directory."""

    def __init__(self, spark, base_dir, source_dir, extra_config=""):
        self.lake = Lake(spark, base_dir / "lake")
        self.config = base_dir / "latewatch.toml"
        self.config.write_text(
            f"lake = '{self.lake.root}'\n[source]\npath = '{source_dir}'\n{extra_config}"
        )

    def run(self, *args):
        return main(["--config", str(self.config), *args], self.lake.spark)


@pytest.fixture(scope="module")
def site(spark, sample_dir, tmp_path_factory):
    """Return an installation that has completed its first nightly run."""
    site = Installation(spark, tmp_path_factory.mktemp("site"), sample_dir)
    assert site.run("nightly", BATCH) == SUCCEEDED
    return site


def test_nightly_steps_can_run_individually(spark, sample_dir, tmp_path):
    site = Installation(spark, tmp_path, sample_dir)
    assert site.run("dashboard") == FAILED
    for step in (["extract", BATCH], ["silver", BATCH], ["gold"], ["verify"]):
        assert site.run(*step) == SUCCEEDED
    assert_matches_sql(read_facts(site.lake).risk, sample_dir, DELIVERY_RISK)


def test_only_enabled_tables_are_extracted_and_verified(spark, source_of, tmp_path):
    sellers_config = "[extract]\ntables = ['sellers']"
    site = Installation(
        spark, tmp_path, source_of(sellers=[seller("s", 1)]).path, sellers_config
    )
    assert [
        site.run("extract", BATCH),
        site.run("silver", BATCH),
        site.run("verify"),
    ] == [SUCCEEDED] * 3
    assert [row.table_name for row in site.lake.control.history().collect()] == [
        "sellers"
    ]
    updated_site = Installation(
        spark, tmp_path, source_of(sellers=[seller("s", 2)]).path, sellers_config
    )
    assert updated_site.run("verify") == FOUND_FAULTS


def test_audit_and_lateness_table_reflect_source_changes(spark, source_of, tmp_path):
    def run_batch(batch_id, *orders):
        source = source_of(
            shop_orders=orders, order_items=[item(row["order_id"]) for row in orders]
        )
        site = Installation(
            spark,
            tmp_path,
            source.path,
            "[extract]\ntables = ['shop_orders', 'order_items']",
        )
        assert [
            site.run(command, batch_id) for command in ("extract", "silver", "lateness")
        ] == [SUCCEEDED] * 3
        return site

    run_batch(BATCH, order("a", "2024-10-01", status="shipped"))
    site = run_batch(
        "20241102T020000", order("a", "2024-10-01"), order("b", "2024-11-01")
    )
    assert site.lake.table("gold", "item_lateness").partitions() == {
        "2024-10",
        "2024-11",
    }

    assert site.run("audit") == SUCCEEDED
    audit = site.lake.published("audit")
    assert_same_rows(
        audit["stale_orders"].select("order_id", "finding"), [("a", "stale")]
    )
    assert_same_rows(
        audit["order_months"], [("2024-10", 1, 1, False), ("2024-11", 1, 1, True)]
    )


def test_watermark_can_be_set_manually(spark, source_of, tmp_path):
    source = source_of(shop_orders=[order("a", "2024-01-01"), order("b", "2024-01-02")])
    site = Installation(spark, tmp_path, source.path)
    assert (
        site.run("configure", "shop_orders", "incremental", "--watermark", "2024-01-01")
        == SUCCEEDED
    )
    assert site.run("configure", "sellers", "incremental") == FAILED
    assert site.run("extract", BATCH, "--tables", "shop_orders") == SUCCEEDED
    assert [row.order_id for row in site.lake.bronze.read("shop_orders").collect()] == [
        "b"
    ]


def test_any_timestamp_column_can_be_the_watermark_column(spark, source_of, tmp_path):
    source = source_of(
        shop_orders=[
            order("a", "2024-03-01"),
            order("b", "2020-01-01", delivered="2024-01-02"),
        ]
    )
    site = Installation(spark, tmp_path, source.path)
    base_args = ("configure", "shop_orders", "incremental")
    assert site.run(*base_args, "--column", "order_status") == FAILED
    assert (
        site.run(
            *base_args,
            "--column",
            "order_delivered_customer_date",
            "--watermark",
            "2024-01-01",
        )
        == SUCCEEDED
    )
    assert site.run("extract", BATCH, "--tables", "shop_orders") == SUCCEEDED
    assert [row.order_id for row in site.lake.bronze.read("shop_orders").collect()] == [
        "b"
    ]


def test_sql_can_query_source_before_first_load(spark, source_of, tmp_path, capsys):
    site = Installation(
        spark, tmp_path, source_of(sellers=[seller("first seller")]).path
    )
    assert site.run("sql", "--source", "SELECT seller_id FROM sellers") == SUCCEEDED
    assert "first seller" in capsys.readouterr().out


def test_nightly_run_fails_on_missing_source(spark, tmp_path, caplog):
    assert (
        Installation(spark, tmp_path, tmp_path / "absent").run("nightly", BATCH)
        == FAILED
    )
    assert "does not exist" in caplog.text


def test_cli_options_override_dashboard_config(site):
    assert (
        site.run("dashboard", "--year", "2023", "--watchlist-limit", "0") == SUCCEEDED
    )
    panels = site.lake.published("dashboard")
    assert (
        panels["late_summary"].first().scope == "2023"
        and panels["high_risk_watchlist"].isEmpty()
    )


def test_failed_quality_rules_set_exit_code(site, capsys):
    assert site.run("quality") == FOUND_FAULTS
    assert "REVIEW_001" in capsys.readouterr().out
    assert site.lake.table("quality", "verdicts").read().count() == 18


@pytest.mark.parametrize(
    ("command", "shown"), [("status", BATCH), ("profile", "out_of_range")]
)
def test_status_and_profile_print_summaries(site, capsys, command, shown):
    assert site.run(command) == SUCCEEDED
    assert shown in capsys.readouterr().out


def test_superseded_report_directory_is_listed_as_unused(site, capsys):
    site.run("report", "overlap_window_coverage")
    (superseded_dir,) = site.lake.table("reports", "overlap_window_coverage").folders()
    site.run("report", "overlap_window_coverage")
    assert site.run("unused") == SUCCEEDED
    assert superseded_dir in capsys.readouterr().out.splitlines()


def test_clean_populates_quarantine_table(site, sample_dir):
    assert [site.run("clean"), site.run("compact")] == [SUCCEEDED] * 2
    assert_matches_sql(
        site.lake.table("quarantine", "order_items").read(),
        sample_dir,
        QUARANTINED_ITEMS,
    )


def test_sql_can_query_silver_and_gold(site, capsys):
    stmt = """SELECT concat('year ', max(order_purchase_year)) FROM fact_delivery_risk JOIN shop_orders USING (order_id)
        WHERE order_purchase_timestamp < :before"""
    assert site.run("sql", stmt, "before=2024-01-01") == SUCCEEDED
    assert "year 2023" in capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_a_lake(site, name):
    assert site.run("--show", "0", "report", name) == SUCCEEDED
    assert site.lake.table("reports", name).exists()


def test_lake_report_matches_reference_sql_on_source(site, sample_dir):
    site.run("report", "seller_scorecard")
    assert_matches_sql(
        site.lake.table("reports", "seller_scorecard").read(),
        sample_dir,
        SELLER_SCORECARD,
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_every_streaming_job_runs_after_nightly_load(site, name):
    assert site.run("stream", name) == SUCCEEDED


def test_scoring_open_orders_requires_trained_models(site):
    assert [site.run("score"), site.run("train", "2024-03-01"), site.run("score")] == [
        FAILED,
        SUCCEEDED,
        SUCCEEDED,
    ]
    predictions = site.lake.table("gold", "open_order_predictions").read().collect()
    assert predictions and all(
        0 < row.late_probability < 1 and row.predicted_days > 0 for row in predictions
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["nightly", "tonight"],
        ["dashboard", "--year", "20.5"],
        ["sql", "SELECT 1", "x"],
        [],
    ],
    ids=str,
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_example_config_matches_defaults():
    config = Config.read(Path(__file__).parents[1] / "latewatch.example.toml")
    assert (config.tables, config.policy, config.selection) == (
        SOURCE_TABLES,
        DEFAULT_POLICY,
        DEFAULT_SELECTION,
    )
    assert config.overlaps["shop_orders"] == timedelta(days=45)


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ("", "lacks 'path'"),
        ("format = 'excel'", "'excel'"),
        ("path = 'x'\n[extract]\ntables = ['order']", "'order'"),
        ("path = 'x'\n[extract]\noverlap_days = { reviews = 3 }", "'reviews'"),
        ("path = 'x'\n[extract]\noverlap_days = { shop_orders = -3 }", "overlap"),
        ("path = 'x'\n[gold]\nrestate_days = 120", "'gold'"),
        ("path = 'x'\n[extract]\nstop_at_first_failure = 'yes'", "true or false"),
        ("path = 'x'\n[streams]\nfiles_per_arrival = 0", "files_per_arrival"),
        ("path = 'x'\n[risk]\nhigh_form = 60", "'high_form'"),
        ("path = 'x'\n[dashboard]\nwatchlist_limit = 2.5", "whole number"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, settings, complaint):
    (tmp_path / "settings.toml").write_text(f"lake = 'lake'\n[source]\n{settings}")
    with pytest.raises(ConfigError, match=complaint):
        Config.read(tmp_path / "settings.toml")


def test_database_secrets_come_from_the_environment(spark, tmp_path, monkeypatch):
    # The JDBC URL and password are dummy values.
    source = "format = 'jdbc'\nurl = 'jdbc:postgresql://db.invalid/shop'\nproperties = { password = '${MADE_UP}' }"
    (tmp_path / "settings.toml").write_text(f"lake = 'lake'\n[source]\n{source}")
    config = Config.read(tmp_path / "settings.toml")
    with pytest.raises(ConfigError, match="MADE_UP"):
        config.open_source(spark)
    monkeypatch.setenv("MADE_UP", "made-up")
    assert config.open_source(spark).properties == {"password": "made-up"}
