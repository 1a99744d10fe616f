"""Dashboard refresh job: compute every panel from the gold facts and publish it for the front end."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from latewatch.dashboard.view import (
    DEFAULT_SELECTION,
    Dashboard,
    Selection,
    with_display_labels,
)
from latewatch.gold.facts import read_facts
from latewatch.sources.lake import Lake

LAYER = "dashboard"


class RefreshResult(NamedTuple):
    """The resolved scope of a refresh and its published tables, keyed by name."""

    scope: str
    tables: dict[str, DataFrame]


def refresh_dashboard(
    lake: Lake, selection: Selection = DEFAULT_SELECTION, key_points: bool = False
) -> RefreshResult:
    """Overwrite the panel tables, and the key point tables too if ``key_points`` is set.

    All tables are computed from one snapshot of the facts and published atomically, so a front end
    that reads ``lake.published("dashboard")`` never mixes two refreshes.
    """
    dashboard = Dashboard(*read_facts(lake), selection)
    tables = with_display_labels(dashboard.panels()) | (
        dashboard.key_points() if key_points else {}
    )
    return RefreshResult(dashboard.scope, lake.publish(LAYER, tables))
