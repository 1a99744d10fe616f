"""Latest state, change detection and SCD Type 2 history for tables ingested as full snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.operators.copies import number_consecutive_runs
from latewatch.operators.joins import lookup_join
from latewatch.schemas import LANDING_COLUMNS
from latewatch.session import materialize


def get_latest_snapshot(bronze_df: DataFrame) -> DataFrame:
    """Return the distinct rows of the latest snapshot, which excludes rows deleted at the source."""
    latest = (
        bronze_df.select(*LANDING_COLUMNS)
        .orderBy(*map(F.desc, LANDING_COLUMNS))
        .first()
    )
    if latest is None:
        return bronze_df
    return bronze_df.filter(
        (F.col("batch_id") == latest[0]) & (F.col("ingestion_date") == latest[1])
    ).distinct()


def build_scd2_history(
    bronze_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per key and run of consecutive snapshots with the same values.

    Only each batch's latest ingestion date is used. A version closes when its key is missing from a
    snapshot, and a new one opens if it reappears. ``valid_to_batch`` is exclusive, and null for current versions.
    """
    return _versions(bronze_df, key, tracked_cols).drop("_from_start")


def diff_snapshots(
    bronze_df: DataFrame, key: str, tracked_cols: Mapping[str, str]
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` in each snapshot after the first.

    ``tracked_cols`` maps each compared column to the suffix of its ``old_`` and ``new_`` output columns.
    """
    window = Window.partitionBy(key).orderBy("version")
    values = F.struct(*tracked_cols)
    null_struct = F.when(F.lit(False), values)
    has_adjacent_prev = F.lag("valid_to_batch").over(window) == F.col(
        "valid_from_batch"
    )
    is_current_or_replaced = (
        F.lead("valid_from_batch").over(window).eqNullSafe(F.col("valid_to_batch"))
    )

    def build_event(batch_col: str, change, old, new):
        return F.struct(
            F.col(batch_col).alias("batch_id"),
            change.alias("change"),
            old.alias("old"),
            new.alias("new"),
        )

    start_change = F.when(has_adjacent_prev, "changed").when(
        ~F.col("_from_start"), "added"
    )
    end_change = F.when(~is_current_or_replaced, "removed")
    events = F.array(
        build_event(
            "valid_from_batch",
            start_change,
            F.when(has_adjacent_prev, F.lag(values).over(window)),
            values,
        ),
        build_event("valid_to_batch", end_change, values, null_struct),
    )
    return (
        _versions(bronze_df, key, list(tracked_cols))
        .select(key, events.alias("_events"))
        .select(key, F.inline("_events"))
        .filter(F.col("change").isNotNull())
        .select(
            "batch_id",
            key,
            "change",
            *(
                F.col(side)[name].alias(f"{side}_{suffix}")
                for side in ("old", "new")
                for name, suffix in tracked_cols.items()
            ),
        )
    )


def _versions(bronze_df: DataFrame, key: str, tracked_cols: Sequence[str]) -> DataFrame:
    """Compute each key's versions. With one distinct row per snapshot, a key's window is bounded by the batch count."""
    batch_window = Window.orderBy("batch_id")
    snapshots_df = (
        bronze_df.groupBy("batch_id")
        .agg(F.max("ingestion_date").alias("ingestion_date"))
        .withColumns(
            {
                "_position": F.row_number().over(batch_window),
                "_next": F.lead("batch_id").over(batch_window),
            }
        )
    )
    df = lookup_join(
        bronze_df, materialize(snapshots_df, "snapshots"), *LANDING_COLUMNS, how="inner"
    )
    df = df.select(key, *tracked_cols, "batch_id", "_position", "_next").distinct()

    # Gaps and islands: the running count of snapshots missing the key increases at each gap, starting a new version.
    missing_count = F.col("_position") - F.row_number().over(
        Window.partitionBy(key).orderBy("_position")
    )
    df = number_consecutive_runs(
        df.withColumn("_absences", missing_count),
        key,
        ["_position"],
        [*tracked_cols, "_absences"],
        "version",
    )
    valid_to = F.when(F.count("_next") == F.count("*"), F.max("_next"))
    return df.groupBy(key, "version", *tracked_cols).agg(
        F.min("batch_id").alias("valid_from_batch"),
        valid_to.alias("valid_to_batch"),
        valid_to.isNull().alias("is_current"),
        (F.min("_position") == 1).alias("_from_start"),
    )
