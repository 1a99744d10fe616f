"""Validate customer and seller states against the state of their zip prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.operators.joins import lookup_join, union_all
from latewatch.schemas import ZIP, Tables
from latewatch.session import materialize

# To be assigned to a zip prefix, a state needs a strict majority of its geolocation rows and at least this many.
MIN_VOTES = 3


def zip_states(geolocation: DataFrame) -> DataFrame:
    """Return the majority state for each zip prefix, ignoring case and surrounding spaces."""
    state_counts = (
        geolocation.select(
            F.col(f"geolocation_{ZIP}").alias(ZIP),
            _normalize_state("geolocation_state").alias("state"),
        )
        .dropna()
        .groupBy(ZIP, "state")
        .count()
    )
    has_majority = (F.max("count") * 2 > F.sum("count")) & (F.max("count") >= MIN_VOTES)
    return (
        state_counts.groupBy(ZIP)
        .agg(F.when(has_majority, F.max_by("state", "count")).alias("zip_state"))
        .dropna()
    )


def state_corrections(tables: Tables) -> DataFrame:
    """Return customers and sellers with an incorrect state, along with the suggested state and a reason.

    Reports use states as stored, so each of these rows is grouped under a wrong or spurious state.
    The ``reason`` is ``missing``, ``spelling`` if only case or spacing differs, or ``other_state``.
    """
    addresses = union_all(
        tables[f"{role}s"]
        .select(F.lit(role), f"{role}_id", f"{role}_{ZIP}", f"{role}_state")
        .toDF("role", "id", ZIP, "stored_state")
        for role in ("customer", "seller")
    )
    normalized = _normalize_state("stored_state")
    suggested = F.coalesce("zip_state", normalized)
    reason = (
        F.when(normalized.isNull(), "missing")
        .when(normalized == suggested, "spelling")
        .otherwise("other_state")
    )
    return (
        lookup_join(
            addresses, materialize(zip_states(tables["geolocation"]), "zip-states"), ZIP
        )
        .filter(suggested.isNotNull() & ~suggested.eqNullSafe(F.col("stored_state")))
        .select(
            *addresses.columns,
            suggested.alias("suggested_state"),
            reason.alias("reason"),
        )
    )


def _normalize_state(column: str) -> Column:
    return F.expr(f"nullif(upper(trim({column})), '')")
