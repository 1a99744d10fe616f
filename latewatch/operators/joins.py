"""Joins and unions shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.operators.bloom import KeyBloomFilter
from latewatch.operators.skew import (
    SALT,
    HotKeys,
    salt_hot_keys,
    supports_adaptive_skew_join,
)

# Spark splits a skewed join only if both sides come directly from the join's own shuffle and no downstream step relies on
# that partitioning. A plain equi-join does not qualify when the dimension is aggregated on the join key, or a groupBy on
# that key follows. A null-safe join shuffles on derived expressions, so it always qualifies.
_NULL_SAFE_EQUALITY = "<=>"


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a dimension with one row per key, spreading hot keys across tasks.

    Spark broadcasts the dimension if it is small enough, and otherwise splits the skewed partitions
    it detects. In sessions where it cannot detect skew, ``hot`` samples the source table of ``df``
    and its hot keys are salted. If there are none, a plain equi-join is used, which can share its
    shuffle with adjacent steps.
    """
    if hot is None or supports_adaptive_skew_join(df.sparkSession):
        return _join_dimension(df, dimension, keys, how, _NULL_SAFE_EQUALITY)
    if (salt_counts := hot.parts(*keys)) is None:
        return _join_dimension(df, dimension, keys, how, "=")
    return _join_dimension(
        *salt_hot_keys(df, dimension, salt_counts), (*keys, SALT), how, "="
    ).drop(SALT)


def copartitioned_lookup_join(
    df: DataFrame, dimension: DataFrame, *keys: str, how: str = "left", hot: HotKeys
) -> DataFrame:
    """Run ``lookup_join`` on a dimension already partitioned by ``keys``, avoiding a reshuffle if they are not skewed."""
    if supports_adaptive_skew_join(df.sparkSession) and hot.are_even(*keys):
        return _join_dimension(df, dimension, keys, how, "=")
    return lookup_join(df, dimension, *keys, how=how, hot=hot)


def range_partitioned_lookup_join(
    df: DataFrame, dimension: DataFrame, *keys: str, hot: HotKeys
) -> DataFrame:
    """Perform a left lookup join whose output is range-partitioned by ``keys``. Hot keys are salted.

    The result can be written by its first key in few files, without the second shuffle a regular join would need.
    """
    value_cols = [name for name in dimension.columns if name not in keys]
    output_cols = [*df.columns, *value_cols]
    lookup_df = dimension.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    if (salt_counts := hot.parts(*keys)) is not None:
        (df, lookup_df), keys = salt_hot_keys(df, lookup_df, salt_counts), (*keys, SALT)
    combined_df = df.withColumn("_is_row", F.lit(True)).unionByName(
        lookup_df, allowMissingColumns=True
    )
    lookup_values = {
        name: F.first(name, ignorenulls=True).over(Window.partitionBy(*keys))
        for name in value_cols
    }
    return (
        combined_df.repartitionByRange(*keys)
        .withColumns(lookup_values)
        .filter("_is_row")
        .select(*output_cols)
    )


def _join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str, equality_op: str
) -> DataFrame:
    """Join after dropping the dimension's null keys, so that ``=`` and ``<=>`` match the same rows."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    lookup_df = dimension.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ).withColumnsRenamed(aliases)
    join_condition = F.expr(
        " AND ".join(f"{key} {equality_op} {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df, join_condition, how).drop(*aliases.values())


def matching(df: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key occurs in ``batch``. Shuffle size scales with ``batch``, not with ``df``."""
    candidates = prefilter_by_keys(df, batch, *keys)
    return lookup_join(
        candidates, batch.select(*keys), *keys, how="left_semi", hot=HotKeys(candidates)
    )


def prefilter_by_keys(df: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Bloom-filter a large table by the batch's keys at scan time, ahead of an exact join. May keep false positives."""
    return _build_key_filter(batch, df, keys).possible(df)


def split_by_keys(
    df: DataFrame, batch: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that ``prefilter_by_keys`` keeps and the rest, which cannot match and need no join."""
    key_filter = _build_key_filter(batch, df, keys)
    return key_filter.possible(df), key_filter.ruled_out(df)


def _build_key_filter(
    batch: DataFrame, df: DataFrame, keys: Sequence[str]
) -> KeyBloomFilter:
    return KeyBloomFilter(
        batch.select(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    )


def semi_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Return the parents that have at least one child. Child keys are deduplicated before the shuffle."""
    return parents.join(children.select(key).distinct(), key, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a report has totals even for empty input. Column aggregates ignore it."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )
