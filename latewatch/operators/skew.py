"""Hot key detection and salting for skewed joins.

Adaptive query execution (AQE) splits a skewed partition at no extra cost, but only if it detects the skew.
Above 2,000 partitions a shuffle reports average block sizes by default, so a key with a third of all rows
still goes to one task. Hot keys are salted in sessions of that size, and in those without AQE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.session import materialize

SALT = "_salt"

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_PART = 1_000_000
SAMPLED_SHARE = 1e-4
# Keys count as evenly distributed if none has more than this fraction of ROWS_PER_PART rows.
SKEW_SHARE_THRESHOLD = 0.03

# Caps the broadcast list of hot keys. Any further hot keys are joined unsalted, with the same result.
MAX_HOT_KEYS = 100_000


class HotKeys:
    """The hot keys of a table, sampled lazily on first use in one pass over the key columns."""

    def __init__(self, table: DataFrame):
        self.table = table
        self._found: dict[tuple[str, ...], DataFrame | None] = {}

    def parts(self, *keys: str) -> DataFrame | None:
        """Return the hot values of ``keys`` with their salt bucket count in ``_parts``, or ``None`` if there are none."""
        if keys not in self._found:
            self._found[keys] = self._sample(keys)
        return self._found[keys]

    def are_even(self, *keys: str) -> bool:
        """Return whether all values of ``keys`` are far enough below the hot key threshold to need no skew handling."""
        key_counts = (
            self.table.select(*keys)
            .sample(SAMPLED_SHARE, seed=1)
            .groupBy(*keys)
            .count()
        )
        return key_counts.filter(
            F.col("count") > SAMPLED_SHARE * ROWS_PER_PART * SKEW_SHARE_THRESHOLD
        ).isEmpty()

    def _sample(self, keys: Sequence[str]) -> DataFrame | None:
        num_salts = (
            F.ceil(F.count("*") / (SAMPLED_SHARE * ROWS_PER_PART))
            .cast("int")
            .alias("_parts")
        )
        salt_counts = (
            self.table.select(*keys)
            .sample(SAMPLED_SHARE, seed=1)
            .groupBy(*keys)
            .agg(num_salts)
        )
        hot = materialize(
            salt_counts.filter("_parts > 1")
            .orderBy(F.desc("_parts"))
            .limit(MAX_HOT_KEYS),
            "hot-keys",
        )
        return None if hot.isEmpty() else hot


def supports_adaptive_skew_join(spark: SparkSession) -> bool:
    """Return whether AQE skew joins are enabled and shuffles have few enough partitions to report every block's size."""
    get_conf = spark.conf.get
    is_enabled = all(
        get_conf(f"spark.sql.adaptive.{name}").lower() == "true"
        for name in ("enabled", "skewJoin.enabled")
    )
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))
    return is_enabled and num_partitions <= int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )


def salt_hot_keys(
    rows: DataFrame, dimension: DataFrame, hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of a hot key, and replicate the key's dimension row for every salt value.

    The salt is derived from the partition id, so a retried task sends its rows to the same shuffle partitions.
    """
    keys = hot.drop("_parts").columns
    aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    hot = F.broadcast(hot.withColumnsRenamed(aliases))

    num_salts = F.coalesce("_parts", F.lit(1))
    salts = (
        F.pmod(F.spark_partition_id(), num_salts),
        F.explode(F.sequence(F.lit(0), num_salts - 1)),
    )
    return tuple(
        df.join(hot, join_condition, "left").select(*df.columns, salt.alias(SALT))
        for df, salt in zip((rows, dimension), salts, strict=True)
    )
