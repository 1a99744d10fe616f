"""A size-bounded Bloom filter that filters rows by key at scan time, before any shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This setting caps the filter's row count, at two longs per row. The false positive rate is about 1% with five keys
# per word, and about 15% with fifteen.
WORDS_SETTING = "spark.latewatch.keyFilterWords"
DEFAULT_WORDS = 1 << 21
BITS_PER_KEY = 4


class KeyBloomFilter:
    """A blocked Bloom filter over the rows of ``keys_df``, stored as a table of its non-zero 64-bit words.

    It is always broadcast: more keys only raise the false positive rate. The DataFrame to be filtered must have
    key columns with the same names and types. Null is treated as a regular key value.
    """

    def __init__(self, keys_df: DataFrame):
        num_words = int(
            keys_df.sparkSession.conf.get(WORDS_SETTING, str(DEFAULT_WORDS))
        )
        key_hash = F.xxhash64(*keys_df.columns)
        self._word = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
        self._mask = _mask(key_hash)
        self._names = [f"_{name}_{uuid.uuid4().hex[:8]}" for name in ("word", "bits")]
        self._table = (
            keys_df.groupBy(self._word).agg(F.bit_or(self._mask)).toDF(*self._names)
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives."""
        return self._probed(df, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the exact complement of ``possible``: rows that definitely have no matching key."""
        return self._probed(df, "left_anti")

    def _probed(self, df: DataFrame, how: str) -> DataFrame:
        word, bits = map(F.col, self._names)
        might_contain = (word == self._word) & (
            bits.bitwiseAND(self._mask) == self._mask
        )
        return df.join(F.broadcast(self._table), might_contain, how)


def _mask(key_hash: Column) -> Column:
    """Build a bitmask, using each 6-bit group of the hash's low bits as a bit position."""
    mask = F.lit(0).cast("long")
    for group in range(BITS_PER_KEY):
        bit_position = (
            F.shiftrightunsigned(key_hash, 6 * group).bitwiseAND(63).cast("int")
        )
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return mask
