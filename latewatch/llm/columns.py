"""Column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each use in a lambda."""
    return F.transform(F.array(value), body)[0]


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array from one or more numbers, passing them to Spark in one call instead of one per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def deterministic_random(salt: str, *keys: Column | str) -> Column:
    """Hash ``salt`` and ``keys`` to a pseudorandom number in [0, 1) that is stable across runs and task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *keys), 11) / float(1 << 53)


def split_on_whitespace(text: Column | str) -> Column:
    """Lowercase the text and split it on whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s"), "")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with temporary columns."""
    return F.struct(*("`{}`".format(name.replace("`", "``")) for name in df.columns))
