"""Appending batches of new rows to a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.operators.joins import matching
from latewatch.sources.tables import Table


class AppendResult(NamedTuple):
    """Result of an append. ``outcome`` is ``appended``, ``skipped`` or ``refused``."""

    outcome: str
    rows_added: int


def append_batch(
    table: Table, df: DataFrame, schema: StructType, key: Sequence[str]
) -> AppendResult:
    """Append a batch, or reject all of it if it would violate the table's primary key.

    An empty batch is skipped. A batch is rejected if it contains a null key, a duplicate key or a key
    already in the table. Columns or types that differ from ``schema`` raise ``ValueError``.
    ``df`` is evaluated more than once, so its contents must not change during the call.
    """
    if dict(df.dtypes) != {
        field.name: field.dataType.simpleString() for field in schema
    }:
        raise ValueError(
            f"batch has columns {df.schema.simpleString()}, but the table has {schema.simpleString()}"
        )

    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
    row_count, distinct_key_count = (
        df.groupBy(*key).count().agg(F.sum("count"), F.count_if(has_key)).first()
    )
    if not row_count:
        return AppendResult("skipped", 0)
    if distinct_key_count != row_count or (
        table.exists() and matching(table.read(), df, *key).count() > 0
    ):
        return AppendResult("refused", 0)
    table.append(df.select(*schema.names))
    return AppendResult("appended", row_count)
