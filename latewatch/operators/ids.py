"""Compact binary encoding of ids, for use within a job that shuffles them several times.

Ids make up most of the shuffled bytes, and shuffle compression does not shrink hex strings. Packing is lossless for any
string, and two packed ids are equal if and only if the original strings are. Sort order is not preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("order_id", "customer_id", "seller_id", "product_id")

# The first byte tags the encoding: 0x00 for packed pairs of lower-case hex digits, 0x01 for any other string, stored as is.
_PACK_ID_SQL = "if(octet_length({0}) % 2 = 1 OR {0} RLIKE '[^0-9a-f]', X'01' || binary({0}), X'00' || unhex({0}))"
_UNPACK_ID_SQL = (
    "if(substr({0}, 1, 1) = X'01', string(substr({0}, 2)), lower(hex(substr({0}, 2))))"
)


def pack_ids(df: DataFrame) -> DataFrame:
    """Encode any ``ID_COLUMNS`` present as binary values usable as join and grouping keys."""
    return _convert_ids(df, _PACK_ID_SQL)


def unpack_ids(df: DataFrame) -> DataFrame:
    """Decode packed ids back to their original strings."""
    return _convert_ids(df, _UNPACK_ID_SQL)


def _convert_ids(df: DataFrame, sql_template: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(sql_template.format(name))
            for name in ID_COLUMNS
            if name in df.columns
        }
    )
