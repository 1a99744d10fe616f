"""Fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.session import create_local_df
from tests.llm.texts import CONFLICTING_COLUMN_NAMES


@pytest.fixture(scope="session")
def docs_of(spark) -> Callable[..., DataFrame]:
    """Factory that builds documents from tuples, adding columns that collide with the operators' internal names."""

    def create_docs(rows: Iterable[tuple], extra_schema: str = "") -> DataFrame:
        docs = create_local_df(
            spark,
            rows,
            f"doc_id long, text string{extra_schema and ', '}{extra_schema}",
        ).coalesce(2)
        return docs.select(
            "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )

    return create_docs
