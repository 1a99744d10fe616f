"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory. All stages except
the last return rows of ``documents`` with the schema unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewatch.llm.language import LanguageProfiles
from latewatch.llm.near_duplicates import NearDuplicates
from latewatch.llm.queries import (
    KEEP_LATEST_DEDUP,
    fit_domain_mix,
    packing_layout,
    read_table,
)
from latewatch.session import materialize


def keep_recognised_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that match none of the corpus's labelled languages, including nulls and texts with no letters."""
    return LanguageProfiles.fit(docs).keep_recognised(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Treats null as empty and ignores ASCII case."""
    return KEEP_LATEST_DEDUP.drop(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with a null id are retained."""
    return NearDuplicates().drop(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains to match the target weights. Never upsamples, and keeps all rows if there are no labels."""
    return fit_domain_mix(docs, read_table(spark, sf_dir, "labels"), max_rate=1).apply(
        docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_recognised_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
