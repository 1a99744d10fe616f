"""Select documents using a table of ids, without shuffling the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.llm.columns import deterministic_random, row_as_struct
from latewatch.operators.bloom import KeyBloomFilter

MAX_EXAMPLES = 50_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample training documents and attach ``label_col`` from ``labels``, replacing any existing column of that name.

    At most ``max_examples`` ids are sampled by hash, which keeps them small enough to broadcast. Null ids and null
    labels are dropped. If an id has multiple labels, the maximum is used.
    """
    doc_labels = (
        labels.select("doc_id", label_col)
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
    )
    sampled_labels = doc_labels.orderBy(
        deterministic_random("examples", "doc_id"), "doc_id"
    ).limit(max_examples)
    return docs.drop(label_col).join(F.broadcast(sampled_labels), "doc_id")


def resample_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate or drop the rows of each ``doc_id`` according to its ``copies`` value. Unlisted rows are kept once.

    ``copy_counts`` has one row per id, including null, and is read more than once. A Bloom filter lets rows that are
    kept once bypass the shuffle.
    """
    changed = copy_counts.filter("copies != 1").select("doc_id", "copies")
    bloom_filter = KeyBloomFilter(changed.select("doc_id"))
    candidates = bloom_filter.possible(docs).select(
        F.col("doc_id").alias("id"), row_as_struct(docs).alias("row")
    )
    candidates = candidates.join(changed, F.expr("id <=> doc_id"), "left")
    replicated = candidates.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.expr("int(coalesce(copies, 1))")))
    )
    return bloom_filter.ruled_out(docs).unionByName(replicated.select("row.*"))
