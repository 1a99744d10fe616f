"""Naive Bayes domain classifier for documents, trained and applied with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.session import materialize

# Number of feature hashing buckets. Bounds the size of the broadcast weights table.
BUCKETS = 1 << 16
SMOOTHING = 0.5
# Words are far from independent, so cap the effective word count to avoid overconfident posteriors on mixed texts.
MAX_EVIDENCE_WORDS = 20


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted model holding the ``domains``, their log priors, and a per-domain log ``likelihood`` by ``bucket``."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, domains: Iterable[str]) -> DomainClassifier:
        """Train on the ``text`` and ``domain`` columns of ``examples``, omitting ``domains`` with no training words.

        Rows whose domain is null or not in ``domains`` are ignored.
        """
        examples = examples.select("text", F.col("domain").cast("string")).filter(
            F.col("domain").isin(*domains)
        )
        counts = materialize(
            _explode_word_buckets(examples, "domain")
            .dropna()
            .groupBy("domain", "bucket")
            .count(),
            "domain-words",
        )
        totals = dict(sorted(counts.groupBy("domain").sum("count").collect()))
        priors = {
            domain: total / sum(totals.values()) for domain, total in totals.items()
        }

        def log_likelihood_ratio(domain: str) -> Column:
            """Return the log ratio of in-domain to overall word frequency, smoothed towards 0. Unseen words score 0."""
            domain_count = F.zeroifnull(
                F.sum(F.when(F.col("domain") == domain, F.col("count")))
            )
            return F.log(
                (domain_count / priors[domain] + SMOOTHING)
                / (F.sum("count") + SMOOTHING)
            )

        likelihoods = (
            F.array(*map(log_likelihood_ratio, priors))
            .cast("array<double>")
            .alias("likelihood")
        )
        return cls(
            tuple(priors),
            tuple(map(log, priors.values())),
            counts.groupBy("bucket").agg(likelihoods),
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with its word count (``tokens``) and its ``posterior`` over ``domains``.

        Null or blank text has zero tokens and a posterior equal to the priors. Rows with the same id, including null,
        count as one document. Words are aggregated map-side, so only one narrow row per document is shuffled.
        """
        words = _explode_word_buckets(docs, "doc_id").join(
            F.broadcast(self.weights), "bucket", "left"
        )
        # Use fixed-point likelihoods (scaled by 1e6) so the sum does not depend on row order.
        fixed_point = [
            (F.col("likelihood")[index] * 1e6).cast("long")
            for index in range(len(self.domains))
        ]
        scale = (
            F.least(
                F.lit(1.0), F.try_divide(F.lit(MAX_EVIDENCE_WORDS), F.count("bucket"))
            )
            / 1e6
        )
        logits = [
            prior + scale * F.zeroifnull(F.sum(term))
            for prior, term in zip(self.log_priors, fixed_point)
        ]
        return (
            words.groupBy("doc_id")
            .agg(
                F.count("bucket").alias("tokens"),
                F.array(*logits).cast("array<double>").alias("logits"),
            )
            .withColumn(
                "odds", F.expr("transform(logits, x -> exp(x - array_max(logits)))")
            )
            .withColumn(
                "posterior",
                F.expr(
                    "transform(odds, x -> x / aggregate(odds, 0D, (sum, y) -> sum + y))"
                ),
            )
            .select("doc_id", "tokens", "posterior")
        )


def _explode_word_buckets(df: DataFrame, key: str) -> DataFrame:
    """Explode text into one case-sensitive hash ``bucket`` per word. Null texts and empty tokens get a null bucket."""
    words = df.select(key, F.explode_outer(F.split("text", r"\s")).alias("word"))
    return words.select(
        key,
        F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(BUCKETS))).alias(
            "bucket"
        ),
    )
