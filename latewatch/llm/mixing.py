"""Resample a corpus to target domain weights using soft domain memberships.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` contributes an expected ``r t p`` tokens to the
domains. Rates are fitted by projected gradient descent on the squared error between these totals and the targets. Each
step adds ``p · s`` to the rate, for a small shared vector ``s``, and clips the result. A rate therefore depends only on
the posterior and the step history, and each iteration is one aggregation over a narrow table using Spark built-ins.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.columns import constant_array, deterministic_random
from latewatch.llm.domains import DomainClassifier
from latewatch.llm.selection import resample_documents
from latewatch.session import materialize

log = logging.getLogger(__name__)

# Fraction of the scarcest domain's capacity used by the default budget. With soft memberships, sampling all of it would
# also pull in tokens from other domains.
_HEADROOM = 0.95
# Ridge regularization keeps steps finite when the classifier cannot distinguish two domains.
_RIDGE = 0.01


class FittedMixture(NamedTuple):
    """Fitted sampling rates, with the target and expected token counts per domain.

    ``rates`` has one row per document: ``doc_id``, ``tokens``, ``posterior`` (a map keyed by domain), ``rate`` and
    ``copies``. ``copies`` is the rate after unbiased stochastic rounding, based on a hash of the id.
    """

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row according to its document's ``copies``, preserving all columns."""
        return resample_documents(docs, self.rates)


@dataclass(frozen=True)
class Mixture:
    """Target domain ``weights``, with a total token ``budget`` and at most ``max_rate`` copies per document.

    The budget defaults to the corpus size, reduced if the scarcest domain cannot reach its target at ``max_rate``.
    Weights are normalized over the domains known to the classifier. If none of those has a weight, or there are no
    tokens, every rate is 1. If the targets cannot be met within ``tolerance`` (a fraction of the budget), the closest
    rates are used and a warning is logged.

    Null or blank texts have no tokens, and their rate is based on the priors. Rows with the same id, including a null
    id, are treated as one document with one rate. Empty input produces no rates.
    """

    weights: Mapping[str, float]
    max_rate: float = 4.0
    budget: float | None = None
    tolerance: float = 1e-4
    max_rounds: int = 60

    def __post_init__(self):
        if min(self.weights.values(), default=-1) < 0 or self.max_rate <= 0:
            raise ValueError(
                "a mixture needs weights, none of them negative, and a max_rate above 0"
            )

    def fit(self, docs: DataFrame, classifier: DomainClassifier) -> FittedMixture:
        """Classify each document and fit its sampling rate."""
        return self.fit_rates(
            materialize(classifier.memberships(docs), "memberships"), classifier.domains
        )

    def fit_rates(
        self, memberships: DataFrame, domains: Sequence[str]
    ) -> FittedMixture:
        """Fit rates from materialized rows of ``doc_id``, ``tokens`` and ``posterior`` (ordered like ``domains``)."""
        weights = np.array([self.weights.get(domain, 0.0) for domain in domains])
        overlaps = _domain_overlap_matrix(memberships, len(domains))
        rate, targets, expected = F.lit(1.0), overlaps.sum(axis=1), overlaps.sum(axis=1)
        if weights.any() and overlaps.any():
            targets = self._targets(weights / weights.sum(), overlaps.sum(axis=1))
            rate, expected = self._descend(memberships, overlaps, targets)

        posterior = F.map_from_arrays(
            F.lit(list(domains)).cast("array<string>"), "posterior"
        ).alias("posterior")
        rates = memberships.withColumn("rate", rate).select(
            "doc_id", "tokens", posterior, "rate"
        )
        rates = rates.withColumn(
            "copies", F.floor(F.col("rate") + deterministic_random("mixing", "doc_id"))
        )
        return FittedMixture(
            rates,
            *(
                dict(zip(domains, totals.tolist(), strict=True))
                for totals in (targets, expected)
            ),
        )

    def _targets(
        self, proportions: np.ndarray, available_tokens: np.ndarray
    ) -> np.ndarray:
        if self.budget is not None:
            return proportions * self.budget
        max_budget = (
            _HEADROOM
            * self.max_rate
            * (available_tokens[proportions > 0] / proportions[proportions > 0]).min()
        )
        return proportions * min(available_tokens.sum(), max_budget)

    def _descend(
        self, memberships: DataFrame, overlaps: np.ndarray, targets: np.ndarray
    ) -> tuple[Column, np.ndarray]:
        """Run projected gradient descent, returning the rate expression and expected tokens per domain.

        Preconditioning with the inverse overlap matrix makes a step size of 1 safe, so only clipping slows convergence.
        """
        available_tokens = overlaps.sum(axis=1)
        preconditioner = np.linalg.pinv(
            overlaps + _RIDGE * np.diag(available_tokens), hermitian=True
        )
        initial_rate = min(self.max_rate, targets.sum() / available_tokens.sum())
        max_error = self.tolerance * targets.sum()
        rate = F.lit(float(initial_rate))
        expected = initial_rate * available_tokens
        steps = []
        while np.abs(targets - expected).max() > max_error:
            steps.append((preconditioner @ (targets - expected)).round(9))
            rate = self._replayed(initial_rate, steps)
            previous = expected
            expected = _expected_domain_tokens(
                memberships.withColumn("rate", rate), len(targets)
            )
            if (
                len(steps) == self.max_rounds
                or np.abs(expected - previous).max() <= max_error / 20
            ):
                log.warning(
                    "the mix misses its targets by up to %.0f tokens",
                    np.abs(targets - expected).max(),
                )
                break
        return rate, expected

    def _replayed(self, initial_rate: float, steps: Sequence[np.ndarray]) -> Column:
        def apply_step(rate: Column, step: Column) -> Column:
            delta = sum(F.col("posterior")[i] * step[i] for i in range(len(steps[0])))
            return F.least(
                F.greatest(rate + delta, F.lit(0.0)), F.lit(float(self.max_rate))
            )

        return F.aggregate(
            F.array(*(constant_array(step, "double") for step in steps)),
            F.lit(float(initial_rate)),
            apply_step,
        )


def _domain_overlap_matrix(memberships: DataFrame, num_domains: int) -> np.ndarray:
    """Return the sum of ``tokens · p pᵀ`` over all documents. Each row sums to that domain's token count."""
    sum_exprs = [f"sum(tokens * share * posterior[{i}])" for i in range(num_domains)]
    by_domain = memberships.select(
        "tokens", "posterior", F.posexplode("posterior").alias("place", "share")
    )
    overlaps = np.zeros((num_domains, num_domains))
    for i, row in (
        by_domain.groupBy("place").agg(F.array(*map(F.expr, sum_exprs))).collect()
    ):
        overlaps[i] = row
    return overlaps


def _expected_domain_tokens(rates: DataFrame, num_domains: int) -> np.ndarray:
    return np.array(
        rates.selectExpr(
            *(f"sum(rate * tokens * posterior[{i}])" for i in range(num_domains))
        ).first()
    )
