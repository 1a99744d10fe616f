"""Score text toxicity with a lexicon learned from labelled documents.

Spark computes each word's document frequency in toxic and clean examples. Words that occur almost only in toxic ones
become lexicon terms. Fuzzy matches of a term are weighted by their own counts, so "closer" is not mistaken for
"loser". A logistic regression, fitted on out-of-fold scores, then maps a text's abuse score to a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.abuse import WEIGHT_BY_EDITS, Lexicon, split_words
from latewatch.llm.batches import map_texts, prepare_workers, iter_slices, sanitize_text
from latewatch.llm.fingerprints import BottomK
from latewatch.llm.lexicon_trie import MAX_TERM_LENGTH, NO_MATCH, LexiconTrie
from latewatch.session import materialize

# Model size limits: keep the terms with the highest log odds and their most frequent fuzzy matches.
MAX_TERMS = 5_000
MAX_CANDIDATE_WORDS = 100_000

FOLDS = 4
# Prior probability that a word is abusive, and the fraction of documents containing such a word that are toxic.
TERM_PRIOR, TERM_PRECISION = 1e-3, 0.9

# Prior coefficients for the intercept, sqrt(abuse) and sqrt(abuse per 100 words). Training updates them from here.
_PRIOR_COEFFICIENTS = np.array([-4.0, 1.0, 3.0])
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    curve: np.ndarray

    @classmethod
    def of_terms(cls, terms: Iterable[str]) -> ToxicityModel:
        """Build a model from a word list alone, for use when no labels are available."""
        return cls(Lexicon({term.lower() for term in terms}), _PRIOR_COEFFICIENTS)

    @classmethod
    def fit(cls, examples: DataFrame, seed_terms: Iterable[str] = ()) -> ToxicityModel:
        """Fit on ``text`` and ``toxic`` (0 or 1) of a bounded sample, e.g. from ``sample_labelled_examples``.

        Collects three numbers per example to the driver. Rows with a null label are dropped. Texts are deduplicated
        by minimum shingle hash and label, so that rare words in a heavily duplicated text do not become terms.
        ``seed_terms`` are always included. Unless both classes are present, the model uses only the seed terms.
        """
        prepare_workers()
        seeds = {term.lower() for term in seed_terms}
        examples = examples.select(
            sanitize_text("text").alias("text"), F.expr("int(toxic > 0) AS toxic")
        ).dropna()
        sketch = BottomK(k=1).sketch("text").alias("sketch")
        examples = examples.groupBy(sketch, "toxic").agg(F.min("text").alias("text"))
        fold = F.pmod(F.xxhash64("sketch"), F.lit(FOLDS)).alias("fold")
        examples = materialize(
            examples.select("text", "toxic", fold), "toxicity-examples"
        )

        counts = _word_counts(examples)
        toxic_total, clean_total = counts.agg(
            F.sum(_sum_over_folds("toxic")), F.sum(_sum_over_folds("clean"))
        ).first()
        if not toxic_total or not clean_total:
            return cls.of_terms(seeds)
        word_log_odds = _WordLogOdds(
            min(toxic_total / (toxic_total + clean_total), TERM_PRECISION - 0.2)
        )
        *fold_lexicons, lexicon = word_log_odds.lexicons(counts, seeds)

        scored = examples.mapInArrow(
            partial(_score_out_of_fold, fold_lexicons),
            "abuse double, words long, toxic int",
        ).toArrow()
        abuse_scores, word_counts, labels = (
            column.to_numpy() for column in scored.columns
        )
        return cls(
            lexicon,
            _fit_logistic_regression(
                _build_features(abuse_scores, word_counts), labels
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty texts are scored as having no abuse."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _build_features(*self.lexicon.measure(texts)) @ self.curve
                ).round(9)
            )

        return map_texts(score_batch, text, "double")


class _WordLogOdds:
    """Log odds that a word is abusive, versus occurring in toxic texts at the same rate as the average word."""

    def __init__(self, toxic_rate: float):
        self.per_toxic = log(TERM_PRECISION / toxic_rate)
        self.per_clean = log((1 - TERM_PRECISION) / (1 - toxic_rate))

    def of(self, n_toxic, n_clean, prior=TERM_PRIOR):
        return (
            n_toxic * self.per_toxic
            + n_clean * self.per_clean
            + np.log(prior / (1 - prior))
        )

    def lexicons(self, counts: DataFrame, seeds: set[str]) -> list[Lexicon]:
        """Build one lexicon per held-out fold, followed by one trained on all examples."""
        n_toxic, n_clean = _sum_over_folds("toxic"), _sum_over_folds("clean")
        fold_log_odds = [
            self.of(n_toxic - F.col("toxic")[fold], n_clean - F.col("clean")[fold])
            for fold in range(FOLDS)
        ]
        max_log_odds = F.greatest(self.of(n_toxic, n_clean), *fold_log_odds)
        terms = (
            counts.filter(max_log_odds > 0)
            .orderBy(max_log_odds.desc(), "word")
            .limit(MAX_TERMS)
            .select("word")
        )
        terms = {row.word for row in terms.collect()}

        trie = LexiconTrie(terms | seeds)
        edits = map_texts(
            lambda words: pa.array(trie.edits_despite_disguise(words.to_pylist())),
            "word",
            "long",
        )
        matches = counts.withColumn("edits", edits).filter(F.col("edits") != NO_MATCH)
        matches = (
            matches.orderBy(F.sign("edits"), F.desc(n_toxic + n_clean), "word")
            .limit(MAX_CANDIDATE_WORDS)
            .toArrow()
        )
        words = matches["word"].to_pylist()
        n_toxic, n_clean = (
            np.array(matches[name].to_pylist()).reshape(-1, FOLDS)
            for name in ("toxic", "clean")
        )
        return [
            self._lexicon(words, n_toxic @ mask, n_clean @ mask, terms, seeds)
            for mask in 1 - np.eye(FOLDS + 1, FOLDS)
        ]

    def _lexicon(
        self,
        words: list[str],
        n_toxic: np.ndarray,
        n_clean: np.ndarray,
        candidate_terms: set[str],
        seeds: set[str],
    ) -> Lexicon:
        terms = seeds | candidate_terms.intersection(
            words[i] for i in np.flatnonzero(self.of(n_toxic, n_clean) > 0)
        )
        edits = LexiconTrie(terms).edits_despite_disguise(words)
        match_indices = np.flatnonzero((edits != NO_MATCH) & (n_toxic + n_clean > 0))
        priors = np.minimum(WEIGHT_BY_EDITS, TERM_PRECISION)[edits[match_indices]]
        weights = _sigmoid(
            self.of(n_toxic[match_indices], n_clean[match_indices], priors)
        ).round(2)
        word_weights = {
            words[i]: weight
            for i, weight in zip(match_indices, weights.tolist(), strict=True)
        }
        return Lexicon(terms, word_weights | dict.fromkeys(seeds, 1.0))


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples containing each word, as arrays indexed by fold."""
    count_cols = [
        f"{label}{fold}" for label in ("clean", "toxic") for fold in range(FOLDS)
    ]

    def count_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            words = split_words(chunk["text"])
            word_doc_keys = np.sort(
                words.numbers.astype(np.int64) * len(chunk) + words.owners
            )
            word_ids, doc_indices = np.divmod(
                word_doc_keys[np.diff(word_doc_keys, prepend=-1) > 0], len(chunk)
            )
            col_indices = (
                chunk["toxic"].to_numpy() * FOLDS + chunk["fold"].to_numpy()
            )[doc_indices]
            counts = np.bincount(
                col_indices * len(words.distinct) + word_ids,
                minlength=len(count_cols) * len(words.distinct),
            )
            columns = [
                pa.array(words.distinct, pa.string()),
                *counts.reshape(len(count_cols), len(words.distinct)),
            ]
            yield pa.record_batch(columns, ["word", *count_cols])

    partial_counts = examples.mapInArrow(
        count_slices,
        ", ".join(["word string", *(f"{name} long" for name in count_cols)]),
    )
    sums = [F.sum(name) for name in count_cols]
    by_word = partial_counts.filter(F.length("word") <= MAX_TERM_LENGTH).groupBy("word")
    return materialize(
        by_word.agg(
            F.array(sums[:FOLDS]).alias("clean"), F.array(sums[FOLDS:]).alias("toxic")
        ),
        "words",
    )


def _sum_over_folds(label: str) -> Column:
    return sum(F.col(label)[fold] for fold in range(FOLDS))


def _score_out_of_fold(
    lexicons: Sequence[Lexicon], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            held_out = batch.filter(batch["fold"].to_numpy() == fold)
            for rows in iter_slices(held_out["text"]):
                abuse_scores, word_counts = lexicon.measure(held_out["text"][rows])
                yield pa.record_batch(
                    {
                        "abuse": abuse_scores,
                        "words": word_counts,
                        "toxic": held_out["toxic"][rows],
                    }
                )


def _build_features(abuse_scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(abuse_scores)),
            np.sqrt(abuse_scores),
            np.sqrt(100 * abuse_scores / (word_counts + 100)),
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, iterations: int = 100
) -> np.ndarray:
    """Fit a logistic regression using clipped Newton steps, with L2 regularization towards the prior coefficients."""
    coefficients = _PRIOR_COEFFICIENTS
    for _ in range(iterations):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return coefficients.round(6)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
