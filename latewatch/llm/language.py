"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each character maps to a random bipolar vector. A trigram vector binds its character vectors, each rotated by position.
Trigram vectors are summed into a text vector, and text vectors into a language prototype. Texts are classified by
cosine similarity to the prototypes. Character vectors are hashed from code points, so any script works without a
lookup table.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.batches import (
    map_texts,
    lengths_to_offsets,
    offsets_to_row_indices,
    prepare_workers,
    splitmix64,
    iter_slices,
    sanitize_text,
)
from latewatch.llm.columns import deterministic_random
from latewatch.session import create_local_df

UNDETERMINED = "und"
DIMENSIONS = 2048
EXAMPLES_PER_LANGUAGE = 5000
# Unrelated vectors have a cosine similarity of about ±1 / sqrt(DIMENSIONS). The threshold is over four times that.
MIN_SCORE = 0.1
# Prototypes are serialized with every task. This limit exceeds the number of real languages and caps them at 64 MB.
MAX_LANGUAGES = 8192

_TEXT_BATCH_SIZE = 256
_TRIGRAM_BATCH_SIZE = 2048
_CODE_POINT_BITS = 21
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Alphabetically sorted languages and their L2-normalized prototype vectors."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        examples_per_language: int = EXAMPLES_PER_LANGUAGE,
        dimensions: int = DIMENSIONS,
    ) -> LanguageProfiles:
        """Fit profiles from the ``text`` and ``lang`` columns, ignoring rows with no language or no letters.

        Languages with more than ``examples_per_language`` rows are downsampled by row hash to roughly that size.
        Each task emits one partial sum per language.
        """
        if dimensions % 64 or dimensions < 192:
            raise ValueError("dimensions must be a multiple of 64, and at least 192")
        prepare_workers()
        labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).filter(
            "lang IS NOT NULL"
        )
        lang_counts = (
            labelled.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has more than {MAX_LANGUAGES} values, so it cannot hold languages"
            )
        with_counts = labelled.join(
            F.broadcast(
                create_local_df(
                    docs.sparkSession, lang_counts, "lang string, size long"
                )
            ),
            "lang",
        )
        examples = with_counts.filter(
            deterministic_random("language", "doc_id", "text") * F.col("size")
            < examples_per_language
        )

        examples = examples.select("lang", sanitize_text("text").alias("text"))
        partial_sums = examples.mapInArrow(
            partial(_sum_vectors_by_language, dimensions),
            "lang string, place long, value double",
        )
        sums = (
            partial_sums.groupBy("lang", "place")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        sums = sums.sort_by([("lang", "ascending"), ("place", "ascending")])
        prototypes = _l2_normalize(
            sums["value"].to_numpy().reshape(-1, dimensions)
        ).astype(np.float32)
        return cls(tuple(sums["lang"].unique().to_pylist()), prototypes)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` and its ``score``, the full text's cosine similarity floored at 0.

        Returns ``und`` with score 0 if the text is null or has no letters, or if no languages were fitted. Ties are
        broken alphabetically.
        """
        return map_texts(
            self._nearest, text, "lang string, score double", _TEXT_BATCH_SIZE
        )

    def keep_recognised(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows whose ``text`` scores above ``min_score`` for a fitted language, without a shuffle.

        If no languages were fitted, falls back to keeping every text that contains a letter.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        return docs.filter(self.predict("text")["score"] > min_score)

    def _nearest(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = text_vectors(texts, self.prototypes.shape[1])
            is_nonzero = vectors.any(axis=1)
            similarities = vectors[is_nonzero] @ self.prototypes.T
            languages[is_nonzero] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[is_nonzero] = similarities.max(axis=1).clip(0, 1).round(6)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def text_vectors(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return one L2-normalized vector per text, or a zero vector for a text with no letters.

    Trigrams are weighted by the rounded square root of their frequency so that repeated words do not dominate. The
    sums are integer-valued, so the result does not depend on how texts are batched.
    """
    row_indices, trigrams = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    unique_trigrams = encoded.dictionary.to_numpy()
    pair_keys, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + row_indices,
        return_counts=True,
    )

    sums = np.zeros((len(texts), dimensions))
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        vectors = trigram_vectors(
            unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE], dimensions
        )
        low, high = np.searchsorted(
            pair_keys, [start * len(texts), (start + len(vectors)) * len(texts)]
        )
        weights = np.zeros((len(vectors), len(texts)), np.float32)
        weights.flat[pair_keys[low:high] - start * len(texts)] = np.sqrt(
            counts[low:high]
        ).round()
        sums += weights.T @ vectors
    sums[~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)] = 0
    return _l2_normalize(sums)


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode packed trigrams as bipolar vectors. Signs are bit-packed, so binding is XOR and rotation is by 64-bit word."""
    word_salts = np.arange(dimensions // 64, dtype=np.uint64) << np.uint64(
        _CODE_POINT_BITS
    )
    sign_bits = np.zeros((len(trigrams), len(word_salts)), "<u8")
    for position in range(3):
        code_points = (trigrams >> np.uint64(position * _CODE_POINT_BITS)) & np.uint64(
            (1 << _CODE_POINT_BITS) - 1
        )
        sign_bits ^= np.roll(
            splitmix64(code_points[:, None] | word_salts), position, axis=1
        )
    return (
        1 - 2 * np.unpackbits(sign_bits.view(np.uint8), axis=1).view(np.int8)
    ).astype(np.float32)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and packed trigrams. Texts are space-padded, and runs of non-letters collapse to one space."""
    padded = [f" {unicodedata.normalize('NFC', text)} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = _case_folding_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    code_points = code_points[keep_indices].astype(np.uint64)
    row_indices = offsets_to_row_indices(np.searchsorted(keep_indices, offsets))

    shift = np.uint64(_CODE_POINT_BITS)
    trigrams = (
        ((code_points[:-2] << shift) | code_points[1:-1]) << shift
    ) | code_points[2:]
    is_within_text = row_indices[:-2] == row_indices[2:]
    return row_indices[2:][is_within_text], trigrams[is_within_text]


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
            for c in characters
        ),
        "<u4",
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _sum_vectors_by_language(
    dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(dimensions))
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _TEXT_BATCH_SIZE):
            vectors = text_vectors(batch["text"][row_slice], dimensions)
            for language, vector in zip(
                batch["lang"][row_slice].to_pylist(), vectors, strict=True
            ):
                sums[language] += vector
    for language, total in sums.items():
        if total.any():
            yield pa.record_batch(
                {
                    "lang": [language] * dimensions,
                    "place": np.arange(dimensions),
                    "value": total,
                }
            )
