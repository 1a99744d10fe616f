"""Lexicon-based abuse scoring, with fuzzy matching of obfuscated spellings and context-dependent weights."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latewatch.llm.batches import (
    to_binary_array,
    flatten_to_numpy,
    offsets_to_row_indices,
)
from latewatch.llm.lexicon_trie import INVISIBLE_CHARS, NO_MATCH, LexiconTrie

# Default weight for a word not seen in training, indexed by its edit distance from a lexicon term.
WEIGHT_BY_EDITS = (1.0, 0.7, 0.35)

WINDOW_WORDS = 4
WINDOW_CHARS = 120
# Weight multipliers for terms that are quoted, reported or negated, or directed at the reader.
QUOTED, REPORTED, AIMED = 0.25, 0.4, 1.5

# Context cue words in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "called calling never not phrase quote quoted said says slur term word wrote"
    " nannte sagte schrieb wort zitat appelé citation écrit mot traité cita dijo escribió llamó palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dein dich dir toi tu vous eres tú usted".split()
)

_OBFUSCATION_SYMBOLS = [ord(symbol) for symbol in "*@$!"]
_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_WORD = re.compile(r"\w+")
_QUOTE_OPENED = re.compile(r"""(?:[“„«‘]|(?<![\w.,!?])["'](?=\w|$))[^"“”«»\n]*$""")
_QUOTE_CLOSED = re.compile(r"""[^"„«\n]*?(?:[“”»]|(?<!\s)["'’](?!\w))""")


class TokenizedTexts(NamedTuple):
    """Lowercase tokens for a batch of texts. ``spans`` are code point offsets into the concatenated text ``joined``."""

    distinct: list[str]
    numbers: np.ndarray
    owners: np.ndarray
    spans: np.ndarray
    joined: str


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into alphanumeric runs, allowing a single obfuscation symbol between word characters."""
    terminated_texts = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", "\n"
    )
    data, offsets = flatten_to_numpy(terminated_texts)
    joined = data.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    in_word = _word_character_mask().take(code_points)
    in_word[1:-1] |= (
        np.isin(code_points[1:-1], _OBFUSCATION_SYMBOLS) & in_word[:-2] & in_word[2:]
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))

    byte_boundaries = np.flatnonzero((data & 0xC0) != 0x80)[boundaries]
    words_and_separators = to_binary_array(data, np.append(byte_boundaries, len(data)))
    words = words_and_separators.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    vocabulary = (
        words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    )
    row_indices = offsets_to_row_indices(np.searchsorted(byte_boundaries[::2], offsets))
    return TokenizedTexts(
        vocabulary,
        words.indices.to_numpy(),
        row_indices,
        boundaries.reshape(-1, 2),
        joined,
    )


class Lexicon:
    """Abusive ``terms``, with ``weights`` for known exact or fuzzy matches: about 1 if abusive, 0 if benign."""

    def __init__(
        self, terms: Iterable[str], weights: Mapping[str, float] | None = None
    ):
        self.terms = sorted(terms)
        self.weights = dict(weights or {})
        self.trie = LexiconTrie(self.terms)

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's abuse score (the sum of its context-adjusted word weights) and word count."""
        tokens = split_words(texts)
        edit_distances = self.trie.edits_despite_disguise(tokens.distinct)
        weights = np.zeros(len(edit_distances))
        for word_id in np.flatnonzero(edit_distances != NO_MATCH):
            weights[word_id] = self.weights.get(
                tokens.distinct[word_id], WEIGHT_BY_EDITS[edit_distances[word_id]]
            )

        matches = np.flatnonzero((weights > 0)[tokens.numbers])
        context_factors = [
            context_factor(tokens.joined, start, end)
            for start, end in tokens.spans[matches].tolist()
        ]
        scores = np.bincount(
            tokens.owners[matches],
            weights[tokens.numbers[matches]] * context_factors,
            len(texts),
        )
        return scores.astype(np.float64), np.bincount(
            tokens.owners, minlength=len(texts)
        )


def context_factor(text: str, start: int, end: int) -> float:
    """Return a term's use/mention weight multiplier, based on quotes on its line and nearby words in its sentence."""
    before = text[max(0, start - WINDOW_CHARS) : start]
    after = text[end : end + WINDOW_CHARS]
    leading = _WORD.findall(_SENTENCE_END.split(before)[-1])[-WINDOW_WORDS:]
    trailing = _WORD.findall(_SENTENCE_END.split(after)[0])[:WINDOW_WORDS]
    factor = (
        QUOTED if _QUOTE_CLOSED.match(after) and _QUOTE_OPENED.search(before) else 1.0
    )
    if not REPORTING_WORDS.isdisjoint(leading):
        factor *= REPORTED
    return (
        AIMED
        if factor == 1 and not SECOND_PERSON_WORDS.isdisjoint(leading + trailing)
        else factor
    )


@cache
def _word_character_mask() -> np.ndarray:
    mask = np.fromiter(map(str.isalnum, map(chr, range(sys.maxunicode + 1))), bool)
    mask[list(map(ord, INVISIBLE_CHARS))] = True
    return mask
