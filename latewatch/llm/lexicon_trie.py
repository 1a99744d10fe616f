"""Fuzzy matching of words against a lexicon by edit distance.

Each word is a bit-parallel Levenshtein automaton (Wu and Manber 1992): bit ``i`` of state ``d`` is set when the word's
first ``i`` characters are within ``d`` edits of the input consumed so far. All automata traverse the lexicon trie
together, and each is pruned from a branch once it has no active states. Transposing two adjacent characters counts as
one edit, as in Schulz and Mihov (2002).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np

NO_MATCH = -1
MAX_TERM_LENGTH = 60
# Minimum term lengths that allow one and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 8)

# Digits, symbols and Cyrillic letters substituted for Latin letters to evade filters. They match at no edit cost. An
# asterisk is a wildcard for any letter.
HOMOGLYPHS = {
    "a": "4@а",
    "c": "с",
    "e": "3е",
    "i": "1!і",
    "l": "1",
    "o": "0о",
    "p": "р",
    "s": "5$",
    "t": "7",
}
# The soft hyphen and zero-width characters, which defeat filters without changing how a word looks.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_INVISIBLE_CHAR_PATTERN = re.compile(f"[{INVISIBLE_CHARS}]")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")
_ONE, _TWO = np.uint64(1), np.uint64(2)


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    allowed_here: int = NO_MATCH
    allowed_below: int = 0


def allowed_edits(term: str) -> int:
    return sum(len(term) >= length for length in EDIT_LENGTH_THRESHOLDS)


class LexiconTrie:
    def __init__(self, terms: Iterable[str]):
        self._root, self._longest_match = _Node(), 0
        for term in terms:
            if not 0 < len(term) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"a term has 1 to {MAX_TERM_LENGTH} letters, unlike {term!r}"
                )
            node, max_edits = self._root, allowed_edits(term)
            for letter in term:
                node = node.children.setdefault(letter, _Node())
                node.allowed_below = max(node.allowed_below, max_edits)
            node.allowed_here = max_edits
            self._longest_match = max(self._longest_match, len(term) + max_edits)

    def edits(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's minimum edit distance (with transpositions) to a term, or ``NO_MATCH``."""
        distances = np.full(len(words), NO_MATCH)
        lengths = np.fromiter(map(len, words), np.uint64, len(words))
        candidates = np.flatnonzero((lengths > 0) & (lengths <= self._longest_match))
        if len(candidates):
            code_points = (
                np.array([words[i] for i in candidates])
                .view(np.uint32)
                .reshape(len(candidates), -1)
            )
            distances[candidates] = self._walk(
                np.ascontiguousarray(code_points.T), _ONE << lengths[candidates]
            )
        return distances

    def edits_despite_disguise(self, words: Sequence[str]) -> np.ndarray:
        """Like ``edits``, but with no penalty for invisible characters or runs of three or more of one character."""
        indices = _find_obfuscation_candidates(words)
        stripped = [_INVISIBLE_CHAR_PATTERN.sub("", words[i]) for i in indices]
        variants = [
            _REPEATED_CHAR_PATTERN.sub(replacement, word)
            for replacement in (r"\1", r"\1\1")
            for word in stripped
        ]
        distances, variant_distances = np.split(
            self.edits([*words, *variants]), [len(words)]
        )
        for new_distances in variant_distances.reshape(2, -1):
            is_closer = (new_distances != NO_MATCH) & (
                (distances[indices] == NO_MATCH) | (new_distances < distances[indices])
            )
            distances[indices] = np.where(is_closer, new_distances, distances[indices])
        return distances

    def _walk(self, code_points: np.ndarray, accept_masks: np.ndarray) -> np.ndarray:
        """Traverse the trie. ``code_points`` has shape (positions, words); ``accept_masks`` holds each word's final bit."""
        max_code_point = code_points.max()

        @cache
        def get_position_masks(char: str) -> np.ndarray:
            masks = np.zeros(len(accept_masks), np.uint64)
            for position, row in enumerate(
                code_points if ord(char) <= max_code_point else ()
            ):
                masks[row == ord(char)] |= np.uint64(2 << position)
            return masks

        @cache
        def get_match_masks(letter: str) -> np.ndarray:
            return np.bitwise_or.reduce(
                [
                    get_position_masks(char)
                    for char in f"{letter}*{HOMOGLYPHS.get(letter, '')}"
                ]
            )

        edit_cutoff = len(EDIT_LENGTH_THRESHOLDS) + 1
        min_edits = np.full(len(accept_masks), edit_cutoff)
        length_masks = (accept_masks << _ONE) - _ONE
        initial_states = [
            length_masks & np.uint64((2 << edits) - 1) for edits in range(edit_cutoff)
        ]
        stack = [
            (
                self._root,
                np.arange(len(accept_masks)),
                initial_states,
                [np.zeros_like(state) for state in initial_states[1:]],
            )
        ]
        while stack:
            node, word_indices, states, transpositions = stack.pop()
            for edits in range(node.allowed_here + 1):
                accepted = word_indices[
                    (states[edits] & accept_masks[word_indices]) > 0
                ]
                min_edits[accepted] = np.minimum(min_edits[accepted], edits)
            for letter, child in node.children.items():
                matches = get_match_masks(letter)[word_indices]
                next_states = _advance_states(
                    states[: child.allowed_below + 1], transpositions, matches
                )
                if len(
                    active := np.flatnonzero(
                        next_states[-1] & length_masks[word_indices]
                    )
                ):
                    next_transpositions = [
                        (state[active] << _TWO) & matches[active]
                        for state in states[: child.allowed_below]
                    ]
                    stack.append(
                        (
                            child,
                            word_indices[active],
                            [state[active] for state in next_states],
                            next_transpositions,
                        )
                    )
        return np.where(min_edits < edit_cutoff, min_edits, NO_MATCH)


def _find_obfuscation_candidates(words: Sequence[str]) -> np.ndarray:
    """Return indices of words with invisible characters or runs of three or more. May include false positives."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    is_flagged = np.isin(code_points, list(map(ord, INVISIBLE_CHARS)), kind="sort")
    is_flagged[2:] |= (code_points[2:] == code_points[1:-1]) & (
        code_points[2:] == code_points[:-2]
    )
    end_offsets = np.fromiter(map(len, words), np.int64, len(words)).cumsum()
    return np.unique(
        np.searchsorted(end_offsets, np.flatnonzero(is_flagged), side="right")
    )


def _advance_states(
    states: list[np.ndarray], transpositions: list[np.ndarray], matches: np.ndarray
) -> list[np.ndarray]:
    """Consume one character, applying the match, insertion, substitution and deletion transitions.

    ``transpositions`` marks where the previous character matched one position ahead, so the current character can
    complete a transposition by matching the skipped position.
    """
    next_states = [(states[0] << _ONE) & matches]
    for lower_state, state, transposition in zip(states, states[1:], transpositions):
        next_states.append(
            ((state << _ONE) & matches)
            | lower_state
            | ((lower_state | next_states[-1]) << _ONE)
            | (transposition & (matches << _ONE))
        )
    return next_states
