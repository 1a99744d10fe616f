"""Compute packing patterns and their repeat counts from a histogram of piece lengths.

Based on Krell et al. 2021, "Efficient sequence packing without cross-contamination". The cost depends only on the
sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# The layout of a sequence: runs of (length, number of pieces of that length), in packing order.
Pattern = tuple[tuple[int, int], ...]

PRICING_ROUNDS = 25
GRADIENT_STEPS = 150


def plan_sequences(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Return patterns and repeat counts that provide exactly one slot per piece.

    ``histogram[n]`` is the number of pieces with ``n`` tokens, from 0 (always empty) up to the sequence capacity.
    Repeat counts for patterns that fill a sequence with up to three pieces are fitted by non-negative least squares
    and rounded. The remaining pieces are packed with best-fit decreasing.
    """
    patterns, repeats = fit_repeats(histogram)
    plan, residual = _round_repeats(patterns, repeats, histogram)
    return plan + best_fit_decreasing(residual)


def fit_repeats(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit full patterns (rows of three lengths, zero-padded) and fractional repeat counts to the histogram.

    There are about capacity ** 2 / 12 patterns, but a good fit needs few, so this uses column generation. Each round
    enumerates the patterns, adds for each length the one with the steepest decrease in squared error, and refits the
    active set.
    """
    capacity = len(histogram) - 1
    target = histogram.astype(np.float64)
    is_usable = histogram > 0
    is_usable[0] = True
    short_lengths = np.flatnonzero((is_usable & is_usable[::-1])[: capacity // 2 + 1])
    patterns = np.column_stack(
        [np.zeros_like(short_lengths), short_lengths, capacity - short_lengths]
    )
    repeats = _solve_least_squares(patterns, np.zeros(len(patterns)), target)
    for _ in range(PRICING_ROUNDS):
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
        new_patterns = _select_steepest_patterns(
            np.where(is_usable, _shortfall(patterns, repeats, target), -np.inf)
        )
        if not len(new_patterns):
            break
        patterns, indices = np.unique(
            np.vstack([patterns, new_patterns]), axis=0, return_index=True
        )
        repeats = _solve_least_squares(
            patterns, np.append(repeats, np.zeros(len(new_patterns)))[indices], target
        )
    return patterns[repeats > 0], repeats[repeats > 0]


def _shortfall(
    patterns: np.ndarray, repeats: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the number of unassigned pieces per length, negative where there are more slots than pieces."""
    shortfall = target - np.bincount(
        patterns.ravel(), np.repeat(repeats, 3), len(target)
    )
    shortfall[0] = 0
    return shortfall


def _select_steepest_patterns(shortfall: np.ndarray) -> np.ndarray:
    """For each length with a shortfall, select the full pattern containing it that has the largest total shortfall."""
    capacity = len(shortfall) - 1
    selected = []
    for length in np.flatnonzero(shortfall > 0.01):
        other_shortfalls = shortfall[: capacity - length + 1]
        slopes = shortfall[length] + other_shortfalls + other_shortfalls[::-1]
        second_length = slopes.argmax()
        if slopes[second_length] > 0.01:
            selected.append(
                sorted((length, second_length, capacity - length - second_length))
            )
    return np.array(selected, np.int64)


def _solve_least_squares(
    patterns: np.ndarray, repeats: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve non-negative least squares by accelerated projected gradient descent.

    Each pattern's step size is the inverse of its row sum in the Gram matrix.
    """
    length_counts = np.bincount(patterns.ravel(), minlength=len(target))
    length_counts[0] = 0
    step_sizes = 1 / length_counts[patterns].sum(axis=1)
    lookahead = repeats
    for iteration in range(GRADIENT_STEPS):
        slopes = _shortfall(patterns, lookahead, target)[patterns] @ np.ones(3)
        prev_repeats = repeats
        repeats = np.maximum(lookahead + step_sizes * slopes, 0)
        lookahead = repeats + iteration / (iteration + 3) * (repeats - prev_repeats)
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[tuple[Pattern, int]], np.ndarray]:
    """Round the repeat counts and return the plan with a histogram of the remaining pieces.

    Counts are rounded down, then remainders of at least 0.5 are rounded up, largest first, while pieces are available.
    """
    runs = [
        tuple(Counter(length for length in reversed(lengths) if length).items())
        for lengths in patterns.tolist()
    ]
    remainders = repeats % 1
    requests = [
        (index, int(repeats[index])) for index in np.argsort(-repeats, kind="stable")
    ]
    requests += [
        (index, 1)
        for index in np.argsort(-remainders, kind="stable")
        if remainders[index] >= 0.5
    ]

    remaining = histogram.tolist()
    pattern_counts = Counter()
    for index, requested_count in requests:
        count = min(
            requested_count,
            *(remaining[length] // num_pieces for length, num_pieces in runs[index]),
        )
        pattern_counts[runs[index]] += count
        for length, num_pieces in runs[index]:
            remaining[length] -= count * num_pieces
    return list((+pattern_counts).items()), np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Pack pieces with best-fit decreasing, updating sequences that share a pattern in bulk."""
    capacity = len(histogram) - 1
    # (free tokens, pattern, sequence count), sorted by free tokens. Starts with one empty sequence per piece.
    groups: list[tuple[int, Pattern, int]] = [(capacity, (), int(histogram.sum()))]
    for length in reversed(np.flatnonzero(histogram).tolist()):
        remaining = int(histogram[length])
        while remaining:
            free_tokens, pattern, count = groups.pop(bisect_left(groups, (length,)))
            num_pieces = min(free_tokens // length, remaining)
            num_filled = min(count, remaining // num_pieces)
            insort(
                groups,
                (
                    free_tokens - num_pieces * length,
                    (*pattern, (length, num_pieces)),
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (free_tokens, pattern, count - num_filled))
            remaining -= num_filled * num_pieces
    return [(pattern, count) for _, pattern, count in groups if pattern]
