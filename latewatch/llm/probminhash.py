"""Weighted word shingles, their probability Jaccard similarity, and the ProbMinHash signatures that estimate it.

See Moulton and Jiang 2018, "Maximally consistent sampling and the Jaccard index of probability distributions", and
Ertl 2020, "ProbMinHash". When no shingle is repeated, the similarity reduces to the standard Jaccard index.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from latewatch.llm.batches import lengths_to_offsets, offsets_to_row_indices, splitmix64

_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_SHINGLE_BATCH_SIZE = 4096


class Shingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with weights that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray


def extract_shingles(texts: pa.Array, width: int) -> list[Shingles]:
    """Extract shingles of ``width`` lowercase, whitespace-separated words. Shorter or blank text yields one shingle.

    A shingle that occurs n times has sublinear weight 1 + ln n, so a line repeated throughout two texts does not
    dominate their similarity.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    words = word_lists.flatten().dictionary_encode()
    distinct_words = (
        pc.utf8_lower(words.dictionary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
        words.indices.to_numpy()
    ]

    lengths = pc.list_value_length(word_lists).to_numpy()
    padded = np.insert(
        word_hashes, np.repeat(lengths_to_offsets(lengths)[1:], width - 1), 0
    )
    shingle_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingle_hashes = (
            shingle_hashes * _ODD_MULTIPLIER
            + padded[offset : offset + len(shingle_hashes)]
        )

    shingle_sets = []
    for start, length in zip(
        lengths_to_offsets(lengths + width - 1)[:-1].tolist(),
        lengths.tolist(),
        strict=True,
    ):
        shingles, counts = np.unique(
            shingle_hashes[start : start + max(length - width + 1, 1)],
            return_counts=True,
        )
        weights = 1 + np.log(counts)
        shingle_sets.append(Shingles(shingles, weights / weights.sum()))
    return shingle_sets


def compute_signatures(shingle_sets: list[Shingles], num_registers: int) -> np.ndarray:
    """Return one signature row per text. Two texts match in each register with probability equal to their similarity.

    Each shingle generates arrivals from a Poisson process, using its weight as the rate and its hash as the seed. Each
    arrival is assigned to a random register, which keeps the shingle with the earliest arrival. A shingle is pruned
    once its arrival time exceeds that of every register of its text, so most shingles of a long text need one draw.
    """
    doc_indices, hashes, weights = _flatten_shingles(shingle_sets)
    min_times = np.full(len(shingle_sets) * num_registers, np.inf)
    signatures = np.zeros(len(shingle_sets) * num_registers, np.uint64)
    last_times = np.zeros(len(doc_indices))
    num_draws = 0
    while len(doc_indices):
        draw_indices = np.arange(
            num_draws, num_draws + max(1, num_draws // 3), dtype=np.uint64
        )
        random_bits = splitmix64(hashes + draw_indices[:, None] * _ODD_MULTIPLIER)
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40)
        register_indices = doc_indices * num_registers + (
            (random_bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        )
        times = last_times - np.log(uniform).cumsum(axis=0) / weights

        np.minimum.at(min_times, register_indices.ravel(), times.ravel())
        is_earliest = times == min_times[register_indices]
        signatures[register_indices[is_earliest]] = np.broadcast_to(
            hashes, times.shape
        )[is_earliest]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[doc_indices]
        )
        doc_indices = doc_indices[active]
        hashes = hashes[active]
        weights = weights[active]
        last_times = times[-1, active]
        num_draws += len(draw_indices)
    return (signatures >> np.uint64(32)).astype("<u4").reshape(-1, num_registers)


def similarity(one: Shingles, other: Shingles) -> float:
    """Compute the probability Jaccard similarity of two shingle sets.

    This is the sum, over shared shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i). Sorting by weight ratio turns the
    inner sums into cumulative sums.
    """
    _, x_indices, y_indices = np.intersect1d(
        one.hashes, other.hashes, assume_unique=True, return_indices=True
    )
    x = one.weights[x_indices]
    y = other.weights[y_indices]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return round(
        float((1 / ((1 - x.sum() + x.cumsum()) / x + (1 - y.cumsum()) / y)).sum()), 9
    )


def similarity_upper_bounds(shingle_sets: list[Shingles]) -> np.ndarray:
    """Return a matrix of upper bounds on the similarity of each pair of different texts.

    Merging the shared shingles into one cannot lower the similarity. If their total weight is a in one text and b in
    the other, the merged similarity is ab / (a + b - ab). The bound is tight when no shingle is repeated.
    """
    doc_indices, hashes, weights = _flatten_shingles(shingle_sets)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    doc_indices = doc_indices[is_shared]
    weights = weights[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]

    shared_weights = np.zeros((len(shingle_sets), len(shingle_sets)))
    for batch_start in range(0, np.count_nonzero(counts > 1), _SHINGLE_BATCH_SIZE):
        batch_indices = np.flatnonzero(
            (columns >= batch_start) & (columns < batch_start + _SHINGLE_BATCH_SIZE)
        )
        dense = np.zeros(
            (len(shingle_sets), columns[batch_indices].max() - batch_start + 1),
            np.float32,
        )
        dense[doc_indices[batch_indices], columns[batch_indices] - batch_start] = (
            weights[batch_indices]
        )
        shared_weights += dense @ np.sign(dense).T
    product = shared_weights * shared_weights.T
    return (
        product / np.maximum(shared_weights + shared_weights.T - product, 1e-30) + 1e-3
    )


def _flatten_shingles(
    shingle_sets: list[Shingles],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, weights = zip(*shingle_sets, strict=True)
    return (
        offsets_to_row_indices(lengths_to_offsets(list(map(len, hashes)))),
        np.concatenate(hashes),
        np.concatenate(weights),
    )
