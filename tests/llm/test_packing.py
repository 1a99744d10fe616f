"""Test that packing stores every token once, without gaps, in a near-minimal number of sequences."""

from collections import Counter, defaultdict
from math import ceil
from random import Random

import numpy as np
import pytest

from latewatch.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from latewatch.llm.packing_plan import best_fit_decreasing, fit_repeats, plan_sequences
from latewatch.llm.tokenizing import Vocabulary
from latewatch.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, library_ids, generate_text

NAME, CAPACITY = "byte_bpe_50k.json", 64


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(NAME, end_id=0)


def count_sequences(plan, histogram):
    slot_counts = np.zeros_like(histogram)
    for pattern, repeats in plan:
        assert sum(length * count for length, count in pattern) < len(histogram)
        for length, count in pattern:
            slot_counts[length] += count * repeats
    assert np.array_equal(slot_counts, histogram)
    return sum(repeats for _, repeats in plan)


@pytest.mark.parametrize("pieces", [300, 10**5, 10**11])
def test_plan_is_within_one_percent_of_optimal_across_scales(pieces):
    lengths = np.arange(1, 513)
    weights = np.exp(-((np.log(lengths) - 5) ** 2)) / lengths
    histogram = np.append(
        0, np.random.default_rng(1).multinomial(pieces, weights / weights.sum())
    )
    assert (
        count_sequences(plan_sequences(histogram), histogram)
        <= 1.01 * ceil(histogram[1:] @ lengths / 512) + 1
    )


def test_pattern_fitting_finds_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([40, 35, 25] * 1200, minlength=101)
    patterns, repeats = fit_repeats(histogram)
    assert patterns.tolist() == [[25, 35, 40]] and repeats == pytest.approx(
        [1200], abs=0.1
    )
    assert (
        count_sequences(plan_sequences(histogram), histogram)
        == 1200
        < count_sequences(best_fit_decreasing(histogram), histogram)
    )


def test_grouped_best_fit_matches_per_piece_sequence_count():
    lengths = sorted(np.random.default_rng(2).integers(1, 80, 700), reverse=True)
    remaining_capacities = []
    for length in lengths:
        best_fit = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=100,
        )
        if best_fit in remaining_capacities:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    histogram = np.bincount(lengths, minlength=101)
    assert count_sequences(best_fit_decreasing(histogram), histogram) == len(
        remaining_capacities
    )


def test_sequences_contain_all_pieces_without_gaps(docs_of, vocabulary):
    rng = Random(3)
    exact_fit_text = " the" * (2 * CAPACITY - 1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                exact_fit_text,
                *(generate_text(rng, rng.randint(1, 40)) for _ in range(200)),
            ]
        )
    )
    rows += [(None, "no id"), (900, "twice"), (900, "twice")]
    packed_df = pack_pieces(
        split_into_pieces(docs_of(rows), vocabulary, CAPACITY), CAPACITY
    )

    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(NAME, text), 0], "<u4")
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -CAPACITY))):
            start = max(0, end - CAPACITY)
            expected[
                doc_id, piece, start, end - start, token_ids[start:end].tobytes()
            ] += 1
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == expected

    sequence_bytes = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            len(sequence_bytes[piece.sequence_id])
            == 4 * piece.offset
            <= 4 * (CAPACITY - piece.length)
        )
        sequence_bytes[piece.sequence_id] += piece.ids
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"),
        sequence_bytes.items(),
    )


def test_preserves_extra_columns_with_conflicting_names(spark):
    schema = (
        "doc_id long, piece int, length long, rank string, part string, offset string"
    )
    packed_df = pack_pieces(
        create_local_df(spark, [(1, 0, 3, "r", "p", "old")], schema), CAPACITY
    )
    assert_same_rows(
        packed_df.select("rank", "part", "sequence_id", "offset"), [("r", "p", 0, 0)]
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_local_df(
        spark,
        [(1, 0, CAPACITY + 1), (2, 0, None)],
        "doc_id long, piece int, length long",
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, CAPACITY)


def test_empty_input_returns_no_sequences(docs_of, vocabulary):
    assert pack_pieces(split_into_pieces(docs_of([]), vocabulary)).isEmpty()
