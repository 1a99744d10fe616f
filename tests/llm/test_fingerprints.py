"""Tests that compare bottom-k sketches with exact shingle sets."""

from random import Random

import pytest
from pyspark.sql import functions as F

from latewatch.llm.fingerprints import BottomK, from_hex, to_hex
from latewatch.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, shingle_set


def estimate_shingle_metrics(spark, bottom_k, pairs):
    texts = create_local_df(spark, pairs, "one string, other string")
    sketches = texts.select(
        bottom_k.sketch("one").alias("a"), bottom_k.sketch("other").alias("b")
    )
    return sketches.select(
        bottom_k.resemblance("a", "b"),
        bottom_k.containment("a", "b"),
        bottom_k.distinct_shingles("a"),
    )


def compute_exact_shingle_metrics(left, right):
    a, b = shingle_set(left), shingle_set(right)
    return (
        len(a & b) / len(a | b) if a | b else 1.0,
        len(a & b) / len(a) if a else 1.0,
        float(len(a)),
    )


def test_metrics_are_exact_below_k_shingles(spark):
    texts = [*EDGE_CASE_TEXTS, "X", "a b c d e f g", "A\tb\xa0c d\n e F x"]
    pairs = [
        (left, right) for left in texts for right in (None, "x", "a b c d e f g", left)
    ]
    assert_same_rows(
        estimate_shingle_metrics(spark, BottomK(), pairs),
        [compute_exact_shingle_metrics(*pair) for pair in pairs],
    )


def test_long_text_estimates_are_within_tolerance(spark):
    words = generate_text(Random(1), 12_000).split()
    pairs = [
        (" ".join(words[:4000]), " ".join(right_words))
        for right_words in (words[:8000], words[1000:5000], words[4000:])
    ]
    estimates = estimate_shingle_metrics(spark, BottomK(512), pairs).collect()
    for pair, (resemblance, containment, count) in zip(pairs, estimates, strict=True):
        *expected_ratios, expected_count = compute_exact_shingle_metrics(*pair)
        assert [resemblance, containment] == pytest.approx(expected_ratios, abs=0.06)
        assert count == pytest.approx(expected_count, rel=0.13)


def test_merged_chunk_sketches_equal_full_text_sketch(spark, docs_of):
    bottom_k = BottomK(32)
    words = generate_text(Random(2), 900).split()
    chunks = [" ".join(words[start : start + 304]) for start in (0, 300, 600)]
    merged = bottom_k.merge(*(bottom_k.sketch(F.lit(chunk)) for chunk in chunks))
    full_sketch, merged = (
        spark.range(1).select(bottom_k.sketch(F.lit(" ".join(words))), merged).first()
    )
    assert merged == full_sketch and len(full_sketch) == 32

    docs = docs_of([*((None, chunk) for chunk in chunks * 2), (1, None)])
    assert_same_rows(
        bottom_k.merge_groups(docs, "doc_id", bottom_k.sketch("text")),
        [(None, full_sketch), (1, [])],
    )
    assert bottom_k.merge_groups(
        docs_of([]), "doc_id", bottom_k.sketch("text")
    ).isEmpty()


def test_merge_groups_uses_salting_for_large_k(docs_of):
    bottom_k = BottomK(1500)
    words = generate_text(Random(4), 4000).split()
    chunks = docs_of(
        (1, " ".join(words[start : start + 1004])) for start in range(0, 4000, 1000)
    )
    merged = bottom_k.merge_groups(chunks, "doc_id", bottom_k.sketch("text"))
    assert_same_rows(
        merged,
        docs_of([(1, " ".join(words))]).select(
            "doc_id", bottom_k.sketch("text").alias("sketch")
        ),
    )
    assert (
        "pmod(xxhash64(key" in merged._jdf.queryExecution().optimizedPlan().toString()
    )


def test_sketch_round_trips_through_hex(docs_of):
    sketches = docs_of(enumerate([None, generate_text(Random(3), 3000)])).select(
        BottomK().sketch("text").alias("sketch")
    )
    assert all(
        row[0] == row[1]
        for row in sketches.select("sketch", from_hex(to_hex("sketch"))).collect()
    )
