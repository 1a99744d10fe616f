"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from latewatch.llm.components import connected_components
from latewatch.llm.near_duplicates import NearDuplicates
from latewatch.llm.probminhash import (
    extract_shingles,
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from latewatch.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_text


def compute_shingle_weights(text, shingle_size=5):
    words = (text or "").lower().split()
    counts = Counter(
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    )
    return {shingle: 1 + log(count) for shingle, count in counts.items()}


def exact_probability_jaccard(x, y):
    weight_pairs = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    shared_pairs = {pair: count for pair, count in weight_pairs.items() if all(pair)}
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pairs.items())
        for (a, b), n in shared_pairs.items()
    )


def find_component_min_ids(node_ids, edges):
    min_ids = {node: node for node in node_ids}
    for edge in edges:
        low, high = sorted(min_ids[node] for node in edge)
        min_ids = {
            node: low if label == high else label for node, label in min_ids.items()
        }
    return min_ids


@pytest.fixture(scope="module")
def repetitive():
    rng, sizes = Random(1), (1, 9, 60, 60, 900)
    texts = [
        " ".join(rng.choices("abcdef", rng.choices([1, 3, 30], k=6), k=size))
        for size in sizes
    ]
    return texts, extract_shingles(pa.array(texts), 2)


def test_similarity_matches_reference_and_respects_upper_bound(repetitive):
    texts, shingles = repetitive
    upper_bounds = similarity_upper_bounds(shingles)
    for i, j in combinations(range(len(texts)), 2):
        actual = similarity(shingles[i], shingles[j])
        assert actual == pytest.approx(
            exact_probability_jaccard(
                compute_shingle_weights(texts[i], 2),
                compute_shingle_weights(texts[j], 2),
            )
        )
        assert actual <= upper_bounds[i, j]


def test_signature_match_rate_approximates_weighted_similarity(repetitive):
    _, shingles = repetitive
    signatures = compute_signatures(shingles, 8000)
    for i, j in combinations(range(len(shingles)), 2):
        match_rate = np.mean(signatures[i] == signatures[j])
        assert match_rate == pytest.approx(
            similarity(shingles[i], shingles[j]), abs=0.02
        )
    assert np.array_equal(compute_signatures(shingles[3:4], 8000)[0], signatures[3])


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = Random(2).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (999, 100),
    ]
    min_ids = find_component_min_ids({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_df(spark, edges, "one long, other long")
    )
    assert_same_rows(
        components_df,
        [(node, label) for node, label in min_ids.items() if node != label],
    )


def test_clusters_match_brute_force_comparison(docs_of):
    rng = Random(3)

    def replace_random_words(text, num_edits):
        words = text.split()
        for i in rng.sample(range(len(words)), num_edits):
            words[i] = generate_text(rng, 1)
        return " ".join(words)

    original = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], 1))
    variants = [replace_random_words(original, rng.randint(1, 4)) for _ in range(50)]
    shared_prefix_texts = [
        f"{passage} {generate_text(rng, rng.choice((4, 9, 12, 40, 90)))}"
        for _ in range(50)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *[variants[0].upper()] * 40,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [(700, edit_chain[0]), (700, "x"), (701, "y"), (701, "y")]

    doc_weights = [(doc_id, compute_shingle_weights(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(doc_weights, 2)
        if x.keys() & y and exact_probability_jaccard(x, y) > 0.8 - 1e-9
    ]
    min_ids = find_component_min_ids({doc_id for doc_id, _ in rows}, edges)
    clusters_df = NearDuplicates(chunk_shingles=8000).classes(
        docs_of([*rows, (None, original)])
    )
    assert_same_rows(
        clusters_df,
        [(doc_id, label, doc_id == label) for doc_id, label in min_ids.items()],
    )


def test_deduplication_keeps_min_id_per_cluster_and_null_id_rows(docs_of):
    text = generate_text(Random(4), 200)
    rows = [(1, text), (None, text), (3, "something else"), (2, f"{text} more")]
    assert_same_rows(
        NearDuplicates().drop(docs_of(rows)),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows[:3]],
    )


def test_empty_input_returns_no_clusters(docs_of):
    assert NearDuplicates().classes(docs_of([])).isEmpty()
