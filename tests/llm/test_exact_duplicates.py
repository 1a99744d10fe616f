"""Tests that exact deduplication groups documents by byte content, regardless of hash collisions."""

from collections import defaultdict

import pytest

from latewatch.llm.exact_duplicates import ExactDuplicates
from latewatch.operators.bloom import WORDS_SETTING
from tests.compare import assert_same_rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[3:], "Ärger", "ärger", "ÄRGER"]),
    *((doc_id, f"text {doc_id % 300}") for doc_id in range(100, 500)),
    *[(1000, "twice")] * 2,
    (None, "twice"),
    *[(None, "only without an id")] * 2,
    (3, "another text of the same id"),
]


def expected_duplicate_groups(normalise, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[normalise((text or "").encode())].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in set(ids)
        )


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_keeps_smallest_id_and_does_not_merge_hash_collisions(docs_of, hash_bytes):
    actual = ExactDuplicates(hash_bytes=hash_bytes).groups(docs_of(ROWS))
    assert_same_rows(actual.drop("sha256"), expected_duplicate_groups(bytes, min))


def test_folds_only_ascii_case_and_tolerates_saturated_bloom_filter(docs_of, configure):
    configure({WORDS_SETTING: "3"})
    actual = ExactDuplicates("largest", fold_ascii_case=True).groups(docs_of(ROWS))
    assert_same_rows(actual.drop("sha256"), expected_duplicate_groups(bytes.lower, max))


def test_drop_keeps_one_complete_row_per_group(docs_of):
    expected_by_text = {}
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0)):
        expected_by_text.setdefault(
            text or "", (doc_id, text, *CONFLICTING_COLUMN_NAMES)
        )
    docs = docs_of(ROWS)
    deduplicated = ExactDuplicates().drop(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated, expected_by_text.values())


@pytest.mark.parametrize(("keep", "doc_id"), [("smallest", 1), ("largest", 2)])
def test_drop_is_independent_of_input_order(docs_of, keep, doc_id):
    rows = [(row_id, "same", source) for row_id in (1, None, 2) for source in "abc"]
    results = [
        ExactDuplicates(keep).drop(docs_of(input_rows, "source string")).collect()
        for input_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and [row.doc_id for row in results[0]] == [doc_id]


def test_empty_input_returns_no_rows(docs_of):
    assert (
        ExactDuplicates().groups(docs_of([])).isEmpty()
        and ExactDuplicates().drop(docs_of([])).isEmpty()
    )
