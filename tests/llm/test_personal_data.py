"""Test PII detection by rules (standard formats) and learned patterns (other formats). All identifiers are synthetic."""

import re
from random import Random

import pytest

from latewatch.llm.identifiers import find_mentions
from latewatch.llm.personal_data import PersonalDataFinder, mask_spans
from latewatch.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text

SEED_SCHEMA = "value string, kind string"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid_match(kind, text):
    digits = re.sub("[^0-9]", "", text)
    luhn_sum = sum(
        map(
            int,
            "".join(
                str(int(digit) * (1 + i % 2))
                for i, digit in enumerate(reversed(digits))
            ),
        )
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_rules_match_reference_regexes():
    rng, seen_kinds = Random(1), set()
    fragments = [
        *"a._@+- ()é٣",
        "a@b.c",
        "1.2.",
        "255.",
        "256",
        "007",
        "4111 1111",
        "+49 30",
        "9",
    ]
    for _ in range(6000):
        text = "".join(rng.choices(fragments, k=12))
        matches = (
            (kind, match)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
        )
        expected = [
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ]
        assert [
            (kind, start, end) for start, end, _, kind in find_mentions(text) if kind
        ] == expected
        seen_kinds |= {kind for kind, *_ in expected}
    assert seen_kinds == set(REFERENCE_PATTERNS)


@pytest.mark.parametrize("run", ["a", "1", "1.", "1 ", "a-", "+1", "a:", "1/", "a@"])
def test_scans_long_repeated_runs_without_catastrophic_backtracking(run):
    text = f"{run * 40_000}_ me@example.org"
    assert (len(text) - 14, len(text), "mailbox", "email") in find_mentions(text)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(2)
    local_numbers = [f"555-01{number}" for number in range(10, 16)]
    sentences = [
        *(f"ring me on +1 202 555 01{number}" for number in range(20, 32)),
        *(f"ring me on {number}" for number in local_numbers),
        *(f"Fax: {number}" for number in (*local_numbers, "555-0199")),
        *(f"write to user{number}@example.org" for number in range(8)),
        "write to kim [at] example [dot] org",
        *(
            f"the 10.0.0.{number} and the rest of the day in the sun"
            for number in range(8)
        ),
        "the 300.1.2.3",
        *(f"invoice 555-02{number}" for number in range(10, 20)),
        *["copied +1 202 555 0100"] * 30,
        "copied 555-0300",
        *(f"passport XK40{number}" for number in range(100, 106)),
    ]
    return [
        *enumerate(
            [
                *(
                    f"{generate_text(rng, 4)} {sentence} {generate_text(rng, 4)}"
                    for sentence in sentences
                ),
                *EDGE_CASE_TEXTS,
            ]
        )
    ]


def test_learned_patterns_find_unseen_identifiers_without_false_positives(
    spark, docs_of, corpus
):
    seeds_df = create_local_df(
        spark,
        [(f"XK40{number}", "passport") for number in range(100, 103)],
        SEED_SCHEMA,
    )
    result = PersonalDataFinder().find(docs_of(corpus), seeds_df)
    texts, rows = dict(corpus), result.spans.collect()
    assert len(rows) == len(corpus)
    spans = [
        (span, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans
    ]
    assert {(span.kind, value) for span, value in spans if not span.by_rule} == {
        *(("phone", f"555-01{number}") for number in (*range(10, 16), 99)),
        *(("passport", f"XK40{number}") for number in range(100, 106)),
        ("email", "kim [at] example [dot] org"),
    }
    patterns = {row.pattern for row in result.patterns.collect()}
    assert {"ring me on <number>", "fax <number>", "write to <mailbox>"} <= patterns
    assert not {"the <address>", "copied <number>", "invoice <number>"} & patterns


def test_finds_all_sample_access_tokens_from_three_seeds(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    row_matches = (
        (row, re.finditer(r'(?i)token = "(\w+)"', row.text))
        for row in docs_df.collect()
    )
    tokens_by_span = {
        (row.doc_id, *match.span(1)): match[1].lower()
        for row, matches in row_matches
        for match in matches
    }
    seeds_df = create_local_df(
        spark,
        [(value, "secret") for value in sorted(set(tokens_by_span.values()))[:3]],
        SEED_SCHEMA,
    )
    spans_df = (
        PersonalDataFinder()
        .find(docs_df, seeds_df)
        .spans.selectExpr("doc_id", "inline(spans)")
        .filter("NOT by_rule")
    )
    assert len(tokens_by_span) > 9
    assert_same_rows(spans_df.select("doc_id", "start", "end"), tokens_by_span)


def test_per_row_spans_use_code_point_offsets_and_can_be_masked(docs_of):
    text = "🙂 1.2.3.4 or 10.0.0.1@example.org."
    docs_df = docs_of([(None, text), (1, text), (1, text), (2, None)])
    spans_df = PersonalDataFinder().find(docs_df).spans
    expected_spans = [("email", 13, 33, True), ("ip", 2, 9, True), ("ip", 13, 21, True)]
    rows = [(row.doc_id, list(map(tuple, row.spans))) for row in spans_df.collect()]
    assert_same_rows(
        rows,
        [(None, expected_spans), (1, expected_spans), (1, expected_spans), (2, [])],
    )
    masked_df = (
        docs_df.join(spans_df, "doc_id").select(mask_spans("text", "spans")).distinct()
    )
    assert_same_rows(masked_df, [("🙂 [IP] or [IP].",), ("",)])


def test_empty_input_returns_no_rows(docs_of):
    assert PersonalDataFinder().find(docs_of([])).spans.isEmpty()
