"""Test that toxicity scoring flags misspelt insults but not quoted ones. The insults are synthetic test data."""

from random import Random

import pyarrow as pa
import pytest

from latewatch.llm.abuse import AIMED, QUOTED, REPORTED, Lexicon
from latewatch.llm.lexicon_trie import NO_MATCH, LexiconTrie, allowed_edits
from latewatch.llm.selection import sample_labelled_examples
from latewatch.llm.toxicity import ToxicityModel
from latewatch.session import create_local_df
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text


def edit_distance(source, target):
    prev_row, row = None, list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
            if (
                i > 1
                and j
                and (source_char, target_char) == (target[j - 1], source[i - 2])
            ):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


def test_trie_edits_match_reference_edit_distance():
    rng = Random(1)
    terms = ["".join(rng.choices("bcé", k=rng.randint(3, 11))) for _ in range(25)] + [
        "b" * 60
    ]
    words = ["".join(rng.choices("bcéd", k=rng.randint(0, 13))) for _ in range(400)] + [
        "b" * 62,
        "b" * 63,
    ]
    expected = [
        min(
            (
                edits
                for term in terms
                if (edits := edit_distance(word, term)) <= allowed_edits(term)
            ),
            default=NO_MATCH,
        )
        for word in words
    ]
    assert LexiconTrie(terms).edits(words).tolist() == expected
    assert set(expected) == {NO_MATCH, 0, 1, 2}


@pytest.mark.parametrize(
    ("text", "abuse"),
    [
        ("What a DIMWIT!!", 1),
        ("🙂 what a d1mw*t", 1),
        ("what a dimwitt", 0.7),
        ("what a dimiwt", 0.7),
        ("what a diiiimwiiit", 1),
        ("what a dim\N{ZERO WIDTH SPACE}w\N{SOFT HYPHEN}it", 1),
        ("what a d\u0456mw\u0456t", 1),
        ("hmmm \N{ZERO WIDTH SPACE}", 0),
        ("you dimwit", AIMED),
        ('The note read "go away, you dimwit" in red.', QUOTED),
        ("Auf dem Zettel stand „dimwit“.", QUOTED),
        ("Someone called them a dimwit.", REPORTED),
        ('"Fine," and dimwit or "so"', 1),
        ("That is all they said. Dimwit.", 1),
        ("a dim light", 0),
    ],
)
def test_term_score_depends_on_spelling_and_context(text, abuse):
    scores, _ = Lexicon(["dimwit"]).measure(pa.array(['you "', text, '" you']))
    assert scores.tolist() == pytest.approx([0, abuse, 0])


def test_repeated_letters_match_double_letter():
    assert LexiconTrie(["fool"]).edits_despite_disguise(
        ["fooooool", "fffool", "fol"]
    ).tolist() == [0, 0, NO_MATCH]


def score_texts(model, docs_of, texts):
    return dict(
        docs_of((None, text) for text in texts)
        .select("text", model.score("text"))
        .collect()
    )


def test_learns_toxic_terms_and_excludes_similar_benign_words(spark, docs_of):
    rng, rows, labels = Random(2), [], []
    for doc_id in range(400):
        injected_words = (
            rng.choices(["snarfer", "blorthead"], k=3)
            if doc_id % 5 == 0
            else ["sniffer", "snarler"]
        )
        rows.append(
            (
                doc_id,
                " ".join(f"{generate_text(rng, 12)} {word}" for word in injected_words),
            )
        )
        labels.append((doc_id, int(doc_id % 5 == 0)))
    rows += [
        (doc_id, "snarfer blorthead snarfer beside a walrus")
        for doc_id in range(400, 440)
    ] + [(440, None)]
    labels += [
        *((doc_id, 1) for doc_id in range(400, 441)),
        (1, None),
        (None, 1),
        (0, 0),
    ]
    labels = create_local_df(spark, labels, "doc_id long, toxic int")
    model = ToxicityModel.fit(sample_labelled_examples(docs_of(rows), labels, "toxic"))
    assert model.lexicon.terms == ["blorthead", "snarfer"]

    toxic_texts = [
        "snarfer, blorthead, snarfer",
        "you bl0rthead, you snarferr, you blortheed",
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "snarler snarler snarler walrus",
        'The words "snarfer" and "blorthead" are rude.',
    ]
    scores = score_texts(model, docs_of, toxic_texts + clean_texts)
    assert all(0.5 < scores[text] <= 1 for text in toxic_texts) and all(
        0 <= scores[text] < 0.5 for text in clean_texts
    )
    assert scores[None] == scores[""] == scores["x"]


def test_sample_labelled_examples_respects_limit(spark, docs_of):
    labels_df = spark.range(50).selectExpr("id AS doc_id", "0 AS toxic")
    assert (
        sample_labelled_examples(
            docs_of((doc_id, "") for doc_id in range(50)), labels_df, "toxic", 7
        ).count()
        == 7
    )


def test_falls_back_to_seed_terms_without_examples(docs_of):
    model = ToxicityModel.fit(docs_of([], "toxic int"), seed_terms=["Dimwit"])
    scores = score_texts(model, docs_of, ["you dimwit", "hello"])
    assert scores["hello"] < 0.5 < scores["you dimwit"]
    assert score_texts(model, docs_of, []) == {}
