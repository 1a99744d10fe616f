"""Test hyperdimensional language profiles against a reference sum of trigram vectors and on unseen sentences."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from latewatch.llm.language import LanguageProfiles, text_vectors, trigram_vectors
from tests.compare import assert_same_rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES

EXAMPLES = [
    (
        1,
        "The weather was fine, and they thought that the children would be walking through the garden.",
        "en",
    ),
    (
        2,
        "Das Wetter war schön, und sie dachten, dass die Kinder durch den Garten gehen würden.",
        "de",
    ),
    (None, "Погода была хорошая, и они думали, что дети будут гулять по саду.", "ru"),
    (4, "Unlabelled words teach nothing.", None),
    (5, None, "xx"),
    (5, "12345", "xx"),
]


@pytest.fixture(scope="module")
def profiles(docs_of):
    return LanguageProfiles.fit(docs_of(EXAMPLES, "lang string"))


def encode_trigram(trigram):
    packed = (ord(trigram[0]) << 42) | (ord(trigram[1]) << 21) | ord(trigram[2])
    return trigram_vectors(np.array([packed], np.uint64), 2048)[0]


def test_text_vector_is_weighted_trigram_sum_independent_of_batch():
    normalised = " abab abab ab été 世界 "
    counts = Counter(
        normalised[start : start + 3] for start in range(len(normalised) - 2)
    )
    weighted_sum = sum(
        round(count**0.5) * encode_trigram(trigram) for trigram, count in counts.items()
    )
    many_trigrams = "".join(map(chr, range(0x4E00, 0x6000)))
    vectors = text_vectors(
        pa.array([many_trigrams, "", "ABAB, abab 12 ab\nE\u0301té 世界!", "?"]), 2048
    )
    assert vectors[2] == pytest.approx(weighted_sum / np.linalg.norm(weighted_sum))
    assert not vectors[[1, 3]].any()


def test_trigram_encoding_is_order_sensitive():
    assert abs(encode_trigram("abc") @ encode_trigram("bac")) / 2048 < 0.1


def test_predicts_language_of_unseen_text_and_und_without_letters(docs_of, profiles):
    expected = {
        "They were walking with the other children.": "en",
        "DIE KINDER WÜRDEN DEN GARTEN SEHEN": "de",
        "Дети думали, что погода будет хорошая.": "ru",
        "1 " * 100_000 + "and then they thought": "en",
        **dict.fromkeys([None, "", " 12 ?! 🙂", "\u0301"], "und"),
    }
    actual = (
        docs_of((None, text) for text in expected)
        .select("text", profiles.predict("text"))
        .collect()
    )
    assert profiles.languages == ("de", "en", "ru")
    assert {text: prediction.lang for text, prediction in actual} == expected
    assert all(
        (
            0.2 < prediction.score <= 1
            if prediction.lang != "und"
            else prediction.score == 0
        )
        for _, prediction in actual
    )


def test_keep_recognised_drops_unknown_scripts_and_preserves_columns(docs_of, profiles):
    rows = [
        *[(1, "the children thought")] * 2,
        (2, "今天天气很好，孩子们在花园里散步。"),
        (3, None),
    ]
    assert_same_rows(
        profiles.keep_recognised(docs_of(rows)),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows[:2]],
    )
    assert profiles.keep_recognised(docs_of([])).isEmpty()


@pytest.mark.parametrize(
    ("examples", "expected"), [([], "und"), ([(1, "same", "b"), (2, "same", "a")], "a")]
)
def test_predicts_und_without_examples_and_breaks_ties_alphabetically(
    docs_of, examples, expected
):
    profiles = LanguageProfiles.fit(docs_of(examples, "lang string"))
    assert (
        docs_of([(1, "same")]).select(profiles.predict("text")["lang"]).first()[0]
        == expected
    )
