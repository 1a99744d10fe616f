"""Synthetic texts and helpers for the corpus tests."""

from __future__ import annotations

import os
from functools import cache
from random import Random

from tokenizers import Tokenizer

CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "hash",
    "content",
    "copies",
    "bucket",
    "class_id",
    "ids",
    "length",
    "word",
    "rate",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "x",
    "É 世界 🙂\x00",
    "a<|endoftext|>b",
    "long " * 30_000,
    "z" * 20_000,
)


def generate_text(rng: Random, num_words: int, alphabet: str = "abcdefgh") -> str:
    """Generate random text in which five-word shingles are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def shingle_set(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


@cache
def library_ids(name: str, text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text in one call to the tokenizers library."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
