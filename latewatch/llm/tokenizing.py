"""Tokenize texts using a vocabulary file from the ``tokenizers`` library.

The library spends most of its time normalising and splitting text, and words repeat heavily in a corpus. If the
tokenizer encodes words independently, each distinct word is therefore tokenized once and cached.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from latewatch.llm.batches import to_binary_array, flatten_to_numpy, lengths_to_offsets

# Size limit of the word-to-token-ids cache in each Python worker.
REMEMBERED_BYTES = 48 << 20

_WORDS_PER_CALL = 200
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"
_WORDWISE_STEPS = {"NFC", "Lowercase", "Replace", "Split", "ByteLevel", "Whitespace"}
_PROBE_TEXT = " It's  one, of 12 34 , end.\nNext a\t b \n\nc\N{NO-BREAK SPACE} É! \N{COMBINING TILDE}x 'll 世 界   z "


def _byte_mask(*byte_groups: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(chain(*byte_groups)))


# UTF-8 lead byte masks: characters that cannot be whitespace, ASCII letters, and punctuation that may follow a word.
_VISIBLE = _byte_mask(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))
_LETTER = _byte_mask(string.ascii_letters.encode())
_PUNCTUATION = _byte_mask(b'!"#$%&()*+,-./:;?')
# Continuation bytes that, after lead byte 0xC3, encode the letters from À to ÿ.
_ACCENTED = _byte_mask(range(0x80, 0x97), range(0x98, 0xB7), range(0xB8, 0xC0))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task, and its end-of-document token id."""

    definition: str
    end_id: int
    size: int

    @classmethod
    def load(cls, name: str, end_id: int, directory: str | None = None) -> Vocabulary:
        """Load the JSON file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, max_id + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for non-null texts, appending ``end_id`` to each as the only special token."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = self.ids = pa.array([], pa.binary())

        # Word boundaries are marked by either a suffix on the last token or a leading space on the first.
        settings = json.loads(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.suffix = settings["model"].get("end_of_word_suffix")
        is_boundary = [
            token.endswith(self.suffix) if self.suffix else token.startswith("Ġ")
            for token in vocabulary
        ]
        self.is_marked = np.bincount(list(vocabulary.values()), is_boundary) > 0
        self.encode = (
            self._word_by_word
            if self._keeps_words_apart(settings)
            else self._text_by_text
        )

    def _keeps_words_apart(self, settings: dict) -> bool:
        stages = [
            settings[name]
            for name in ("normalizer", "pre_tokenizer")
            if settings.get(name)
        ]
        step_types = {
            step["type"] for stage in stages for step in _get_stage_steps(stage)
        }
        strips_whitespace = any(
            token["lstrip"] or token["rstrip"] for token in settings["added_tokens"]
        )
        if (
            strips_whitespace
            or not settings.get("pre_tokenizer")
            or not step_types <= _WORDWISE_STEPS
        ):
            return False
        if len(self.tokenizer.pre_tokenizer.pre_tokenize_str("one, two three")) != 4:
            return False
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(f"a{token['content']}b" for token in settings["added_tokens"]),
            ]
        )
        return np.array_equal(
            self._word_by_word(probe)[0], self._text_by_text(probe)[0]
        )

    def _text_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.string()).to_pylist()
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_to_numpy(texts)
        split_offsets = _find_split_offsets(data, offsets)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        ids, word_offsets = flatten_to_numpy(
            self._ids_of_words(words.dictionary).take(words.indices), "<u4"
        )
        return ids, word_offsets[np.searchsorted(split_offsets, offsets)]

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self.words = self.ids = pa.array([], pa.binary())
        input_indices = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses).cast(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self.words
        ) + np.arange(len(misses))
        ids = self._ids_of_plain_words(plain_words), to_binary_array(
            *self._text_by_text(other_words)
        )
        self.words, self.ids = pa.concat_arrays(
            [self.words, plain_words, other_words]
        ), pa.concat_arrays([self.ids, *ids])
        return self.ids.take(cache_indices)

    def _ids_of_plain_words(self, words: pa.Array) -> pa.Array:
        """Tokenize concatenated words to amortize call overhead, then split the ids at word boundary markers."""
        data, offsets = flatten_to_numpy(words)
        ids, _ = self._text_by_text(
            to_binary_array(data, np.append(offsets[:-1:_WORDS_PER_CALL], len(data)))
        )
        boundaries = np.flatnonzero(self.is_marked[ids])
        if len(boundaries) != len(words):
            return to_binary_array(*self._text_by_text(words))
        return to_binary_array(
            ids,
            (
                np.append(0, boundaries + 1)
                if self.suffix
                else np.append(boundaries, len(ids))
            ),
        )


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets no token spans: between texts, before a word's space, after its letters, after a single newline."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    candidates = np.flatnonzero(data[2:-1] < ord("A")) + 2
    prev2_byte, prev_byte, curr_byte, next_byte = (
        data[candidates + shift] for shift in range(-2, 2)
    )
    ends_word = _LETTER[prev_byte] | ((prev2_byte == 0xC3) & _ACCENTED[prev_byte])
    is_split[
        candidates[
            ((curr_byte == ord(" ")) & _VISIBLE[next_byte])
            | (ends_word & _PUNCTUATION[curr_byte])
        ]
    ] = True
    is_split[
        candidates[_VISIBLE[prev_byte] & (curr_byte == ord("\n")) & _LETTER[next_byte]]
        + 1
    ] = True
    return np.flatnonzero(is_split)


def _get_stage_steps(stage: dict) -> list[dict]:
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks.

    Tokenizer parallelism is disabled by default because Spark already uses every core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)
