"""Test that token IDs match the tokenizers library and round-trip through the rANS codec and token files."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models

from latewatch.llm import rans, tokenizing
from latewatch.llm.token_files import read_token_files, write_token_files
from latewatch.llm.tokenizing import Vocabulary
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, library_ids, generate_text

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def encode_texts(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_token_ids_match_full_text_encoding_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 10_000)
    rng = Random(1)
    vocabulary = Vocabulary.load(name, end_id=2)
    fragments = [
        *"ab Z'sl1.,!\n\n \t\r-é×世Σİ\xa0\x85\u2003\u0301",
        "<|endoftext|>",
        " the",
        "'ll",
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(500)
        ]
        assert encode_texts(vocabulary, texts) == [
            [*library_ids(name, text), 2] for text in texts
        ]


def test_encodes_full_text_when_tokens_span_word_boundaries():
    token_to_id = {"a": 0, " ": 1, "a ": 2, "a a": 3}
    tokenizer = Tokenizer(models.BPE(token_to_id, [("a", " "), ("a ", "a")]))
    assert encode_texts(
        Vocabulary(tokenizer.to_str(), end_id=4, size=5), ["aaa a"]
    ) == [[0, 0, 3, 4]]


@pytest.fixture(scope="module")
def skewed():
    ids = (np.random.default_rng(1).zipf(1.3, 50_003) % 70_000).astype(np.uint32)
    return ids, rans.FrequencyTable.from_counts(np.bincount(ids, minlength=70_001))


def test_encoded_block_size_is_close_to_entropy(skewed):
    ids, freq_table = skewed
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    block = rans.encode_block(ids, freq_table)
    assert entropy_bytes < len(block) < 1.03 * entropy_bytes
    assert np.array_equal(rans.decode_block(block, freq_table), ids)


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (699, 701), (700, 1400), (49_990, 60_000), (5, 5)]
)
def test_decodes_token_range_from_checkpoint(skewed, start, stop):
    ids, freq_table = skewed
    block = rans.encode_block(ids, freq_table, lanes=70, rows=10)
    assert np.array_equal(
        rans.decode_block(block, freq_table, start, stop), ids[start:stop]
    )


@pytest.mark.parametrize("ids", [[], [3], [3] * 2000])
def test_single_symbol_table_round_trips_and_rejects_other_ids(ids):
    freq_table = rans.FrequencyTable.from_counts(np.array([0, 0, 0, 10**15]))
    assert (
        rans.decode_block(
            rans.encode_block(np.array(ids), freq_table), freq_table
        ).tolist()
        == ids
    )
    with pytest.raises(ValueError, match="no slot"):
        rans.encode_block(np.array([1]), freq_table)


def test_detects_corruption_and_decodes_unaffected_ranges(skewed):
    ids, freq_table = skewed
    block = rans.encode_block(ids, freq_table, lanes=64, rows=64)
    # These blocks are intentionally corrupted.
    bit_flipped = block[:-900] + bytes([block[-900] ^ 1]) + block[-899:]
    for corrupt_block in (bit_flipped, block[:-500], block[:10], b"?" + block[1:]):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode_block(corrupt_block, freq_table)
    assert np.array_equal(
        rans.decode_block(bit_flipped, freq_table, 0, 40_000), ids[:40_000]
    )


def test_token_files_store_all_rows_sorted_by_doc_id(spark, docs_of, tmp_path):
    rng = Random(2)
    rows = [
        (rng.randint(-(2**62), 2**62), text)
        for text in (*EDGE_CASE_TEXTS, *(generate_text(rng, 40) for _ in range(60)))
    ]
    rows += [(None, "no id"), (7, "twice"), (7, "twice")]
    write_token_files(
        docs_of(rows),
        str(tmp_path),
        Vocabulary.load(WORDS, end_id=2),
        files=5,
        block_tokens=500,
    )

    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = np.array([*library_ids(WORDS, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)
    assert_same_rows(
        read_token_files(spark, str(tmp_path), expected[9][1] - 1, expected[30][1]),
        expected[9:30],
    )

    tables = [
        pq.read_table(path)
        for path in sorted(Path(tmp_path, "blocks").glob("*.parquet"))
    ]
    stored_ids = [
        doc_id
        for table in tables
        for block in table["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert len(tables) == 5 and stored_ids == [row[0] for row in expected]


def test_empty_input_writes_empty_token_files(spark, docs_of, tmp_path):
    write_token_files(docs_of([]), str(tmp_path), Vocabulary.load(WORDS, end_id=2))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
