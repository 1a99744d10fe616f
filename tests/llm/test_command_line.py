"""Tests that the CLI writes each operator's result and never overwrites existing output."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from latewatch.llm.__main__ import main
from latewatch.llm.queries import page_main_texts
from latewatch.llm.token_files import read_token_files
from tests.compare import assert_same_rows
from tests.llm.texts import library_ids

TEXTS = [None, "one two three four five six", "One two  three four five six", "seven"]


@pytest.fixture
def tables(docs_of, tmp_path) -> str:
    docs_of(enumerate(TEXTS)).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_job_writes_result_and_rejects_overwrite(spark, sample_dir, tmp_path):
    output = str(tmp_path / "articles")
    main(["main-text", sample_dir, output])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["main-text", sample_dir, output])
    assert_same_rows(spark.read.parquet(output), page_main_texts(spark, sample_dir))


def test_token_files_round_trip_and_reject_overwrite(spark, tables, tmp_path):
    output = str(tmp_path / "tokens")
    main(["token-files", tables, output])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["token-files", tables, output])
    actual = {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in read_token_files(spark, output).collect()
    }
    assert actual == {
        doc_id: [*library_ids("word_bpe_49k.json", text or ""), 2]
        for doc_id, text in enumerate(TEXTS)
    }


def test_fingerprints_ignore_case_and_extra_whitespace(spark, tables, tmp_path):
    output = str(tmp_path / "fingerprints")
    main(["fingerprints", tables, output])
    empty, original, reformatted, unrelated = rows = sorted(
        spark.read.parquet(output).collect()
    )
    assert [row.distinct_shingles for row in rows] == [0, 2, 2, 1]
    assert (
        empty.fingerprint == ""
        and original.fingerprint == reformatted.fingerprint != unrelated.fingerprint
    )
