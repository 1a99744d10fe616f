"""Test the corpus queries and pipeline on the sample tables."""

import html
import re
import zlib
from hashlib import sha256
from itertools import accumulate
from random import Random

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from latewatch.llm import queries
from latewatch.llm.identifiers import KINDS, find_mentions
from latewatch.llm.plain_sql import EXACT_DUPLICATE_GROUPS
from latewatch.session import materialize
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    library_ids,
    generate_text,
    shingle_set,
)


def read_table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def test_token_files_round_trip_all_documents(spark, sample_dir):
    docs_pdf = read_table(sample_dir, "documents").sort_values("doc_id")
    token_ids = [
        np.array([*library_ids("word_bpe_49k.json", text), 2], "<u4")
        for text in docs_pdf.text
    ]
    expected = zip(
        docs_pdf.doc_id,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert_same_rows(queries.token_file_round_trip(spark, sample_dir), expected)


def test_exact_duplicate_groups_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, medium_dir),
        medium_dir,
        EXACT_DUPLICATE_GROUPS,
    )


def test_identifiers_in_random_text_yield_only_rule_based_spans(spark, medium_dir):
    expected = []
    for doc in read_table(medium_dir, "documents").itertuples():
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, end, _, kind in find_mentions(doc.text)
            if kind
        )
        expected.append(
            (
                doc.doc_id,
                *map(spans.count, KINDS),
                sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    assert_same_rows(queries.personal_data_spans(spark, medium_dir), expected)


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions_pdf = (
        queries.language_predictions(spark, medium_dir)
        .toPandas()
        .merge(read_table(medium_dir, "documents"))
    )
    assert list(predictions_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions_pdf.doc_id
    ]
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() >= 0.99


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    scores_pdf = (
        queries.toxicity_scores(spark, large_dir)
        .where("held_out")
        .toPandas()
        .merge(read_table(large_dir, "labels"))
    )
    positive_rates = scores_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_expected_token_shares_match_domain_weights(spark, medium_dir):
    rates_pdf = queries.mixing_rates(spark, medium_dir).toPandas()
    domain_totals = (rates_pdf.rate * rates_pdf.tokens) @ pd.DataFrame(
        list(rates_pdf.posterior)
    )
    assert (domain_totals / rates_pdf.tokens.sum()).to_dict() == pytest.approx(
        queries.DOMAIN_WEIGHTS, abs=1e-3
    )


def test_extracts_article_text_from_pages(spark, medium_dir):
    expected = []
    for page in read_table(medium_dir, "pages").itertuples():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, texts))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, medium_dir), expected)


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_dir, monkeypatch
):
    stage_outputs = {}

    def materialize_and_capture(df, name):
        stage_outputs[name] = materialize(df, name)
        return stage_outputs[name]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    pieces_pdf = corpus_pipeline.run(spark, sample_dir).toPandas()
    stage_dfs = [
        queries.read_table(spark, sample_dir, "documents"),
        *list(stage_outputs.values())[:-1],
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    source, recognised, exact_deduped, near_deduped, mixed = (
        set(df.collect()) for df in stage_dfs
    )
    assert source >= recognised > exact_deduped > near_deduped > mixed and len(
        recognised
    ) >= 0.98 * len(source)
    assert len(exact_deduped) == len({row.text.encode().lower() for row in recognised})
    shingles = [shingle_set(row.text) for row in near_deduped]
    assert all(
        len(a & b) < 0.85 * len(a | b)
        for i, a in enumerate(shingles)
        for b in shingles[:i]
        if a & b
    )
    assert sorted(pieces_pdf.doc_id[pieces_pdf.piece == 0]) == sorted(
        row.doc_id for row in mixed
    )
    assert pieces_pdf.groupby("sequence_id").length.sum().max() <= 2048


def run_stages(spark, docs_df, data_dir):
    spark.range(0).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(data_dir)), name)
        yield docs_df


def test_all_stages_handle_edge_case_rows_without_labels(spark, docs_of, tmp_path):
    text = generate_text(Random(1), 200)
    retained_rows = [
        *enumerate(EDGE_CASE_TEXTS[3:]),
        (None, "no id"),
        (20, text),
        (30, "twice"),
    ]
    near_duplicate = (21, f"{text} more")
    exact_duplicates = [(30, "twice"), (29, "TWICE")]
    rows = [
        *retained_rows,
        near_duplicate,
        *exact_duplicates,
        *((None, text) for text in EDGE_CASE_TEXTS[:3]),
    ]
    *filtered_dfs, pieces_df = run_stages(
        spark, docs_of([(*row, None) for row in rows], "lang string"), tmp_path
    )
    for actual_df, expected in zip(
        filtered_dfs, (rows[:-3], rows[:-5], retained_rows, retained_rows), strict=True
    ):
        assert_same_rows(
            actual_df, [(*row, None, *CONFLICTING_COLUMN_NAMES) for row in expected]
        )
    assert_same_rows(
        pieces_df.where("piece = 0").select("doc_id"),
        [row[:1] for row in retained_rows],
    )


def test_all_stages_handle_empty_input(spark, docs_of, tmp_path):
    assert all(
        df.isEmpty() for df in run_stages(spark, docs_of([], "lang string"), tmp_path)
    )
