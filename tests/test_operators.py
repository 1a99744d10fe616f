"""Test reusable operators against brute-force results on random rows with nulls and a hot key."""

import math
from collections import defaultdict
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from latewatch.operators import joins
from latewatch.operators.asof import totals_before_day
from latewatch.operators.bloom import WORDS_SETTING, KeyBloomFilter
from latewatch.operators.copies import get_latest_per_key, number_consecutive_runs
from latewatch.operators.ids import pack_ids, unpack_ids
from latewatch.operators.ranks import (
    exact_percentiles,
    rank_by_fraction,
    top_n_per_group,
)
from latewatch.session import create_local_df
from tests.compare import assert_same_rows

KEYS = ("hot", "hot", "a", "b", "", None)


def test_as_of_totals_include_only_earlier_dates(spark):
    rng = Random(1)
    dates = [
        None,
        *(date(2024, 1, 1) + timedelta(offset) for offset in range(0, 40, 2)),
    ]
    rows = [
        (*map(rng.choice, (KEYS, dates, dates, (1, 5, -2, None))),) for _ in range(300)
    ]
    df = create_local_df(spark, rows, "key string, asked date, known date, amount int")

    def sum_before(key, day, lookback):
        return sum(
            row[3] or 0
            for row in rows
            if row[0] == key and row[2] and 0 < (day - row[2]).days <= lookback
        )

    lookups = {(key, day) for key, day, _, _ in rows if key is not None and day}
    result_df = totals_before_day(
        df,
        "key",
        F.col("asked"),
        F.col("known"),
        {"total": F.col("amount")},
        recent_days=6,
    )
    assert_same_rows(
        result_df,
        [
            (key, day, sum_before(key, day, math.inf), sum_before(key, day, 6))
            for key, day in lookups
        ],
    )


def test_deduplication_keeps_entire_latest_row(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", 2, None),
        ("b", None, "z"),
        ("b", 1, "x"),
        ("b", 1, "y"),
    ]
    df = create_local_df(spark, rows, "key string, version int, value string")
    result_df = get_latest_per_key(df, ["key"], ["version"], copies=F.count("*"))
    assert_same_rows(result_df, [("a", 2, None, 3), ("b", 1, "y", 3)])


def test_non_consecutive_repeat_starts_new_run(spark):
    values = [None, None, "x", "x", "X", "x", None]
    df = create_local_df(
        spark,
        [("k", *row) for row in enumerate(values)],
        "key string, step int, value string",
    )
    result_df = number_consecutive_runs(df, "key", ["step"], ["value"], "run").select(
        "step", "run"
    )
    assert_same_rows(result_df, enumerate([1, 1, 2, 2, 3, 4, 5]))


def test_top_n_per_group(spark):
    df = create_local_df(
        spark, [("a", 1), ("a", 3), ("a", 2), (None, 7)], "key string, value int"
    )
    assert_same_rows(
        top_n_per_group(df, "key", [F.desc("value")], 2),
        [("a", 3, 1), ("a", 2, 2), (None, 7, 1)],
    )


def test_rank_counts_greater_values_within_group(spark):
    rng = Random(2)
    values = [None, 0.0, 1.0, 0.5, 0.5 + 1e-9, *(rng.random() for _ in range(40))]
    rows = [(row_id, rng.choice(KEYS), rng.choice(values)) for row_id in range(300)]
    expected = [
        (
            row_id,
            key,
            value,
            (
                None
                if value is None
                else 1 + sum(k == key and (v or 0) > value for _, k, v in rows)
            ),
        )
        for row_id, key, value in rows
    ]
    df = create_local_df(spark, rows, "number int, key string, value double")
    assert_same_rows(rank_by_fraction(df, "key", "value", "rank"), expected)


def test_percentiles_are_exact(spark):
    rng = Random(3)
    rows = [
        (rng.choice(KEYS), rng.choice((None, 7, rng.randint(-9_000, 9_000))))
        for _ in range(600)
    ]
    rows += [("alone", -1), ("valueless", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    percentiles = (1, 50, 90, 100)
    expected = [
        (key, percentile, sorted(values)[math.ceil(len(values) * percentile / 100) - 1])
        for key, values in groups.items()
        for percentile in percentiles
    ]
    df = create_local_df(spark, rows, "key string, value bigint")
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", percentiles, (1_000, 10)), expected
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    df = create_local_df(spark, [(key,) for key in KEYS], "key string")
    dimension_df = create_local_df(
        spark, [("hot", 1), ("", 2), (None, 3), ("unused", 4)], "key string, value int"
    )
    assert_same_rows(
        joins.lookup_join(df, dimension_df, "key", how=how),
        df.join(dimension_df, "key", how),
    )


@pytest.mark.parametrize("words", ["1", "1000"])
def test_matching_is_exact_regardless_of_bloom_filter_saturation(
    spark, configure, words
):
    configure({WORDS_SETTING: words})
    df = create_local_df(spark, enumerate(KEYS), "number int, key string")
    batch_df = create_local_df(
        spark,
        [("hot",), ("hot",), (None,), *((f"unused {n}",) for n in range(300))],
        "key string",
    )
    assert_same_rows(joins.matching(df, batch_df, "key"), [(0, "hot"), (1, "hot")])
    candidates_df = KeyBloomFilter(batch_df).possible(df)
    excluded_df = KeyBloomFilter(batch_df).ruled_out(df)
    assert candidates_df.count() == (len(KEYS) if words == "1" else 3)
    assert_same_rows(candidates_df.union(excluded_df), df)


def test_top_n_per_group_is_exact_for_large_n(spark):
    df = spark.range(300_000).selectExpr("'all' AS scope", "id")
    result_df = top_n_per_group(df, "scope", [F.desc("id")], 1001)
    assert_same_rows(
        result_df, [("all", 300_000 - rank, rank) for rank in range(1, 1002)]
    )


def test_id_packing_round_trips_without_collisions(spark):
    # Synthetic IDs that are hexadecimal, almost hexadecimal, or the byte encoding of another ID.
    ids = [
        "0f" * 16,
        "0F" * 16,
        "",
        "0",
        "00",
        "0000",
        "\0",
        "61",
        "a",
        "0161",
        "ab",
        "ab ",
        "abc\n",
        "é",
        "１２",
        None,
    ]
    packed_df = pack_ids(
        create_local_df(
            spark, zip(ids, ids, strict=True), "order_id string, text string"
        )
    )
    encodings = {
        row.text: row.order_id and bytes(row.order_id) for row in packed_df.collect()
    }
    assert (
        len(set(encodings.values())) == len(ids)
        and len(encodings["0f" * 16]) == 17
        and encodings[None] is None
    )
    assert dict(unpack_ids(packed_df).collect()) == dict(zip(ids, ids, strict=True))
