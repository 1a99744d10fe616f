"""Tests for bronze ingestion, CSV exports and ad hoc SQL. All review comments and malformed files are synthetic."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from latewatch.schemas import LANDING_COLUMNS, SOURCE_SCHEMAS
from latewatch.session import create_local_df
from latewatch.sources.adhoc import existing_ids, run_sql
from latewatch.sources.bronze import Batch, LandingError, verify_row_count
from latewatch.sources.csv_files import CsvSource, load_csv, read_csv, write_csv
from latewatch.sources.increments import Increment, parse_watermark
from latewatch.sources.parquet import ParquetSource
from tests.compare import assert_same_rows, collect_rows
from tests.rows import at, bronze_row, order, product, review, seller

FIRST = Batch.named("20240101T020000")
SECOND = Batch.named("20240102T020000")
REVIEW_HEADER = ",".join(SOURCE_SCHEMAS["order_reviews"].names)


def test_reingestion_overwrites_only_the_same_batch(lake, source_of):
    sellers = source_of(sellers=[seller("a"), seller("b")])["sellers"]
    assert [
        lake.bronze.land("sellers", batch, sellers) for batch in (FIRST, SECOND)
    ] == [2, 2]
    assert lake.bronze.land("sellers", FIRST, sellers.limit(0)) == 0

    assert Path(
        lake.bronze.path, "sellers/ingestion_date=2024-01-01/batch_id=20240101T020000"
    ).is_dir()
    assert lake.bronze.landings("sellers") == [FIRST, SECOND]
    stored_df = lake.bronze.read("sellers").select("seller_id", *LANDING_COLUMNS)
    assert_same_rows(
        stored_df,
        [(seller_id, SECOND.batch_id, date(2024, 1, 2)) for seller_id in "ab"],
    )


def test_read_batch_scans_only_its_files_across_ingestion_dates(lake, source_of):
    rows = [
        bronze_row(order("a"), "007"),
        bronze_row(order("a"), "007", "2024-01-02"),
        bronze_row(order("b"), "7"),
    ]
    lake.bronze.land_many("shop_orders", source_of(bronze_orders=rows)["bronze_orders"])
    batch_df = lake.bronze.read_batch("shop_orders", "007")
    assert_same_rows(
        batch_df.select(*LANDING_COLUMNS),
        [("007", date(2024, 1, 1)), ("007", date(2024, 1, 2))],
    )
    assert all("batch_id=007" in path for path in batch_df.inputFiles())
    assert lake.bronze.read_batch("shop_orders", "never").isEmpty()


@pytest.mark.parametrize(
    "batch_id", ["run 1", "2024-01-01T02:00:00+00:00", "*", "a/b", "{é}%41"]
)
def test_read_batch_handles_special_characters_in_batch_id(lake, source_of, batch_id):
    rows = [bronze_row(order("wanted"), batch_id), bronze_row(order("other"), "plain")]
    assert lake.bronze.read_batch("shop_orders", batch_id).isEmpty()
    lake.bronze.land_many("shop_orders", source_of(bronze_orders=rows)["bronze_orders"])
    batch_df = lake.bronze.read_batch("shop_orders", batch_id)
    assert_same_rows(batch_df.select("order_id", "batch_id"), [("wanted", batch_id)])


@pytest.mark.parametrize("batch_id", ["", "../up", "a b", "*", "_hidden"])
def test_new_batch_rejects_invalid_id(batch_id):
    with pytest.raises(ValueError, match="batch id"):
        Batch(batch_id, date(2024, 1, 1))


def test_verify_row_count_raises_on_mismatch(spark):
    with pytest.raises(LandingError, match="wrote 3 rows but read back 2"):
        verify_row_count(spark.range(2), 3, "batch")


def land_products(lake, batch, rows, schema):
    create_local_df(lake.spark, rows, schema).write.parquet(
        f"{lake.bronze.path}/products/{batch.folder}"
    )


def test_drifted_types_are_cast_to_declared_schema(lake):
    land_products(
        lake,
        FIRST,
        [("a", 3.0), ("b", None)],
        "product_id string, product_weight_g double",
    )
    land_products(
        lake, SECOND, [("c", -4)], "product_id string, product_width_cm bigint"
    )
    products = lake.bronze.read_drifting("products")
    assert (
        products.drop(*LANDING_COLUMNS).schema.simpleString()
        == SOURCE_SCHEMAS["products"].simpleString()
    )
    actual_df = products.select("product_id", "product_weight_g", "product_width_cm")
    assert_same_rows(actual_df, [("a", 3, None), ("b", None, None), ("c", None, -4)])


@pytest.mark.parametrize(
    ("value", "kind"), [(2.5, "double"), (2**31, "bigint"), ("heavy", "string")]
)
def test_lossy_cast_of_drifted_type_raises(lake, value, kind):
    land_products(
        lake, FIRST, [("a", value)], f"product_id string, product_weight_g {kind}"
    )
    with pytest.raises(PySparkException, match="without loss"):
        lake.bronze.read_drifting("products").collect()


def test_csv_round_trip_preserves_arbitrary_text(lake, source_of):
    rng = Random(4)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "NULL",
        "\\N",
        "é",
        "🙂",
        "\N{BOM}",
        "a",
    ]
    texts = [
        *tokens,
        "x" * 30_000,
        *("".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(1_500)),
    ]
    rows = [
        review(
            rng.choice(texts),
            None,
            -1,
            created="2024-03-10 02:30:00.000001",
            title=text,
            message=text,
        )
        for text in texts
    ]
    reviews = source_of(order_reviews=[*rows, rows[0], review(None, None, None)])[
        "order_reviews"
    ]
    write_csv(reviews, lake.path("export"))
    assert_same_rows(
        load_csv(lake.path("export"), "order_reviews", lake.table("source", "reviews")),
        reviews,
    )


def test_read_csv_strips_bom_and_carriage_return_from_header(spark, tmp_path):
    path = tmp_path / "categories.csv"
    path.write_bytes(
        '\N{BOM}product_category_name,product_category_name_english\r\nmóveis,"a, b"\r\n,\r\n'.encode()
    )
    actual_df = read_csv(spark, str(path), SOURCE_SCHEMAS["category_translation"])
    assert_same_rows(actual_df, [("móveis", "a, b"), (None, None)])


@pytest.mark.parametrize(
    "content",
    [
        f"{REVIEW_HEADER}\nr,o,five,,,,\n",
        f"{REVIEW_HEADER}\nr,o,5,,,last week,\n",
        f"{REVIEW_HEADER}\nr,o,5\n",
        f"{REVIEW_HEADER.replace('review_id,order_id', 'order_id,review_id')}\no,r,5,,,,\n",
    ],
    ids=["number", "time", "too few fields", "header"],
)
def test_load_csv_writes_nothing_on_schema_mismatch(lake, tmp_path, content):
    (tmp_path / "reviews.csv").write_text(content)
    target = lake.table("source", "reviews")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_csv(str(tmp_path / "reviews.csv"), "order_reviews", target)
    assert not target.exists()


def test_csv_incremental_extract_matches_parquet(spark, sample_dir, tmp_path):
    parquet_source = ParquetSource(spark, sample_dir)
    csv_source = CsvSource(spark, str(tmp_path))
    for table in ("shop_orders", "order_items"):
        write_csv(parquet_source[table], csv_source.path_of(table))
    increment = Increment("order_purchase_timestamp", at("2024-01-01"))
    assert list(csv_source) == ["shop_orders", "order_items"]
    assert_same_rows(
        csv_source.extract("order_items", increment),
        parquet_source.extract("order_items", increment),
    )


def test_watermarks_are_parsed_as_naive_timestamps():
    assert parse_watermark("2024-09-29 01:58:41.5") == at("2024-09-29 01:58:41.500000")
    assert parse_watermark("") is parse_watermark(None) is None
    with pytest.raises(ValueError, match="not a timestamp"):
        parse_watermark("2024-13-01")


def test_run_sql_binds_parameters_to_prevent_injection(spark, source_of):
    payload = "x' OR '1' = '1"
    source = source_of(
        shop_orders=[
            order("a", "2024-03-10 02:30", status=payload),
            order("b", "2024-03-10 03:00"),
        ]
    )
    query = "SELECT order_id FROM shop_orders WHERE order_status = :status AND order_purchase_timestamp >= :since"
    assert collect_rows(
        run_sql(
            spark, source, query, {"status": payload, "since": at("2024-03-10 02:30")}
        )
    ) == [("a",)]
    with pytest.raises(AnalysisException, match="since"):
        run_sql(spark, source, query, {"status": "shipped"})


def test_existing_ids_returns_all_ids_unless_limited(source_of):
    products = source_of(products=[product("c"), product("a"), product("b")])[
        "products"
    ]
    assert [
        existing_ids(products, "product_id", limit).count() for limit in (None, 0)
    ] == [3, 3]
    assert collect_rows(existing_ids(products, "product_id", 2)) == [("a",), ("b",)]
