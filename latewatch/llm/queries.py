"""Run the operators with production settings on a directory of ``documents``, ``labels`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.domains import DomainClassifier
from latewatch.llm.exact_duplicates import ExactDuplicates
from latewatch.llm.fingerprints import BottomK, to_hex
from latewatch.llm.identifiers import KINDS
from latewatch.llm.language import LanguageProfiles
from latewatch.llm.main_text import main_text
from latewatch.llm.mixing import FittedMixture, Mixture
from latewatch.llm.near_duplicates import NearDuplicates
from latewatch.llm.packing import split_into_pieces, pack_pieces
from latewatch.llm.personal_data import PersonalDataFinder
from latewatch.llm.selection import sample_labelled_examples
from latewatch.llm.token_files import read_token_files, write_token_files
from latewatch.llm.tokenizing import Vocabulary
from latewatch.llm.toxicity import ToxicityModel
from latewatch.session import scratch_path

# Deduplicate texts ignoring ASCII case, keeping the latest document (largest id).
KEEP_LATEST_DEDUP = ExactDuplicates(keep="largest", fold_ascii_case=True)

# Target fractions of training tokens: high-quality text by language, plus a small share of text labelled low quality.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.11, LOW_QUALITY: 0.05}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def write_corpus_tokens(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the token ids of all documents to a new directory of encoded blocks, in ascending ``doc_id`` order."""
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        Vocabulary.load("word_bpe_49k.json", end_id=2),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, token count and checksum."""
    path = scratch_path(spark, "token-files")
    write_corpus_tokens(spark, data_dir, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return NearDuplicates().classes(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based match counts and digest, plus all spans formatted as ``kind:start:end``."""

    def format_spans(spans: str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_matches(kind: str) -> Column:
        return (
            F.size(F.filter("by_rule", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans_df = PersonalDataFinder().find(read_table(spark, data_dir, "documents")).spans
    return spans_df.withColumn(
        "by_rule", F.filter("spans", lambda span: span.by_rule)
    ).select(
        "doc_id",
        *map(count_rule_matches, KINDS),
        F.sha2(format_spans("by_rule"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded bottom-k sketch and estimated distinct shingle count."""
    bottom_k = BottomK()
    sketches = read_table(spark, data_dir, "documents").select(
        "doc_id", bottom_k.sketch("text").alias("sketch")
    )
    return sketches.select(
        "doc_id",
        to_hex("sketch").alias("fingerprint"),
        bottom_k.distinct_shingles("sketch").alias("distinct_shingles"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with their checksum."""
    pieces = split_into_pieces(docs, Vocabulary.load("byte_bpe_50k.json", end_id=0))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds, marked ``held_out``, is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    profiles = LanguageProfiles.fit(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), profiles.predict("text").alias("nearest")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("nearest.lang").alias("lang_pred"), "nearest.score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in one of five folds, marked ``held_out``, are excluded from training."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    model = ToxicityModel.fit(
        sample_labelled_examples(docs, labels.filter(~held_out), "toxic")
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates, capped at 4, that meet the domain weights and preserve the corpus size."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return fit_domain_mix(docs, labels, max_rate=4).rates


def fit_domain_mix(
    docs: DataFrame, labels: DataFrame, max_rate: float
) -> FittedMixture:
    """Fit a mixture to ``DOMAIN_WEIGHTS``, training the domain classifier on documents that have a quality label."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    examples = sample_labelled_examples(docs, labels, "quality").select(
        "text", domain.alias("domain")
    )
    return Mixture(DOMAIN_WEIGHTS, max_rate).fit(
        docs, DomainClassifier.fit(examples, DOMAIN_WEIGHTS)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    groups = KEEP_LATEST_DEDUP.groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn(
        "n_chars", _char_count("text")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _char_count(text_col: str) -> Column:
    return F.length(text_col).cast("long")
