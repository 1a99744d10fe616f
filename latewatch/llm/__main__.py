"""Run one corpus operator with production settings, and write its result to a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from latewatch.llm import queries
from latewatch.session import build_session

# Jobs that return a DataFrame, which is written as Parquet.
QUERIES = {
    "main-text": queries.page_main_texts,
    "language": queries.language_predictions,
    "exact-duplicates": queries.exact_duplicate_groups,
    "near-duplicates": queries.near_duplicate_classes,
    "fingerprints": queries.document_fingerprints,
    "personal-data": queries.personal_data_spans,
    "toxicity": queries.toxicity_scores,
    "mixing": queries.mixing_rates,
    "packing": queries.packed_sequences,
}
# Jobs that write their own output in a custom format.
WRITERS = {"token-files": queries.write_corpus_tokens}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m latewatch.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (QUERIES | WRITERS).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "tables",
            help="the folder with documents.parquet, labels.parquet or pages.parquet",
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if args.job in WRITERS:
        WRITERS[args.job](spark, args.tables, args.output)
    else:
        QUERIES[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
