"""Command-line interface that runs a corpus operator on input tables and writes the result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scoutline.llm import queries
from scoutline.session import build_session
from scoutline.sources.scratch import job_scratch

QUERIES = (
    queries.html_extraction,
    queries.language_id,
    queries.quality_rules,
    queries.ngram_jaccard_join,
    queries.embedding_dedup,
    queries.secret_scan,
    queries.personal_data,
    queries.license_scan,
    queries.temperature_mixture,
    queries.sentencepiece_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query."""
    parser = ArgumentParser(
        prog="scoutline.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        sub = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        sub.add_argument("--tables", required=True, help="folder of the input tables")
        sub.add_argument(
            "--output", required=True, help="new folder for the Parquet result"
        )
        sub.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with job_scratch(spark):
        args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
