"""Run a predefined corpus query and write the result to Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leadtrail.llm import queries
from leadtrail.session import build_session

_QUERIES = (
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.secret_spans,
    queries.license_labels,
    queries.token_round_trip,
    queries.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m leadtrail.llm", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        sub = subcommands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        sub.add_argument("--data", required=True, help="folder of the corpus tables")
        sub.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        sub.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
