"""CLI for the corpus jobs. Each job reads a data directory and writes its result to a new Parquet directory."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallycast.llm import queries
from tallycast.llm.tables import write_table
from tallycast.session import session_builder
from tallycast.sources.folders import Folder

Job = Callable[[SparkSession, str], DataFrame]


def _parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for language-model training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="URI of the folder of documents.parquet and labels.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="URI of a new folder for the result"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Job] = queries.ALL_QUERIES
) -> None:
    """Run the selected job, failing fast if the output path already exists."""
    args = _parser(jobs).parse_args(argv)
    active_session = SparkSession.getActiveSession()
    spark = active_session or session_builder(args.command).getOrCreate()
    try:
        if Folder(spark, args.output).exists():
            raise SystemExit(f"{args.output} already exists")
        write_table(args.job(spark, args.data), args.output)
    finally:
        if active_session is None:
            spark.stop()
