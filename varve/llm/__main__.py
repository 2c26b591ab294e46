"""Corpus job CLI. Usage: ``python -m varve.llm JOB --data DIR --output OUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from varve.llm import jobs
from varve.session import build_session, temporary_tables

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_verdicts,
        jobs.document_quality,
        jobs.document_likelihoods,
        jobs.near_duplicate_documents,
        jobs.near_duplicate_embeddings,
        jobs.repeated_passages,
        jobs.source_mix,
        jobs.token_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by ``argv`` and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m varve.llm")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument("--output", required=True, help="a new Parquet folder")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.job)
    with temporary_tables(spark):
        JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
