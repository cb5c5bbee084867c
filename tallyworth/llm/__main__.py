"""CLI for a single corpus job. Run ``python -m tallyworth.llm JOB DATA OUT``, or pass this file to spark-submit."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyworth.llm import jobs

JOBS = (
    jobs.substring_dedup,
    jobs.benchmark_contamination,
    jobs.toxicity_scores,
    jobs.near_duplicate_classes,
    jobs.language_predictions,
    jobs.source_mixture,
    jobs.license_report,
    jobs.quality_scores,
    jobs.token_counts,
    jobs.document_fingerprints,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tallyworth.llm", description="Run one job over a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "data", help="the folder of the tables documents, labels and benchmark"
        )
        subparser.add_argument("out", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(args.job.__name__)
        .config("spark.ui.enabled", False)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )
    args.job(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
