"""Command-line interface. Run ``python -m tallyworth COMMAND``, or ``spark-submit`` this package's ``__main__.py``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from tallyworth.catalog import get_jobs
from tallyworth.errors import JobError
from tallyworth.models.holdout import METRICS
from tallyworth.models.value import ValueModel
from tallyworth.plans.dataset import Dataset
from tallyworth.plans.scoring import run_everything, score_files
from tallyworth.plans.stages import stage
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.outputs import OutputTable
from tallyworth.sources.table import Table
from tallyworth.sources.versions import VersionLog

# Options of the `job` command that only some jobs accept.
_JOB_OPTIONS = (
    "refresh",
    "strict",
    "strict_dates",
    "dump_path",
    "requests_path",
    "multiline",
    "measure",
    "run_days",
)


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"tallyworth {arguments.command}")
        .config("spark.ui.enabled", arguments.ui)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )


def _rules(arguments: argparse.Namespace) -> Rules:
    try:
        return Rules(
            **{rule.name: getattr(arguments, rule.name) for rule in fields(Rules)}
        )
    except ValueError as error:
        raise JobError(str(error)) from error


def run(arguments: argparse.Namespace) -> None:
    """Load a CSV dump, clean it, build features, train the value model and score a request file."""
    options = {
        name: getattr(arguments, name)
        for name in ("strict", "strict_dates", "multiline")
    }
    options["rules"] = _rules(arguments)
    run_everything(
        _get_spark_session(arguments),
        arguments.dump_path,
        arguments.requests_path,
        arguments.out,
        **options,
    )


def refresh(arguments: argparse.Namespace) -> None:
    """Rebuild the raw table, the cleaned table and the training table from a CSV dump."""
    rules = _rules(arguments)
    dataset = Dataset(_get_spark_session(arguments), arguments.out, rules)
    dataset.rebuild(
        arguments.dump_path,
        strict=arguments.strict,
        strict_dates=arguments.strict_dates,
    )


def score(arguments: argparse.Namespace) -> None:
    """Score a request file with a saved value model."""
    spark = _get_spark_session(arguments)
    with stage("score"):
        model = ValueModel.load(spark, arguments.model)
        score_files(
            spark,
            model,
            arguments.requests_path,
            arguments.out,
            multiline=arguments.multiline,
        )


def job(arguments: argparse.Namespace) -> None:
    """Run one job on a data directory. If it writes no table itself, save its result under the job's name."""
    job_fn = get_jobs()[arguments.name]
    job_params = inspect.signature(job_fn).parameters
    options = {
        name: getattr(arguments, name)
        for name in _JOB_OPTIONS
        if getattr(arguments, name)
    }
    if (rules := _rules(arguments)) != DEFAULT_RULES:
        options["rules"] = rules
    if "out_dir" in job_params:
        options["out_dir"] = arguments.out
    else:
        options.pop("refresh", None)
    if unsupported := sorted(set(options) - set(job_params)):
        raise JobError(f"job {arguments.name} takes no {', '.join(unsupported)}")

    spark = _get_spark_session(arguments)
    with stage(arguments.name):
        result = job_fn(spark, arguments.data, **options)
        if "out_dir" not in job_params:
            result = OutputTable(spark, arguments.out, arguments.name).write(
                result, refresh=arguments.refresh
            )
    result.show()


def list_jobs(_: argparse.Namespace) -> None:
    """List all jobs with a one-line description of each."""
    for name, job_fn in get_jobs().items():
        print(f"{name:<29}{job_fn.__doc__.splitlines()[0]}")


def paths(arguments: argparse.Namespace) -> None:
    """Print the directories for the current version of a model, or of a table maintained by a feed or stream."""
    version_log = VersionLog(_get_spark_session(arguments), arguments.location)
    for path in (
        version_log.unused_paths() if arguments.unused else version_log.current_paths()
    ):
        print(path)


def compact(arguments: argparse.Namespace) -> None:
    """Compact an updated table into a single directory of plain Parquet files."""
    Table(_get_spark_session(arguments), arguments.location).compact()


_ARGUMENTS = {
    "name": {
        "choices": get_jobs(),
        "metavar": "NAME",
        "help": "one of the jobs that the command `list` names",
    },
    "location": {"help": "a table or model within an output folder"},
    "--data": {"help": "the folder of the input tables"},
    "--out": {"help": "the folder for tables, models and progress"},
    "--model": {"help": "a saved model, such as OUT/value_model"},
    "--dump": {"dest": "dump_path", "help": "headerless CSV files of invoice lines"},
    "--requests": {
        "dest": "requests_path",
        "help": "CSV files of rows to be scored, with a header",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields of the requests may hold line breaks",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "--strict-dates": {
        "action": "store_true",
        "help": "fail on an invoice date that names no day",
    },
    "--measure": {"choices": METRICS, "help": "the error by which models are compared"},
    "--run-days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "the days whose scores are made",
    },
    "--refresh": {"action": "store_true", "help": "replace the table if it exists"},
    "--unused": {
        "action": "store_true",
        "help": "print the folders that are no longer needed instead",
    },
}


def _add_rule_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("business rules")
    for rule in fields(Rules):
        arg_type = date.fromisoformat if rule.type is date else rule.type
        flag = f"--{rule.name.replace('_', '-')}"
        group.add_argument(
            flag, type=arg_type, default=rule.default, help="default: %(default)s"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyworth", description="Customer lifetime value on Spark."
    )
    parser.add_argument(
        "--ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, required: str = "", other_args: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for flag in required.split():
            subparser.add_argument(flag, required=True, **_ARGUMENTS[flag])
        for flag in other_args.split():
            subparser.add_argument(flag, **_ARGUMENTS[flag])
        return subparser

    _add_rule_arguments(
        add_command(
            "run", run, "--dump --requests --out", "--multiline --strict --strict-dates"
        )
    )
    _add_rule_arguments(
        add_command("refresh", refresh, "--dump --out", "--strict --strict-dates")
    )
    add_command("score", score, "--model --requests --out", "--multiline")
    job_options = "--dump --requests --multiline --strict --strict-dates --refresh --measure --run-days"
    _add_rule_arguments(add_command("job", job, "--data --out", f"name {job_options}"))
    add_command("list", list_jobs)
    add_command("paths", paths, other_args="location --unused")
    add_command("compact", compact, other_args="location")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyworth").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
