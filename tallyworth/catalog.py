"""Job registry and the reference SQL that defines the jobs' expected output."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame

from tallyworth.plans import (
    audits,
    behaviour,
    dataset,
    history,
    incremental,
    publishing,
    reports,
    scoring,
    training,
)
from tallyworth.streaming import jobs as streaming

_JOB_MODULES = (
    dataset,
    publishing,
    incremental,
    training,
    scoring,
    history,
    audits,
    reports,
    behaviour,
    streaming,
)
_SQL_PACKAGES = ("tallyworth.plans", "tallyworth.streaming")


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose positional parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def list_jobs_with_reference_sql() -> list[str]:
    """List the jobs that have reference SQL. The rest use estimates or trained models, so have no SQL equivalent."""
    return [name for name in get_jobs() if name in _load_sql_files()]


def get_reference_sql(name: str) -> str:
    """Return DuckDB SQL that computes a job's expected output from the input tables under the default rules.

    The queries are stored in the ``sql`` directories next to the jobs and are written for clarity, not speed.
    A ``{name}`` placeholder expands to a subquery from the SQL file of that name.
    """
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{get_reference_sql(match[1])})",
        _load_sql_files()[name],
    )
