"""Tests that training and estimation jobs return finite results for a single customer and handle empty input."""

from datetime import date

import numpy as np
import pytest

from tallyworth.catalog import list_jobs_with_reference_sql, get_jobs
from tallyworth.errors import JobError
from tallyworth.sources.inputs import (
    INVOICE_DUMP,
    INVOICE_FEED,
    INVOICE_LINES,
    ORDER_DAYS,
    SCORING_REQUESTS,
)
from tests.odd_shop import csv_line
from tests.support import make_history, to_pandas, write_input

JOBS_WITHOUT_REFERENCE = [
    name for name in get_jobs() if name not in list_jobs_with_reference_sql()
]

JOBS_REQUIRING_MULTIPLE_CUSTOMERS = {
    "cross_validate_value_model",
    "fit_spend_model",
    "fitted_customer_value",
    "lookalike_customers",
    "select_value_model",
    "value_model_lift",
}

JOBS_REQUIRING_SAVED_MODEL = {
    "backfill_score_history",
    "batch_score_requests",
    "explain_predictions",
    "lifetime_value_run",
    "retrain_and_promote_model",
    "score_customers",
    "stream_score_requests",
}


@pytest.fixture(scope="module")
def lone_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("lone")
    lines = make_history("7", "01/05/11 1@10; 02/05/11 1@20; 11/01/11 1@5")
    write_input(data_dir, INVOICE_LINES, lines)
    write_input(
        data_dir,
        INVOICE_DUMP,
        [(i, "dump.csv", csv_line(row)) for i, row in enumerate(lines)],
    )
    write_input(data_dir, INVOICE_FEED, [])
    write_input(
        data_dir,
        ORDER_DAYS,
        [("7", date(2011, month, 5), 10.0, 1) for month in (1, 2, 11)],
    )
    write_input(data_dir, SCORING_REQUESTS, [(1, "8", *[1] * 13)])
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE)
@pytest.mark.parametrize("tables", ["lone_dir"])
def test_job_handles_single_customer(result_of, name, tables):
    result = to_pandas(result_of(name, tables))
    assert result.empty == (name in JOBS_REQUIRING_MULTIPLE_CUSTOMERS)
    holdout_metric_columns = ["mae", "rmse", "r_squared"]
    numeric_values = result.drop(
        columns=holdout_metric_columns, errors="ignore"
    ).select_dtypes("number")
    assert np.isfinite(numeric_values).all(axis=None)


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_handles_empty_input(result_of, name, tables):
    if name in JOBS_REQUIRING_SAVED_MODEL:
        with pytest.raises(JobError, match="the training table has no rows"):
            result_of(name, tables)
    elif name == "feature_importance":
        assert result_of(name, tables)["importance"].to_pylist() == [0] * 13
    else:
        assert len(result_of(name, tables)) == 0
