"""Check that every job with an exact expected result matches its reference SQL."""

import pytest

from tallyworth.catalog import list_jobs_with_reference_sql
from tests.support import assert_matches_reference


@pytest.mark.parametrize("name", list_jobs_with_reference_sql())
@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "empty_dir"])
def test_job_matches_reference_sql(result_of, request, name, tables):
    assert_matches_reference(
        result_of(name, tables), request.getfixturevalue(tables), name
    )
