"""Tests for jobs whose full output is defined by a reference SQL statement of the same name."""

import pytest

from chartveil.jobs import JOBS
from chartveil.statements import list_statement_names
from tests.support.results import assert_same_rows, run_statement

JOBS_WITH_SQL = sorted(JOBS.keys() & list_statement_names())


@pytest.mark.parametrize(
    "name", [pytest.param(name, marks=pytest.mark.job(name)) for name in JOBS_WITH_SQL]
)
def test_job_matches_reference_sql(source, run, name):
    assert_same_rows(run.rows, run_statement(source, name))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_extract(awkward, name):
    assert run_statement(awkward, name)
