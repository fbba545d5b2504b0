"""Tests that each job with a SQL definition matches that definition's schema and rows."""

import pytest

from faultline.definitions import list_sql_definitions, load_sql_definition
from faultline.jobs import find_jobs
from tests.helpers import assert_rows, run_duckdb

JOBS = find_jobs()
JOBS_WITH_DEFINITIONS = sorted(set(JOBS) & list_sql_definitions())


def assert_matches_definition(spark, name, data_dir, **options):
    expected_dtypes, expected_rows = run_duckdb(data_dir, load_sql_definition(name))
    result_df = JOBS[name](spark, data_dir, **options)
    assert result_df.dtypes == expected_dtypes
    assert_rows(result_df, expected_rows)
    return expected_rows


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", sorted(JOBS))
def test_handles_empty_tables(spark, empty_dir, name):
    if name in JOBS_WITH_DEFINITIONS:
        assert_matches_definition(spark, name, empty_dir)
    else:
        assert JOBS[name](spark, empty_dir).collect() == []


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_DEFINITIONS if name.startswith("stream_")]
)
def test_streaming_job_matches_definition_across_micro_batches(spark, sample_dir, name):
    assert_matches_definition(spark, name, sample_dir, deliveries=11)
