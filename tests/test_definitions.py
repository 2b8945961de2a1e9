"""Tests that each job with a SQL definition returns the same result as that query."""

import pytest

from fieldrx.definitions import load_definition, is_defined
from fieldrx.jobs import JOBS
from tests.support import assert_matches_sql, write_tables

DEFINED_JOBS = [name for name in JOBS if is_defined(name)]


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), load_definition(name), sample_dir)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_large_input_code_paths_match_sql_on_edge_case_data(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), load_definition(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "masking_exposure",
        "share_disclosure",
        "strict_privacy_writer_report",
        "weekly_roll_forward",
        "volume_bridge",
        "prescriber_mart",
        "trend_evidence",
        "proposed_territory_gains",
        "call_trial_effects",
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).isEmpty()
