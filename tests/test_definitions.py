"""Verify that every job with an exact expected result matches its SQL definition."""

import pytest

from dialtally.catalog import discover_jobs
from dialtally.definitions import get_sql_definition, has_sql_definition
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
# These jobs switch strategy on large inputs: salted lookups, a split outer join or sliced groups.
SIZE_DEPENDENT_JOBS = [
    "scorecard_display_export",
    "agent_dry_spells",
    "lead_source_conversion",
    "repeated_set_claims",
    "sets_restatement",
    "sets_without_calling_time",
    "agent_percentile_ranks",
]


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_definition(name)])
def test_job_matches_sql_definition(spark, awkward_dir, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_sql_definition(name), awkward_dir
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_definition_with_cluster_settings(
    spark, cluster_like, awkward_dir, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_sql_definition(name), awkward_dir
    )
