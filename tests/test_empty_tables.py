"""Jobs that inspect data before building a plan must handle a new call center's empty tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dialtally.catalog import discover_jobs
from dialtally.definitions import get_sql_definition, has_sql_definition
from dialtally.sources.tables import CROSSTABS, SCHEMAS
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
EAGER_JOBS = [
    *(
        name
        for name, job in JOBS.items()
        if job.__module__.startswith("dialtally.models")
    ),
    "scorecard_totals",
    "team_funnel_rollup",
    "drop_empty_outcome_columns",
    "alias_chain_resolution",
    "agent_identity_groups",
    "call_log_upsert",
    "weekly_site_scorecards",
    "period_report_from_weekly_exports",
    "resent_export_changes",
    "payroll_name_suggestions",
    "payroll_person_linkage",
    "stream_weekly_leaderboard",
    "stream_call_sessions",
]


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in (*SCHEMAS, *CROSSTABS):
        schema = pq.read_schema(Path(sample_dir("sf0.001"), f"{table}.parquet"))
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", EAGER_JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if has_sql_definition(name):
        assert_matches_sql(result_df, get_sql_definition(name), empty_dir)
    else:
        assert result_df.collect() == []
