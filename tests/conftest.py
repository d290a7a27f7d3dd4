"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from dialtally.session import build_session
from dialtally.sources.tables import CROSSTABS, SCHEMAS
from tests.awkward_rows import write_edge_case_tables
from tests.building import append_parquet_file, make_arrow_table, settings

# Simulate large-scale execution on small data: disable automatic broadcast joins, split inputs
# across tasks, and disable partition coalescing so that groups really span multiple partitions.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            # Use a time zone with daylight saving time to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def cluster_like(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor such as ``"sf0.01"`` to its sample data folder."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory):
    """Return a folder with the smallest sample tables plus the handwritten edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(sample_dir("sf0.001")), data_dir)
    return str(data_dir)


@pytest.fixture
def tables_of(tmp_path):
    """Return a function that writes a folder of raw tables from row dicts.

    Omitted tables are empty and omitted fields are null.
    """
    crosstab_base_schema = (
        "email string, agent_group string, first_name string, last_name string, "
    )
    schemas = SCHEMAS | dict.fromkeys(
        CROSSTABS, crosstab_base_schema + "n_booked bigint, n_declined bigint"
    )

    def write_tables(**tables):
        for name, schema in schemas.items():
            append_parquet_file(
                tmp_path / "tables",
                name,
                make_arrow_table(schema, tables.get(name, [])),
            )
        return str(tmp_path / "tables")

    return write_tables
