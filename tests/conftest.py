"""Shared pytest fixtures for the Spark session and test archives."""

import pyarrow.parquet as pq
import pytest

from cityclimate import build_session
from cityclimate.sources.archive import SCHEMAS, table_path
from tests.awkward import build_edge_case_tables
from tests.support import get_sample_archive_path, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler (C2), which only slows down the suite's many short queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to the smallest sample archive."""
    return get_sample_archive_path("sf0.001")


@pytest.fixture(scope="session")
def awkward(sample, tmp_path_factory):
    """Write a copy of the smallest sample archive with the edge-case rows from ``tests.awkward`` appended."""
    edge_case_rows = build_edge_case_tables()
    tables = {
        name: pq.read_table(table_path(sample, name)).to_pylist()
        + edge_case_rows.get(name, [])
        for name in SCHEMAS
    }
    return write_archive(tmp_path_factory.mktemp("awkward"), **tables)
