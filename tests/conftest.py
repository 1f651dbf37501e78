"""Fixtures for a shared local Spark session and the sample tables in Spark, DuckDB and Python."""

import os
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from stowline.session import build_session
from stowline.sources.store import TableStore
from stowline.sources.tables import SCHEMAS, get_table_path

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # A time zone with daylight saving and a half-hour offset exposes any reliance on UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data directory; TEST_SCALE selects the subdirectory of TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    """Provide a function that runs DuckDB SQL on the sample tables and returns an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'")
    return lambda sql: connection.sql(sql).to_arrow_table()


@pytest.fixture(scope="session")
def sample(data_dir):
    """Provide a cached function that loads a sample table as a list of dicts."""
    return cache(lambda name: pq.read_table(get_table_path(data_dir, name)).to_pylist())


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
