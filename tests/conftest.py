"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

DATA_DIR_ENV_VAR = "TEST_DATA_DIR"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("rollbook tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets."""
    if DATA_DIR_ENV_VAR not in os.environ:
        pytest.fail(
            f"Set {DATA_DIR_ENV_VAR} to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ[DATA_DIR_ENV_VAR])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write the edge-case rows, plus the smallest sample dataset if available, and return the directory."""
    tables = generate_edge_case_tables()
    if DATA_DIR_ENV_VAR in os.environ:
        for name, rows in tables.items():
            sample = pq.read_table(
                Path(os.environ[DATA_DIR_ENV_VAR], "sf0.001", f"{name}.parquet")
            )
            rows += [tuple(row.values()) for row in sample.to_pylist()]
    return write_tables(tmp_path_factory.mktemp("messy"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset of empty tables and return the directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))
