"""Fixtures shared by all tests. `TEST_DATA_DIR` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from factloom import build_session
from tests.comparing import assert_scalable_plan


def data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def warehouse(request) -> str:
    """Path to the standard warehouse and, if available, an edge-case one with more nulls and duplicates."""
    warehouse_dir = data_dir() / request.param
    if request.param == "odd" and not warehouse_dir.exists():
        pytest.skip("the test data has no odd tables")
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def small_warehouse() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture
def scalable_writes(monkeypatch) -> None:
    """Assert that every table staged or published during the test has a scalable plan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@pytest.fixture
def measure_writes(monkeypatch):
    """Provide a function that takes `metric_fn` and returns a list collecting `metric_fn(df)` for each table written."""
    original_write = DataFrameWriter.parquet

    def start_recording(metric_fn) -> list:
        metrics = []

        def write_and_measure(writer, *args, **kwargs):
            original_write(writer, *args, **kwargs)
            metrics.append(metric_fn(writer._df))

        monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
        return metrics

    return start_recording
