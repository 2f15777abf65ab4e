"""Shared fixtures for the Spark session and the input tables used in query tests."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from arealens.runtime.session import build_session
from tests.brute_force import without_infinities
from tests.comparing import to_pandas
from tests.odd_rows import write_tables_with_edge_cases


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder of TEST_DATA_DIR, as it is, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving to expose conversions through the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the unmodified dataset with the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request, small_dir, tmp_path_factory) -> str:
    """Return the path to the dataset selected by --tables.

    Defaults to the smallest dataset with edge-case rows added, split across several files.
    """
    if dataset_name := request.config.getoption("--tables", None):
        return str(Path(os.environ["TEST_DATA_DIR"]) / dataset_name)
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(Path(small_dir), tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def table(data_dir):
    """Load a table into pandas, representing null and non-finite numbers as NaN."""
    return cache(
        lambda name: without_infinities(pd.read_parquet(f"{data_dir}/{name}.parquet"))
    )


@pytest.fixture(scope="session")
def areas(table) -> pd.DataFrame:
    areas_pdf = table("areas").sort_values("row_id", ignore_index=True)
    return areas_pdf.assign(commute_sq=areas_pdf.commute_min_proxy**2)


@pytest.fixture(scope="session")
def output_of(tmp_path_factory):
    """Map a query to the output directory it writes to when executed by ``run``."""
    output_root = tmp_path_factory.mktemp("output")
    return lambda query: output_root / query.__name__


@pytest.fixture(scope="session")
def run(spark, data_dir, output_of):
    """Run a query once and return a copy of its cached pandas result."""

    @cache
    def run_query(query) -> pd.DataFrame:
        writes_output = "output_dir" in query.__annotations__
        output_args = [str(output_of(query))] if writes_output else []
        return to_pandas(query(spark, data_dir, *output_args))

    return lambda query: run_query(query).copy()


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from column values, keeping NaN distinct from null."""
    return lambda **columns: spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="session")
def twelve(frame):
    """Return a 12-row DataFrame whose expected statistics were computed independently."""
    return frame(
        g=list("aaaabbbbbccc"),
        x=[1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12],
        w=[3.0, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8],
        y=[2.0, 4, 3, 7, 6, 11, 8, 14, 10, 15, 21, 17],
    )
