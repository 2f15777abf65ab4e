"""Test that each query with a SQL equivalent matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from arealens import queries
from arealens.queries import (
    equity,
    exploration,
    ingestion,
    missing,
    profiles,
    revisions,
    typology,
)
from tests.comparing import assert_same_rows

MODULES = (equity, exploration, ingestion, missing, profiles, revisions, typology)
SQL_FILES = sorted((Path(queries.__file__).parent / "sql").glob("*.sql"))


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        yield connection


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(statement, database, run):
    (query,) = [
        vars(module)[statement.stem]
        for module in MODULES
        if statement.stem in vars(module)
    ]
    expected = database.sql(statement.read_text()).to_arrow_table()
    assert_same_rows(
        run(query), expected.to_pandas(integer_object_nulls=True), atol=1e-10
    )
