"""Fetching results and comparing tables."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Fetch a result. Undefined figures must be null, which pandas cannot tell from NaN later."""
    table = df.toArrow()
    for name in table.column_names:
        if pa.types.is_floating(table[name].type):
            assert (
                pc.all(pc.is_finite(table[name])).as_py() is not False
            ), f"{name} is not finite"
    return table.to_pandas(integer_object_nulls=True)


def read_csv_folder(folder: Path, **options) -> pd.DataFrame:
    """The part files of a published CSV table."""
    parts = [pd.read_csv(part, **options) for part in sorted(folder.glob("part-*"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame | list[dict],
    key: Sequence[str] | None = None,
    rtol: float = 1e-8,
    atol: float = 1e-12,
) -> None:
    """Compare column names, and rows in the order of ``key`` (by default all exact columns)."""
    expected = pd.DataFrame(expected)
    assert len(actual) == len(expected)
    if expected.empty:
        return
    assert list(actual.columns) == list(expected.columns)
    floats = list(actual.select_dtypes("float").columns)
    key = list(key or [name for name in actual.columns if name not in floats])
    actual, expected = (
        rows.sort_values(key, ignore_index=True) for rows in (actual, expected)
    )
    for name in actual.columns:
        got, wanted = actual[name], expected[name]
        if name in floats:
            same = np.isclose(
                got, wanted.astype(float), rtol=rtol, atol=atol, equal_nan=True
            )
        else:
            same = (got.astype(object) == wanted.astype(object)) | (
                got.isna() & wanted.isna()
            )
        shown = actual[key].assign(got=got.map(repr), wanted=wanted.map(repr))[~same]
        assert (
            same.all()
        ), f"{name} differs in {len(shown)} rows:\n{shown.head().to_string()}"


def values(df: DataFrame, column) -> list:
    """One column or expression of a small table, in row order."""
    return [row[0] for row in df.select(column).collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """The rows of a small table, sorted with null first."""
    return [tuple(row) for row in df.orderBy(*range(1, len(df.columns) + 1)).collect()]
