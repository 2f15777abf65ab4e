"""Tests for distributions, missing values and table profiling, including arbitrary schemas."""

from __future__ import annotations

from datetime import date

import pandas as pd
import pytest

from arealens.operators import distributions, missingness
from arealens.operators.associations import associations
from arealens.operators.profile_report import profile
from arealens.plans import audits
from tests.comparing import collect_sorted_rows, values
from tests.odd_rows import INF, NAN


@pytest.fixture(scope="module")
def unusual(frame):
    """Mixed-type DataFrame whose column names need quoting or collide with operator columns."""
    return frame(
        **{
            "rent.per `m`": [1.0, 2.0, INF, 9.0],
            "value": [1, None, 4, 4],
            "n": [NAN, None, None, None],
            "it's": ["a", "?", "b", "b"],
            "count": [True, False, None, False],
            "day": [date(2024, 1, 2), None, date(2023, 5, 6), None],
        }
    )


def test_histogram_last_bin_includes_maximum(frame):
    bins = distributions.histogram(frame(x=[0, 1, 6, 6]), ["x"], bins=3).drop(
        "column_name"
    )
    assert collect_sorted_rows(bins) == [
        (1, 0, 2, 2, 3.25),
        (2, 2, 4, 0, 3.25),
        (3, 4, 6, 2, 3.25),
    ]


def test_histogram_handles_very_large_doubles(frame):
    bins = distributions.histogram(frame(x=[0, 1, 1.7e308]), ["x"], bins=3)
    assert collect_sorted_rows(bins.select("bin", "n_values")) == [
        (1, 2),
        (2, 0),
        (3, 1),
    ]


def test_histogram_auto_binning_handles_degenerate_columns(frame):
    df = frame(
        flat=[2.0] * 16, spike=[0.0] * 15 + [1.0], empty=[NAN] * 16, even=range(16)
    )
    bins = distributions.histogram(df, df.columns).toPandas()
    assert bins.column_name.value_counts().to_dict() == {
        "flat": 1,
        "spike": 8,
        "even": 5,
    }
    assert bins.set_index("column_name").loc["flat"].tolist() == [1, 1.5, 2.5, 16, 2, 2]


def test_boxplot_whiskers_and_outliers(frame):
    df = frame(
        g=["fence"] * 5 + ["inside"] * 4, x=[0.1, 0.2, 0.3, 0.4, 0.7, 0, 0, 0, 8]
    )
    stats = distributions.box_stats(df, ["x"], ["g"]).select(
        "g", "whisker_high", "n_outliers"
    )
    assert collect_sorted_rows(stats) == [("fence", 0.7, 0), ("inside", 2, 1)]
    assert collect_sorted_rows(distributions.find_outliers(df, "x", ["g"])) == [
        ("inside", 8, "high", -3, 5)
    ]


def test_kde_is_empty_for_constant_column(frame):
    assert distributions.kde(frame(x=[0.1] * 7), "x").isEmpty()


def test_missing_summary_ranks_columns_and_limits_to_top_n(frame):
    df = frame(b=[None, 1.0], a=[NAN, 1.0], full=[1, 2], c=[None, INF])
    assert values(missingness.missing_summary(df), "column_name") == ["c", "a", "b"]
    assert collect_sorted_rows(missingness.missing_summary(df, top=1)) == [
        ("c", 1, 2, 2, 100, 0)
    ]


def test_associations_for_categorical_columns(frame):
    df = frame(
        a=list("xxxxyyyy"),
        same=list("ppppqqqq"),
        free=list("uvuvuvuv"),
        z=[1, 3] * 2 + [5, 7] * 2,
    )
    result = associations(df, ["z"], ["a", "same", "free"])
    strength = {(row.column_a, row.column_b): row.strength for row in result.collect()}
    assert (strength["a", "same"], strength["a", "free"]) == pytest.approx((1, 0))
    assert (strength["a", "z"] ** 2, strength["free", "z"] ** 2) == pytest.approx(
        (0.8, 0.2)
    )


def test_profile_associations_include_high_cardinality_columns(spark):
    df = (
        spark.range(10_000)
        .selectExpr("string(id % 5000)", "id % 2 = 0", "id % 50")
        .toDF(*"abx")
    )
    result = (
        profile(df)["associations"]()
        .where("column_a = 'a'")
        .select("column_b", "strength")
    )
    assert dict(result.collect()) == pytest.approx({"b": 1, "x": 1})


def test_impute_preserves_integer_precision(frame):
    large_int = 2**53 + 1
    df = frame(
        full=[large_int, 1, 2, 3],
        gappy=[large_int, 4, 4, None],
        small=[1, 2, None, None],
    )
    imputed_df = missingness.impute(df)
    assert [dtype for _, dtype in imputed_df.dtypes] == ["bigint", "bigint", "double"]
    assert imputed_df.collect() == [
        (large_int, large_int, 1),
        (1, 4, 2),
        (2, 4, 1.5),
        (3, 4, 1.5),
    ]


def test_missing_study_supports_arbitrary_schema(unusual, tmp_path):
    imputed_df = audits.run_missing_study(unusual, str(tmp_path))
    assert [row[:4] for row in imputed_df.collect()] == [
        (1, 1, None, "a"),
        (2, 4, None, "Unknown"),
        (2, 4, None, "b"),
        (9, 4, None, "b"),
    ]
    assert missingness.impute(imputed_df).collect() == imputed_df.collect()
    before, after = (
        pd.read_parquet(tmp_path / name) for name in ("missing_before", "missing_after")
    )
    assert (before.n_missing.sum(), after.n_missing.sum()) == (10, 7)


def test_distribution_study_supports_arbitrary_schema(unusual, tmp_path):
    histograms = audits.run_distribution_study(unusual, str(tmp_path))
    assert set(values(histograms, "column_name")) == {"rent.per `m`", "value"}
    column_profiles = pd.read_parquet(tmp_path / "profile").set_index("column_name")
    assert column_profiles.top_value["it's"] == "b"
    assert column_profiles.earliest["day"] == pd.Timestamp("2023-05-06")


@pytest.mark.parametrize(
    "kept", [slice(None), slice(3, 4), slice(0, 1)], ids=["all", "text", "number"]
)
def test_profile_supports_arbitrary_schema(unusual, tmp_path, kept):
    df = unusual.drop(*set(unusual.columns) - set(unusual.columns[kept]))
    report = audits.run_profile_report(df, str(tmp_path)).select(
        "column_name", "alerts"
    )
    alerts = dict(report.collect())
    assert list(sorted(alerts)) == sorted(df.columns)
    assert "infinite" in alerts.get("rent.per `m`", "infinite")
    assert alerts.get("n", "empty") == "empty"
