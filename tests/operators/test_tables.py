"""Tests for the cleaning, reshaping, join and summary operators on small DataFrames."""

from __future__ import annotations

from datetime import datetime

import pytest

from arealens.operators import cleaning, joins, maps, reshape, scaling, summaries
from arealens.operators.correlation import corr_matrix, mean_abs_corr
from arealens.runtime import lookups
from tests.comparing import collect_sorted_rows, values
from tests.odd_rows import INF, NAN

SPEC = cleaning.CleaningSpec(
    ["x", "absent"], ["day", "never"], {"size": ["S", "L"], "no": ["a"]}
)


def test_clean_skips_missing_columns_and_is_idempotent(frame):
    raw = frame(
        x=["1e3", "1d"], day=["6/30/2024", "?"], size=["S", "s"], note=["1", "?"]
    )
    cleaned = cleaning.clean(raw, SPEC)
    assert collect_sorted_rows(cleaned) == [
        (None, None, None, "?"),
        (1000, datetime(2024, 6, 30), "S", "1"),
    ]
    assert collect_sorted_rows(cleaning.clean(cleaned, SPEC)) == collect_sorted_rows(
        cleaned
    )


def test_selects_columns_by_type_and_name(twelve):
    assert cleaning.select_by_type(twelve, "number").columns == ["x", "w", "y"]
    assert cleaning.select_by_type(twelve, "text").columns == ["g"]
    assert cleaning.select_existing(
        twelve, ["y", "z", "g"], {"g": "group"}
    ).columns == ["y", "group"]


def test_nullifies_exact_sentinel_matches_and_non_finite_values(frame):
    df = frame(t=["?", "??", " ?", ""], x=[NAN, INF, -INF, 0.0])
    assert values(cleaning.nullify_sentinels(df), "t") == [None, "??", " ?", ""]
    assert values(cleaning.nullify_non_finite(df), "x") == [None, None, None, 0]


def test_complete_cases(frame):
    df = frame(id=[1, 2, 3], x=[1.0, NAN, INF], t=["a", "b", None])
    assert values(cleaning.complete_cases(df, ["x", "t"]), "id") == [1]
    assert values(cleaning.complete_cases(df, ["x", "t"], how="all"), "id") == [1, 2]


def test_union_tagged_aligns_columns_by_name(frame):
    union_df = reshape.union_tagged(
        {"a": frame(x=[1], y=[2]), "b": frame(y=[3])}, "tag"
    )
    assert collect_sorted_rows(union_df) == [(None, 3, "b"), (1, 2, "a")]


def test_melt_and_to_wide_round_trip(frame):
    df = frame(id=[1, 2], x=[1.5, None], y=[3.0, 4.0])
    long_df = reshape.melt(df, ["id"], ["x", "y"])
    assert long_df.count() == 4
    assert collect_sorted_rows(
        reshape.to_wide(long_df, ["id"], "column_name", "value")
    ) == collect_sorted_rows(df)


def test_one_to_one_joins(frame):
    left = frame(key=["a", "b", "c", None, None], x=[1, 2, 3, 4, 5])
    right = frame(key=["a", "b", "b", None], y=[6, 7, 8, 9])
    with pytest.raises(ValueError, match="not one-to-one"):
        joins.join_one_to_one(left, right, ["key"])
    non_strict_df = joins.join_one_to_one(left, right, ["key"], strict=False)
    assert collect_sorted_rows(non_strict_df) == [
        ("a", 1, 6),
        ("b", 2, None),
        ("c", 3, None),
    ]
    assert (
        joins.join_one_to_one(left, right.where("y != 8"), ["key"], "inner").count()
        == 2
    )


def test_latest_per_key_preserves_nulls_in_latest_row(frame):
    df = frame(
        key=[1, 1, 1], day=[None, 2, 1], x=[5, None, 7], seen=[True, False, False]
    )
    assert collect_sorted_rows(
        joins.latest_per_key(df, ["key"], ["day"], ["seen"])
    ) == [(1, 2, None, True)]


def test_map_colour_scale_uses_only_matched_rows(frame):
    metrics = frame(key=[1, 2, 3, None], x=[2, 4, 99, 0])
    boundaries = frame(key=[1, 2, 2, None])
    layer = maps.map_layer(boundaries, metrics, ["key"], {"x": "colour"})
    assert collect_sorted_rows(layer) == [(1, 2, 0), (2, 4, 1), (2, 4, 1)]


def test_many_to_many_join_distributes_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookups, "ROWS_PER_TASK", 10_000)
    df = spark.range(500).selectExpr("id DIV 400 * id", "id")
    joined = maps.join_boundaries(df.toDF("key", "y"), df.toDF("key", "x"), ["key"])
    partition_ids = joined.selectExpr("spark_partition_id() AS task")
    partition_sizes = values(partition_ids.groupBy("task").count(), "count")
    assert sum(partition_sizes) == joined.distinct().count() == 400 * 400 + 100
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_describe(twelve):
    (row,) = summaries.describe(twelve, ["y"]).drop("column_name").collect()
    assert row == pytest.approx((12, 0, 9.833333, 5.951827, 2, 5.5, 9, 14.25, 21))
    (row,) = summaries.column_summary(twelve, "y").collect()
    assert row == pytest.approx((12, 9.833333, 9, 5.951827, 0))


def test_value_counts(frame):
    df = frame(t=["a", "a", "b", None])
    counts = collect_sorted_rows(summaries.value_counts(df, "t", dropna=False))
    assert counts == [(None, 1, 25), ("a", 2, 50), ("b", 1, 25)]
    percentages = values(summaries.value_counts(df, "t"), "pct")
    assert sorted(percentages) == pytest.approx([100 / 3, 200 / 3])


def test_zscores(twelve):
    population = scaling.zscore(twelve, ["y"])
    assert values(population, "y_std")[0] == pytest.approx((2 - 9.833333) / 5.698440)
    sample = scaling.zscore(twelve, ["y"], ddof=1)
    assert values(sample, "y_std")[0] == pytest.approx((2 - 9.833333) / 5.951827)


def test_constant_column_has_zero_variance_across_partitions(frame):
    df = frame(x=[0.1] * 49 + [None], y=range(50)).repartition(7)
    assert set(values(scaling.zscore(df, ["x"]), "x_std")) == {0, None}
    assert set(values(scaling.zscore(df, ["x"], constant=None), "x_std")) == {None}
    assert [
        r for *_, r in collect_sorted_rows(corr_matrix(df, ["x", "y"]))
    ] == pytest.approx([None] * 3 + [1])


def test_correlations_use_pairwise_complete_rows(frame):
    df = frame(a=[1, 2, 3, None, 7], b=[1, 5, 4, 9, None], c=[NAN] * 5)
    matrix = {
        (a, b): (n, r) for a, b, n, r in corr_matrix(df, ["a", "b", "c"]).collect()
    }
    assert matrix["a", "b"] == matrix["b", "a"] == pytest.approx((3, 0.720577))
    assert matrix["a", "c"] == (0, None)
    assert mean_abs_corr(corr_matrix(df, ["a", "b"])).first() == pytest.approx(
        (1, 0.720577)
    )
    assert mean_abs_corr(corr_matrix(df, ["a", "b", "c"])).first() == (1, None)
    assert mean_abs_corr(corr_matrix(df, ["a"])).first() == (0, None)
