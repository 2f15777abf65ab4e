"""Tests for size-aware joins, shared storage, and query plan scalability."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from arealens.operators import regression, summaries
from arealens.operators.scaling import zscore
from arealens.queries import equity, exploration, ingestion, missing, pressure
from arealens.runtime import lookups, storage, tasks
from tests.comparing import assert_same_rows, to_pandas, collect_sorted_rows


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_join_summary_matches_null_keys(frame):
    df = frame(g=["a", None, "b"], x=[1, 2, 3])
    summary = frame(g=["a", None], y=[4, 5])
    assert collect_sorted_rows(lookups.join_summary(df, summary, ["g"])) == [
        (None, 2, 5),
        ("a", 1, 4),
    ]


def test_materialize_scales_partition_count_with_table_size(spark, monkeypatch):
    n_tasks = lookups.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    df = spark.range(1_000, numPartitions=2 * n_tasks)
    small_df = lookups.materialize(df)
    assert small_df.rdd.getNumPartitions() == n_tasks and collect_sorted_rows(
        small_df
    ) == collect_sorted_rows(df)
    assert (
        lookups.get_table_size(small_df).rows == 1_000
        and lookups.materialize(small_df) is small_df
    )
    monkeypatch.setattr(lookups, "MIN_TASK_BYTES", 1)
    assert lookups.materialize(df).rdd.getNumPartitions() == 2 * n_tasks


def test_size_estimates_stay_bounded_across_iterative_joins(frame):
    df = frame(g=[1, 2])
    for _ in range(5):
        df = lookups.materialize(df.join(df, "g").join(df, "g"))
        assert (
            df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= 1 << 256
        )
    assert collect_sorted_rows(df) == [(1,), (2,)]


def test_join_summary_with_empty_global_summary(frame):
    df = frame(x=[1])
    empty_df = frame(y=[4]).where("y > 9")
    assert collect_sorted_rows(lookups.join_summary(df, empty_df, [])) == []
    assert collect_sorted_rows(lookups.join_summary(df, empty_df, [], "left")) == [
        (1, None)
    ]


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_large_summaries_are_not_broadcast(twelve, plan, monkeypatch, limit):
    def build_results():
        model = regression.ols_hc3(twelve, "y", ["w"], ["g"])
        return [
            zscore(twelve, ["y"], ["g"]),
            summaries.medians(twelve, ["y"], ["g"]),
            regression.coef_table(model),
        ]

    expected = build_results()
    monkeypatch.setattr(lookups, limit, 1)
    monkeypatch.setattr(lookups, "ROWS_PER_TASK", 4)
    actual = build_results()
    assert "SortMergeJoin" in plan(actual[0]) and "SortMergeJoin" not in plan(
        expected[0]
    )
    for shuffled, broadcast in zip(actual, expected):
        assert_same_rows(to_pandas(shuffled), to_pandas(broadcast))


def test_large_summary_is_computed_once_and_requires_join_keys(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 50_000)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    wide_expr = "map('k', array(struct(repeat('é', 500)))) AS nested"
    summary = lookups.materialize(
        spark.range(100).mapInArrow(count_rows, "id long").selectExpr(wide_expr)
    )
    size = lookups.get_table_size(summary)
    assert (
        size.rows == summary.count() == rows_read.value == 100
        and 100_000 < size.bytes < 110_000
    )
    with pytest.raises(ValueError, match="needs join keys"):
        lookups.join_summary(spark.range(1), summary, [])


def test_skewed_keys_are_salted_even_if_null(spark, frame, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(lookups, "ROWS_PER_TASK", 100)
    df = spark.range(0, 1_000, 1, 10).selectExpr("IF(id < 998, NULL, id) AS g")
    joined = lookups.join_summary(df, frame(g=[None, 999], y=[1, 2]), ["g"], "left")
    assert collect_sorted_rows(joined.groupBy("g", "y").count()) == [
        (None, 1, 998),
        (998, None, 1),
        (999, 2, 1),
    ]
    assert (
        joined.selectExpr("y", "spark_partition_id()").where("y = 1").distinct().count()
        > 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_shared_step_runs_once_and_exceptions_propagate(spark):
    calls = []
    step = tasks.once(lambda: calls.append(1) or len(calls))
    assert tasks.run_concurrently(spark, *[step] * 20) == [1] * 20
    with pytest.raises(ZeroDivisionError):
        tasks.run_concurrently(spark, step, lambda: 1 / 0)


def test_job_count_does_not_grow_with_group_count(spark):
    sc, job_counts = spark.sparkContext, []
    for n_groups in (2, 200):
        df = spark.range(4_000).selectExpr(
            f"id % {n_groups} AS g", "sin(id) AS x", "cos(id) AS y"
        )
        sc.setJobGroup(f"fit-{n_groups}", "")
        regression.ols_hc3(df, "y", ["x"], ["g"])
        summaries.describe(df, ["x", "y"], ["g"]).collect()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(f"fit-{n_groups}")))
    assert job_counts[1] <= job_counts[0] + 1


@pytest.mark.parametrize(
    "query",
    [
        ingestion.clean_area_text,
        missing.missing_data_study,
        equity.income_groups,
        equity.standardized_features,
        exploration.burden_outliers,
        pressure.pressure_index,
        pressure.burden_cross_validation,
    ],
)
def test_row_labelling_avoids_shuffles_and_python_udfs(spark, small_dir, plan, query):
    query_plan = plan(query(spark, small_dir))
    for operator in (
        "hashpartitioning",
        "SinglePartition",
        "Window",
        "Python",
        "NestedLoop",
        "Cartesian",
    ):
        assert operator not in query_plan


def test_top_n_prunes_scans_and_limits_rows_before_shuffle(spark, small_dir, plan):
    query_plan = plan(pressure.top_pressure_areas(spark, small_dir))
    assert "LessThan(rent_to_income,Infinity)" in query_plan
    assert "pct_white" not in query_plan
    assert "row_number(), 10, Partial" in query_plan
