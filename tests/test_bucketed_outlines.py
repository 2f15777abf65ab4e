"""Test that map layers on bucketed boundaries return the same rows without shuffling geometry."""

from __future__ import annotations

import pytest

from arealens.plans import geography
from arealens.runtime import lookups
from arealens.sources.bucketed import is_bucketed, read_bucketed
from arealens.sources.tables import read_table
from tests.comparing import assert_same_rows, to_pandas


@pytest.fixture(autouse=True)
def large_tables(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles_geometry(df) -> bool:
    plan_nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in plan_nodes:
        plan_nodes += map(node.children().apply, range(node.children().size()))
    exchanges = (node for node in plan_nodes if "Exchange" in node.nodeName())
    return any("binary" in node.schema().catalogString() for node in exchanges)


def test_map_layers_do_not_shuffle_bucketed_boundaries(spark, data_dir, tmp_path):
    areas, unbucketed = (
        read_table(spark, data_dir, name) for name in ("areas", "area_boundaries")
    )
    areas = areas.selectExpr("*", "int(pmod(row_id, 3)) AS cluster_id")
    assert not is_bucketed(spark, str(tmp_path))
    geography.write_bucketed_boundaries(unbucketed, str(tmp_path), buckets=3)
    bucketed = read_bucketed(spark, str(tmp_path))
    for build_layer in (geography.burden_layer, geography.cluster_layer):
        shuffled_layer = build_layer(areas, unbucketed)
        bucketed_layer = build_layer(areas, bucketed)
        assert shuffles_geometry(shuffled_layer) and not shuffles_geometry(
            bucketed_layer
        )
        assert_same_rows(to_pandas(bucketed_layer), to_pandas(shuffled_layer))
    assert not spark.catalog.listTables()


def test_bucketed_join_splits_skewed_keys_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "ROWS_PER_TASK", 100)
    boundaries = spark.range(500).selectExpr(
        "id AS boundary_id",
        "1L AS district_id",
        "string(10000 + IF(id < 300, 0, id)) AS zcta5ce20",
        "binary(string(id)) AS geometry_wkb",
    )
    areas = spark.range(900).selectExpr(
        "id AS row_id",
        "'m' AS metro_key",
        "1L AS district_id",
        "string(10000 + least(id, 499)) AS zcta5ce",
        "id / 900 AS rent_to_income",
        "1D AS commute_min_proxy",
    )
    bucketed = geography.write_bucketed_boundaries(boundaries, str(tmp_path), buckets=8)
    assert (
        bucketed.where("code = '10000'")
        .selectExpr("input_file_name()")
        .distinct()
        .count()
        > 1
    )
    layer = geography.burden_layer(areas, bucketed).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    layer = to_pandas(layer)
    expected = [(0, i) for i in range(300)] + [
        (i, min(i, 499)) for i in range(300, 900)
    ]
    assert sorted(zip(layer.row_id, layer.boundary_id)) == expected
    partitions_per_key = layer.groupby("code").task.nunique()
    assert list(partitions_per_key[partitions_per_key > 1].index) == ["10000", "10499"]
