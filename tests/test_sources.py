"""Tests for readers and writers using files on disk. All data and corruption are synthetic."""

from __future__ import annotations

import struct
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from arealens.operators.cleaning import CleaningSpec
from arealens.sources import archives, csv_files, shapefiles, sinks
from arealens.sources.merged_table import MergedTable
from tests.comparing import collect_sorted_rows, values
from tests.odd_rows import HOLE, ISLAND, SQUARE, shapefile, zip_bytes


def test_csv_types_are_inferred_from_every_record(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text("code,whole,gappy,spoilt\n01234,1,NA,1.5\n05678,-2,3,1d\n")
    inferred_df = csv_files.read_csv(spark, str(path), text=["code"])
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
    ]
    assert collect_sorted_rows(inferred_df) == [
        ("01234", 1, None, "1.5"),
        ("05678", -2, 3, "1d"),
    ]
    explicit_schema_df = csv_files.read_csv(spark, str(path), "spoilt double, code int")
    assert collect_sorted_rows(explicit_schema_df) == [(None, 5678), (1.5, 1234)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    records = [
        (' a, "b" ', 0.1 + 0.2, datetime(2024, 3, 10, 2, 30)),
        ("two\nlines\\", 1e-300, datetime(2024, 6, 30)),
        (None, None, None),
    ]
    df = spark.createDataFrame(records, "text string, x double, time timestamp_ntz")
    sinks.write_csv(df, str(tmp_path / "out"))
    reloaded_df = csv_files.read_csv(spark, str(tmp_path / "out"), df.schema)
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(df)


def test_extracts_are_read_from_first_matching_root(spark, tmp_path):
    files = {
        "one/b+ é.csv": "Y,x\n1,2\n",
        "one/empty.csv": "",
        "two/a[1].csv": "x,y\n3,?\n",
        "two/b+ é.csv": "x\n9\n",
        "two/empty.csv": "x\n9\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    manifest = {"a": "a[1].csv", "b": ["b+ é.csv", "empty.csv"], "c": "c.csv"}
    roots = [str(tmp_path / root) for root in ("absent", "one", "two")]
    df, files_df = csv_files.read_tagged(
        spark, manifest, roots, ["x", "y"], CleaningSpec(["x", "y"])
    )
    assert collect_sorted_rows(df.drop("file_id")) == [
        (1, "a", 3, None),
        (1, "b", 2, 1),
    ]
    assert [row[2:4] for row in collect_sorted_rows(files_df)] == [
        (True, 3),
        (True, 2),
        (True, 2),
        (False, None),
    ]


def test_read_tagged_raises_when_no_extracts_are_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_files.read_tagged(
            spark, {"a": "a.csv"}, [str(tmp_path)], ["x"], CleaningSpec()
        )


def test_archives_are_validated_independently(spark, tmp_path):
    (tmp_path / "none.zip").write_bytes(zip_bytes({"a.txt": "x\n0"}))
    (tmp_path / "one.zip").write_bytes(zip_bytes({"a.csv": "x\n1"}))
    (tmp_path / "other.zip").write_bytes(zip_bytes({"a.csv": 'y\r\n"2\r\n3"'}))
    (tmp_path / "two.zip").write_bytes(zip_bytes({"a.csv": "x\n1", "b.csv": "x\n2"}))
    cells = archives.read_zipped_csv(spark, str(tmp_path))
    assert collect_sorted_rows(
        cells.select("file_name", "status", "column_name", "cell")
    ) == [
        ("none.zip", "no_csv", None, None),
        ("one.zip", "ok", "x", "1"),
        ("other.zip", "ok", "y", "2\r\n3"),
        ("two.zip", "several_csv", None, None),
    ]
    assert (
        archives.read_zipped_csv(spark, f"{tmp_path}/o*.zip", strict=True).count() == 2
    )
    with pytest.raises(Exception, match="two.zip: several_csv"):
        archives.read_zipped_csv(spark, f"{tmp_path}/two.zip", strict=True).collect()


def test_read_boundaries_from_shapefile_directory(spark, tmp_path):
    components = shapefile(
        [(" 01234", [SQUARE, HOLE, ISLAND]), ("", None), ("7", [SQUARE])]
    )
    for ext, data in (components | {"prj": b"GRID"}).items():
        (tmp_path / f"whole.{ext}").write_bytes(data)
    (tmp_path / "lonely.shp").write_bytes(components["shp"])
    shapes = shapefiles.read_boundaries(spark, str(tmp_path))
    invalid_layer, multipolygon, null_shape, polygon = shapes.sort(
        "record_no"
    ).collect()
    assert (
        invalid_layer.layer_path.endswith("lonely") and "absent" in invalid_layer.damage
    )
    assert multipolygon.attributes == {"LAND_M2": "42", "ZCTA5CE20": "01234"}
    assert (multipolygon.n_polygons, multipolygon.n_rings, multipolygon.n_points) == (
        2,
        3,
        14,
    )
    assert multipolygon.prj == "GRID"
    assert (
        null_shape.geometry_wkb,
        null_shape.n_points,
        null_shape.attributes["ZCTA5CE20"],
    ) == (None, 0, None)
    assert polygon.geometry_wkb == struct.pack("<BIII10d", 1, 3, 1, 5, *sum(SQUARE, ()))


def test_random_corruption_does_not_fail_job(frame):
    rng = np.random.default_rng(5)

    def make_corrupt_copies(data: bytes) -> list[bytes]:
        copies = np.tile(np.frombuffer(data, np.uint8), (2_000, 1))
        offsets = rng.integers(len(data), size=2_000)
        copies[range(2_000), offsets] ^= rng.integers(256, size=2_000, dtype=np.uint8)
        return [copy.tobytes() for copy in copies]

    zips = frame(
        content=make_corrupt_copies(zip_bytes({"a.csv": "x\n1"})),
        file_name=["a.zip"] * 2_000,
    )
    assert {"ok", "unreadable"} <= set(values(archives.unpack_archives(zips), "status"))
    components = shapefile([("1", [SQUARE, HOLE]), ("2", None)])
    layers = frame(
        **{ext: make_corrupt_copies(data) for ext, data in components.items()}
    )
    assert {None, "record counts differ"} <= set(
        values(shapefiles.decode_layers(layers), "damage")
    )


def test_write_bundle_overwrites_only_its_own_tables(spark, frame, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for groups in (["a", "b"], ["b"]):
        df = frame(g=groups, x=range(len(groups)))
        sinks.write_bundle(
            spark, {"rows": lambda: df}, str(tmp_path), partition_by=["g"]
        )
    assert pd.read_parquet(tmp_path / "rows").to_dict("records") == [{"x": 0, "g": "b"}]
    for unmanaged_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            sinks.write_csv(df, str(unmanaged_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_unmanaged_file_among_part_files_prevents_overwrite(frame, tmp_path):
    for name in [*(f"part-{i}" for i in range(400)), "thesis.txt"]:
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match="thesis"):
        sinks.write_csv(frame(x=[1]), str(tmp_path))


def test_merge_handles_replays_uncommitted_writes_and_compaction(
    spark, frame, tmp_path
):
    newer_df = frame(key=[1, 2], day=[2, 2], x=["a", "b"])
    older_df = frame(key=[2, 3], day=[1, 1], x=["c", "d"])
    table = MergedTable(
        spark, str(tmp_path), newer_df.schema, ["key"], ["day"], max_parts=2
    )
    assert not table.exists() and table.read().isEmpty()
    table.merge(newer_df)
    uncommitted_path = str(tmp_path / "0000000002-changes")
    frame(key=[1], day=[9], x=["half written"]).write.parquet(uncommitted_path)
    for _ in range(2):
        table.merge(older_df)
        assert sorted(values(table.read(), "x")) == ["a", "b", "d"]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "0000000005-base"
    }
    assert len(table.obsolete()) == 4 and uncommitted_path in table.obsolete()
