"""Tests that splitting a large file across tasks preserves its rows. All files are synthetic."""

from __future__ import annotations

import csv
import io
import tracemalloc
import zipfile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arealens.operators.cleaning import CleaningSpec
from arealens.sources import archives, csv_blocks, csv_files, seekable, shapefiles
from arealens.sources.csv_blocks import stream_blocks
from arealens.sources.csv_text import split_records
from tests.comparing import collect_sorted_rows, values
from tests.odd_rows import HOLE, ISLAND, SQUARE, shapefile, zip_bytes

CELLS = [
    "1",
    "",
    "é",
    '5" pipe',
    '"a,b"',
    '"two\nlines"',
    '"""\r\n\n"""',
    '"\n,""x"",\n"',
]


def make_edge_case_csv(n_records: int) -> str:
    rng = np.random.default_rng(0)
    lines = [f"{i},{','.join(rng.choice(CELLS, 2))}" for i in range(n_records)]
    lines[n_records // 2] += '\nlong,"' + "a cell of many lines\n" * 500 + '",end'
    body = "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines)
    return '\ufeff\n\nid,x,"y\nz"\n' + body


def parse_records(text: str) -> list[list[str]]:
    return list(
        filter(None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")))
    )


def numbered_records(text: str) -> list[tuple]:
    return [
        (n, *(cell or None for cell in row))
        for n, row in enumerate(parse_records(text))
    ][1:]


@settings(deadline=None, max_examples=500)
@given(st.text('a,"\n\r', max_size=40), st.integers(1, 9))
def test_blocks_contain_header_and_complete_records(text, block_size):
    expected, actual = parse_records(text), []
    for block in stream_blocks(io.StringIO(text, newline=""), block_size):
        records = parse_records(block["content"])
        assert (records[:1], block["records_before"]) == (expected[:1], len(actual))
        actual += records[1:]
    assert actual == expected[1:]


def test_read_tagged_handles_splits_inside_quoted_fields(spark, tmp_path, request):
    text = make_edge_case_csv(1_500)
    (tmp_path / "a.csv").write_text(text, newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3_000)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    cols = ["id", "x", "y\nz"]
    df, _ = csv_files.read_tagged(
        spark, {"m": "a.csv"}, [str(tmp_path)], cols, CleaningSpec()
    )
    assert collect_sorted_rows(df.drop("file_id", "metro_key")) == numbered_records(
        text
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_unclosed_quote_raises_before_shuffle(spark, tmp_path, monkeypatch, request):
    monkeypatch.setattr(csv_blocks, "MAX_RECORD_CHARACTERS", 5_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    valid_csv = "id,x\n" + ('1,"' + "a line\n" * 650 + '"\n') * 3
    malformed_csv = valid_csv + '4,"never closed\n' + "5,plain\n" * 1_000
    (tmp_path / "sound.csv").write_text(valid_csv)
    (tmp_path / "broken.csv").write_text(malformed_csv)

    assert len(list(stream_blocks(io.StringIO(valid_csv), 100))) == 3
    with pytest.raises(ValueError, match="Record 4 of a CSV file"):
        list(stream_blocks(io.StringIO(malformed_csv), 100))
    assert csv_blocks.read_blocks(spark, [f"{tmp_path}/sound.csv"]).count() == 3
    with pytest.raises(ValueError, match="Record 4 of .*broken.csv"):
        csv_blocks.read_blocks(spark, [str(tmp_path)])


def test_read_csv_splits_files_with_quoted_newlines(spark, tmp_path, request):
    text = make_edge_case_csv(600)
    (tmp_path / "a.csv").write_text(text, newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    df = csv_files.read_csv(
        spark, f"{tmp_path}/*.csv", "id string, x string, `y\nz` string"
    )
    rows = df.selectExpr("*", "spark_partition_id()").collect()
    assert sorted(row[:3] for row in rows) == sorted(
        row[1:] for row in numbered_records(text)
    )
    assert len({row[3] for row in rows}) > 3
    (tmp_path / "b.csv").write_text("other\n1\n")
    with pytest.raises(Exception, match="different headers"):
        csv_files.read_csv(spark, str(tmp_path))


def test_large_table_extracts_are_split_and_small_ones_avoid_shuffle(frame, capsys):
    text = make_edge_case_csv(1_500)
    cols = ["id", "x", "y\nz"]
    files = frame(
        file_id=[1, 2], m=[0, 0], file_name=[0, 0], root_rank=[2, 1], content=["", text]
    )
    blocks = csv_files.extracts_in_table(files, "m", block_size=1_000).blocks
    records = split_records(blocks, cols, CleaningSpec()).select("record_no", *cols)
    assert blocks.count() > 20 and collect_sorted_rows(records) == numbered_records(
        text
    )
    csv_files.extracts_in_table(files, "m").blocks.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_archive_member_is_unpacked_in_bounded_blocks(frame):
    text = make_edge_case_csv(1_500)
    archive = frame(file_name=["a.zip"], content=[zip_bytes({"a.csv": text})])
    blocks = archives.unpack_archives(archive, block_size=1_000)
    assert np.median(list(map(len, values(blocks, "content")))) < 1_200
    records = split_records(blocks, ["id", "x", "y\nz"], CleaningSpec())
    assert collect_sorted_rows(
        records.drop("file_name", "status", "too_long")
    ) == numbered_records(text)


def test_in_place_archive_reads_match_in_memory_reads(spark, tmp_path):
    valid_zip = zip_bytes({"a.csv": make_edge_case_csv(200)})
    files = {
        "é +%20.zip": valid_zip,
        "cut.zip": valid_zip[:-9],
        "a.rar": valid_zip,
        "no.zip": zip_bytes({}),
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    in_memory, in_place = (
        archives.read_archive_folder(spark, str(tmp_path), n) for n in (1 << 20, 0)
    )
    assert values(in_place, "content") == [None] * 4
    cells = collect_sorted_rows(archives.parse_archive_cells(in_place))
    assert cells == collect_sorted_rows(archives.parse_archive_cells(in_memory))
    assert {cell[2] for cell in cells} == {"ok", "unreadable", "not_zip", "no_csv"}


def test_corrupt_archive_results_match_in_memory_and_in_place(tmp_path):
    valid_zip = zip_bytes({"a.csv": "x\n1"})
    path = tmp_path / "a.zip"
    for offset in range(len(valid_zip)):
        for data in (
            valid_zip[:offset],
            valid_zip[:offset] + b"\xff" + valid_zip[offset + 1 :],
        ):
            path.write_bytes(data)
            in_place = archives._read_archive_blocks(99, True, None, f"file:{path}")
            assert list(in_place) == list(archives._read_archive_blocks(99, True, data))


def test_archive_io_failure_raises_storage_error():
    class FailingFile:
        def size(self):
            return 1_000

        def read_at(self, size, offset):
            raise OSError("connection reset")

    with pytest.raises(seekable.StorageError):
        list(
            archives._read_single_csv(
                99, io.BufferedReader(seekable._BoundedReader(FailingFile()))
            )
        )


def test_zip64_archive_is_read_with_bounded_memory(tmp_path):
    # Use a sparse file to put the member beyond 4 GB without filling the disk.
    with open(tmp_path / "a.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("a.csv", "x,y\n" + f"1,{'2' * 397}\n" * 100_000)
    tracemalloc.start()
    n_records = 0
    for block in archives._read_archive_blocks(
        1 << 18, True, None, f"file:{tmp_path}/a.zip"
    ):
        assert (block["status"], block["records_before"]) == ("ok", n_records)
        n_records += block["content"].count("\n") - 1
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_records == 100_000 and peak_bytes < 8 << 20


def test_read_archive_table_infers_schema(spark, tmp_path):
    content = "Code,n,N,note\n01234,1,NA,a\n1,2,3,4,5\n05678,2,2.5\n"
    (tmp_path / "a.zip").write_bytes(zip_bytes({"a.csv": content}))
    (tmp_path / "b.zip").write_bytes(zip_bytes({}))
    df = archives.read_archive_table(spark, str(tmp_path / "a.zip"), text=["code"])
    assert (
        df.schema.simpleString()
        == "struct<Code:string,n:bigint,N.1:double,note:string>"
    )
    assert df.collect() == [("01234", 1, None, "a"), ("05678", 2, 2.5, None)]
    with pytest.raises(ValueError, match="no_csv"):
        archives.read_archive_table(spark, str(tmp_path / "b.zip"))


def test_shapefile_range_reads_reject_entire_layer_on_corruption(
    spark, frame, tmp_path
):
    geometries = [[SQUARE, HOLE, ISLAND], None, [SQUARE]]
    valid = shapefile([(str(i), geometries[i % 3]) for i in range(300)])
    layers = {
        "whole é+%": valid,
        "blank index": valid
        | {"shx": valid["shx"][:100].ljust(len(valid["shx"]), b"\xff")},
        "one bad entry": valid | {"shx": valid["shx"][:-1] + b"\0"},
    }
    for name, components in layers.items():
        for ext, data in components.items():
            (tmp_path / f"{name}.{ext}").write_bytes(data)
    shapes = shapefiles.read_boundaries(spark, str(tmp_path), range_bytes=2_000)
    layers_df = frame(
        **{ext: [components[ext] for components in layers.values()] for ext in valid}
    )
    cols = ["record_no", "attributes.ZCTA5CE20", "geometry_wkb", "damage"]
    rows = collect_sorted_rows(shapes.select(cols))
    assert rows == collect_sorted_rows(shapefiles.decode_layers(layers_df).select(cols))
    assert rows == collect_sorted_rows(
        shapefiles.decode_layers(layers_df, range_bytes=2_000).select(cols)
    )
    assert [row[0] for row in rows] == [None, None, *range(1, 301)]
    assert len(shapes.inputFiles()) >= min(spark.sparkContext.defaultParallelism, 2)


def test_shapefile_source_partitions_layer_and_reads_attributes_without_geometry(
    spark, tmp_path
):
    components = shapefile([(str(i), [SQUARE]) for i in range(300)])
    components["shp"] = components["shp"][:100].ljust(len(components["shp"]), b"\xff")
    for ext, data in components.items():
        (tmp_path / f"unreadable shapes.{ext}").write_bytes(data)
    spark.dataSource.register(shapefiles.ShapefileSource)
    reader = spark.read.format("shapefile").option("rangeBytes", 12_000)
    assert all(values(reader.load(str(tmp_path)), "damage"))
    keys_df = reader.schema(shapefiles.ATTRIBUTE_SCHEMA).load(str(tmp_path))
    rows = sorted(
        keys_df.selectExpr(
            "int(attributes.ZCTA5CE20)", "spark_partition_id()"
        ).collect()
    )
    assert [row[0] for row in rows] == list(range(300)) and len(
        {row[1] for row in rows}
    ) == 4
