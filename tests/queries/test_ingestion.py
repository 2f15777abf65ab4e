"""Validate the file readers against Python's csv and zipfile modules."""

from __future__ import annotations

import csv
import io
import math
import re
import struct
import zipfile
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from arealens.plans.columns import MEASURES
from arealens.queries import ingestion
from tests.brute_force import CORE_MEASURES
from tests.comparing import assert_same_rows, read_csv_folder

NULL_TOKENS = {"", "NA", "N/A", "NaN", "null", "None"}
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
}


def parse_csv(text: str) -> tuple[list[str], dict[int, list], list[int]]:
    """Parse CSV text.

    Return the header, the null-padded records keyed by record number, and the numbers of the
    records that have more fields than the header.
    """
    lines = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *body = [line for line in lines if line] or [[]]
    records = {
        record_no: [
            None if cell in NULL_TOKENS else cell
            for cell in line + [""] * (len(header) - len(line))
        ]
        for record_no, line in enumerate(body, start=1)
        if len(line) <= len(header)
    }
    return (
        header,
        records,
        [
            record_no
            for record_no in range(1, len(body) + 1)
            if record_no not in records
        ],
    )


def number(cell: str | None) -> float | None:
    if cell is None or set(cell.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        return float(cell) if math.isfinite(float(cell)) else None
    except ValueError:
        return None


def time(cell: str | None) -> datetime | None:
    for pattern, date_format in DATE_FORMATS.items():
        if re.fullmatch(pattern, (cell or "").strip(" "), re.ASCII):
            try:
                return datetime.strptime(cell.strip(" "), date_format)
            except ValueError:
                return None
    return None


@pytest.fixture(scope="module")
def copies(table) -> pd.DataFrame:
    available_files = (
        table("metro_files")
        .dropna(subset="content")
        .sort_values(["root_rank", "file_id"])
    )
    return available_files.drop_duplicates(["metro_key", "file_name"])


@pytest.fixture(scope="module")
def combined(copies, table) -> pd.DataFrame:
    return typed_records(copies, table("metros"))


def typed_records(files: pd.DataFrame, metros: pd.DataFrame) -> pd.DataFrame:
    metro_names = metros.set_index("metro_key").metro_name
    rows = []
    for file in files.itertuples():
        header, records, _ = parse_csv(file.content)
        for record_no, record in records.items():
            cells = dict(reversed(list(zip(map(str.lower, header), record))))
            segment = cells.get("income_segment")
            rows.append(
                {
                    "file_id": file.file_id,
                    "record_no": record_no,
                    "metro_key": file.metro_key,
                    "metro_name": metro_names.get(file.metro_key, file.metro_key),
                    "zcta5ce": cells.get("zcta5ce"),
                    "period": time(cells.get("period")),
                    **{name: number(cells.get(name)) for name in MEASURES},
                    "income_segment": (
                        segment if segment in ("Low", "Medium", "High") else None
                    ),
                }
            )
    return pd.DataFrame(rows)


def test_combine_metro_files(run, combined):
    assert_same_rows(
        run(ingestion.combine_metro_files), combined, ["file_id", "record_no"], rtol=0
    )


def test_combine_metro_files_writes_table_and_reports(
    run, output_of, combined, copies, table
):
    run(ingestion.combine_metro_files)
    output_dir = output_of(ingestion.combine_metro_files)
    written = read_csv_folder(
        output_dir / "combined.csv", dtype=str, keep_default_na=False
    )
    assert sorted(written.zcta5ce) == sorted(combined.zcta5ce.fillna(""))
    assert set(written.metro_name) == set(combined.metro_name)

    diagnostics = read_csv_folder(output_dir / "diagnostics.csv").set_index(
        "column_name"
    )
    assert diagnostics.n_null.to_dict() == combined.isna().sum().to_dict()
    assert diagnostics.data_type["period"] == "timestamp"

    files = read_csv_folder(output_dir / "files.csv")
    assert len(files) == len(table("metro_files").groupby(["metro_key", "file_name"]))
    assert set(files[files.found].file_id) == set(copies.file_id)

    dropped = read_csv_folder(output_dir / "dropped_records.csv")
    expected = {
        (file.file_id, record_no)
        for file in copies.itertuples()
        for record_no in parse_csv(file.content)[2]
    }
    assert set(zip(dropped.file_id, dropped.record_no)) == expected


def test_stream_metro_files(run, combined):
    expected = [
        {
            "metro_key": metro,
            "column_name": col,
            "n_null": rows[col].isna().sum(),
            "n_non_null": rows[col].count(),
        }
        for metro, rows in combined.groupby("metro_key")
        for col in CORE_MEASURES
    ]
    assert_same_rows(run(ingestion.stream_metro_files), expected)


def test_infer_file_schemas(run, table):
    expected = []
    for file in table("metro_files").dropna(subset="content").itertuples():
        header, records, _ = parse_csv(file.content)
        for field_idx, name in enumerate(header):
            values = [
                record[field_idx]
                for record in records.values()
                if record[field_idx] is not None
            ]
            integers = [
                value
                for value in values
                if re.fullmatch(r" *[+-]?[0-9]{1,18} *", value)
            ]
            if not records or None in map(number, values):
                inferred_type = "string"
            else:
                inferred_type = "bigint" if len(integers) == len(records) else "double"
            expected.append(
                {
                    "file_id": file.file_id,
                    "field_no": field_idx + 1,
                    "column_name": name,
                    "inferred_type": inferred_type,
                    "n_values": len(values),
                    "n_missing": len(records) - len(values),
                }
            )
    assert_same_rows(run(ingestion.infer_file_schemas), expected)


def open_archive(file_name: str, content: bytes | None) -> tuple[str, str]:
    if not file_name.endswith(".zip"):
        return "not_zip", ""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return "unreadable", ""
    archive = zipfile.ZipFile(io.BytesIO(content))
    if archive.testzip():
        return "unreadable", ""
    members = [name for name in archive.namelist() if re.fullmatch(r"[^/]*\.csv", name)]
    if len(members) != 1:
        return ("several_csv" if members else "no_csv"), ""
    return "ok", archive.read(members[0]).decode()


def test_ingest_zip_archives(run, output_of, table):
    rows = []
    for archive in table("area_archives").itertuples():
        status, text = open_archive(archive.file_name, archive.content)
        header, records, _ = parse_csv(text)
        rows += (
            [] if status == "ok" else [(archive.archive_id, 0, 0, status, None, None)]
        )
        rows += [
            (
                archive.archive_id,
                record_no,
                field_idx + 1,
                status,
                header[field_idx],
                cell,
            )
            for record_no, record in records.items()
            for field_idx, cell in enumerate(record)
        ]
    columns = ["archive_id", "record_no", "field_no", "status", "column_name", "cell"]
    expected = pd.DataFrame(rows, columns=columns)
    assert_same_rows(run(ingestion.ingest_zip_archives), expected, columns[:3])

    rejected = read_csv_folder(
        output_of(ingestion.ingest_zip_archives) / "rejected.csv"
    )
    status_cols = ["archive_id", "status"]
    assert_same_rows(
        rejected[status_cols], expected[expected.status != "ok"][status_cols]
    )


def test_combine_archive_extracts(run, output_of, table):
    files = table("area_archives").rename(columns={"archive_id": "file_id"})
    files["status"], files["content"] = zip(
        *map(open_archive, files.file_name, files.content)
    )
    expected = typed_records(files, table("metros")).rename(
        columns={"file_id": "archive_id"}
    )
    query = ingestion.combine_archive_extracts
    assert_same_rows(run(query), expected, ["archive_id", "record_no"], rtol=0)

    output_dir = output_of(query)
    rejected = (
        read_csv_folder(output_dir / "rejected.csv").set_index("archive_id").status
    )
    assert (
        rejected.to_dict()
        == files[files.status != "ok"].set_index("file_id").status.to_dict()
    )
    dropped = read_csv_folder(output_dir / "dropped_records.csv")
    malformed = {
        (file.file_id, record_no)
        for file in files.itertuples()
        for record_no in parse_csv(file.content)[2]
    }
    assert set(zip(dropped.archive_id, dropped.record_no)) == malformed
    areas = pd.read_parquet(output_dir / "areas").sort_values(
        "row_id", ignore_index=True
    )
    assert areas.row_id.is_unique and areas.dtypes.equals(table("areas").dtypes)
    expected_sorted = expected.sort_values(["archive_id", "record_no"])
    np.testing.assert_array_equal(areas.zori, expected_sorted.zori)


def read_wkb(data: bytes | None) -> list[list[np.ndarray]]:
    """Parse a WKB Polygon or MultiPolygon into a list of rings per polygon."""
    if data is None:
        return []
    stream = io.BytesIO(data)

    def read_geometry() -> list:
        byte_order, geometry_type, count = struct.unpack("<BII", stream.read(9))
        assert byte_order == 1 and geometry_type in (3, 6)
        if geometry_type == 6:
            assert count > 1
            return [read_geometry()[0] for _ in range(count)]
        ring_sizes = (int.from_bytes(stream.read(4), "little") for _ in range(count))
        return [
            [
                np.frombuffer(stream.read(16 * size)).reshape(-1, 2)
                for size in ring_sizes
            ]
        ]

    polygons = read_geometry()
    assert not stream.read()
    return polygons


def count_intact_records(layer) -> int:
    """Return the record count, or -1 if the .shp, .shx or .dbf is missing, truncated or inconsistent."""
    if not (layer.shp and layer.shx and layer.dbf):
        return -1
    count, header_bytes, record_bytes = struct.unpack("<IHH", layer.dbf[4:12])
    is_complete = all(
        2 * int.from_bytes(data[24:28]) == len(data) for data in (layer.shp, layer.shx)
    )
    is_complete &= len(layer.dbf) >= header_bytes + count * record_bytes
    return count if is_complete and len(layer.shx) == 100 + 8 * count else -1


def test_convert_boundary_files_preserves_exact_coordinates(run, output_of, table):
    layers = {layer.layer_id: layer for layer in table("boundary_files").itertuples()}
    counts = {
        layer_id: count_intact_records(layer) for layer_id, layer in layers.items()
    }
    shapes = run(ingestion.convert_boundary_files)
    expected = {
        (layer_id, i + 1) for layer_id, count in counts.items() for i in range(count)
    }
    assert sorted(zip(shapes.layer_id, shapes.record_no)) == sorted(expected)

    for shape in shapes.itertuples():
        layer = layers[shape.layer_id]
        assert (shape.district_id, shape.crs) == (layer.district_id, layer.prj)
        offset_words, length_words = struct.unpack_from(
            ">2i", layer.shx, 92 + 8 * shape.record_no
        )
        record = layer.shp[2 * offset_words + 8 :][: 2 * length_words]
        polygons = read_wkb(shape.geometry_wkb)
        rings = [ring for polygon in polygons for ring in polygon]
        assert (shape.n_polygons, shape.n_rings) == (len(polygons), len(rings))
        assert shape.n_points == sum(map(len, rings))
        assert (
            b"".join(ring.tobytes() for ring in rings) == record[44 + 4 * len(rings) :]
        )
        for polygon in polygons:
            clockwise = [
                np.diff(ring[:, 0]) @ (ring[1:, 1] + ring[:-1, 1] - 2 * ring[0, 1]) > 0
                for ring in polygon
            ]
            assert clockwise == [True] + [False] * (len(polygon) - 1)

    output_dir = output_of(ingestion.convert_boundary_files)
    damaged = read_csv_folder(output_dir / "damaged_layers.csv")
    assert set(damaged.layer_id) == {
        layer_id for layer_id, count in counts.items() if count < 0
    }
    assert len(pd.read_parquet(output_dir / "boundaries")) == len(shapes)
