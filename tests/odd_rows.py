"""Edge-case rows for the test tables. All locations, values and corrupt files are synthetic."""

from __future__ import annotations

import io
import struct
import zipfile
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from arealens.plans.columns import MEASURES, RACE_SHARES, REVISED_MEASURES

NAN, INF = float("nan"), float("inf")
JUNE = datetime(2024, 6, 30)
JULY = datetime(2024, 7, 31)
DISTRICT = 9_000

SQUARE = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]
HOLE = [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]
ISLAND = [(-120.5, 35), (-120.5, 35.000001), (-120.499999, 35), (-120.5, 35)]

DIRTY_NUMBERS = [
    " 1.5 ",
    "+3",
    ".25",
    "7.",
    "1.2e+03",
    "-4",
    "1,250",
    "$980",
    "12%",
    "1d",
    "1f",
]
DIRTY_NUMBERS += [
    "0x1F",
    "1_000",
    "NaN",
    "inf",
    "1e999",
    "",
    "١٢",
    "−3",
    "\t2",
    "3\n",
    ".",
    None,
]
DIRTY_DATES = [
    "2024-06-30",
    " 6/3/2024 ",
    "06/30/2024",
    "2024-03-10 02:30:00",
    "2024-02-30",
    None,
]
DIRTY_DATES += [
    "2024-6-30",
    "2024",
    "13/31/2024",
    "2024-06-30T00:00:00",
    "2024-06-30 24:00:00",
]

CSV_TEXTS = [
    '\ufeffZCTA5CE,Period,ZORI,zori,notes\r\n 01234 ,6/30/2024, 1.5 ,9,"a,b"\r\n\r\n02,NA,1d\r\n',
    'notes,rent_to_income\n"two\nlines ""quoted""",.25\nx,1,too many\n"",+3\n5" pipe,"7."',
    "zcta5ce,ttw_total\n00001,12\n00001,12\n \n",
    "zcta5ce,ttw_total\n1,2,3\n",
    "zcta5ce,zori\n",
    "\n\n",
    "",
]


def make_area_rows(metro: str, count: int, seed: int, **overrides) -> list[dict]:
    """Generate realistic area rows. ``overrides`` maps columns to values or ``f(index, row)``."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        row = {name: round(rng.uniform(1, 60), 1) for name in MEASURES}
        commute = round(rng.normal(30, 6), 2)
        row |= dict(
            zip(
                RACE_SHARES.values(), rng.multinomial(1000, rng.dirichlet([1] * 5)) / 10
            )
        )
        row |= {
            "metro_key": metro,
            "district_id": DISTRICT + seed,
            "zcta5ce": f"{i:05d}",
            "period": JUNE,
            "commute_min_proxy": commute,
            "rent_to_income": round(0.4 - commute / 300 + rng.normal(0, 0.04), 4),
            "stops_per_km2": round(rng.lognormal(0, 1.2), 3),
            "total_pop": float(rng.integers(100, 90_000)),
            "median_income": round(rng.lognormal(11, 0.4)),
            "income_segment": ["Low", "Medium", "High"][rng.integers(3)],
        }
        row |= {
            name: value(i, row) if callable(value) else value
            for name, value in overrides.items()
        }
        rows.append(row)
    return rows


def zip_bytes(
    members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def shapefile(
    shapes: list[tuple[str, list | None]], field: str = "ZCTA5CE20"
) -> dict[str, bytes]:
    """Build .shp, .shx and .dbf contents from (code, rings) pairs; ``None`` is a null shape."""
    records, index = b"", b""
    for record_number, (_, rings) in enumerate(shapes, start=1):
        body = struct.pack("<i", 0)
        if rings:
            offsets = np.cumsum([0, *map(len, rings)])
            body = struct.pack(
                f"<i32x2i{len(rings)}i", 5, len(rings), offsets[-1], *offsets[:-1]
            )
            body += np.concatenate(rings).astype("<f8").tobytes()
        index += struct.pack(">2i", 50 + len(records) // 2, len(body) // 2)
        records += struct.pack(">2i", record_number, len(body) // 2) + body

    def with_header(data: bytes) -> bytes:
        header = struct.pack(">i20xi", 9994, 50 + len(data) // 2) + struct.pack(
            "<2i64x", 1000, 5
        )
        return header + data

    dbf = struct.pack("<B3xIHH20x", 3, len(shapes), 97, 13)
    dbf += struct.pack("<11sc4xB15x", b"LAND_M2", b"N", 4)
    dbf += struct.pack("<11sc4xB15x", field.encode(), b"C", 8) + b"\r"
    dbf += b"".join(b"   42" + code.ljust(8).encode() for code, _ in shapes)
    return {"shp": with_header(records), "shx": with_header(index), "dbf": dbf}


def write_tables_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables with edge-case rows shuffled in, each as a directory of three Parquet files."""
    for name, rows in _edge_case_rows().items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        id_col = source_table.column_names[0]
        # IDs are unique, but need not be small, contiguous or positive.
        rows = [
            {id_col: (-1) ** i * (10**6 + i**4)} | row for i, row in enumerate(rows)
        ]
        combined = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        permutation = np.random.default_rng(0).permutation(len(combined))
        (target_dir / f"{name}.parquet").mkdir()
        for part, indices in enumerate(np.array_split(permutation, 3)):
            pq.write_table(
                combined.take(indices),
                target_dir / f"{name}.parquet" / f"{part}.parquet",
            )


def _edge_case_rows() -> dict[str, list[dict]]:
    return {
        "areas": _areas(),
        "metros": [
            {"metro_key": "crowded", "metro_name": 'Crowded, "Inner"', "k_chosen": 6},
            {"metro_key": "flat_burden", "metro_name": "Flat", "k_chosen": 99},
            {"metro_key": "three_points", "metro_name": "Three", "k_chosen": None},
            {"metro_key": "deserted", "metro_name": "Deserted", "k_chosen": 2},
        ],
        "area_boundaries": [
            {
                "district_id": DISTRICT + seed,
                "zcta5ce20": code,
                "geometry_wkb": geometry,
            }
            for seed in (1, 3, 4)
            for code, geometry in [
                ("00001", b"a"),
                ("00001.0", b"b"),
                ("00002", None),
                (None, b"c"),
            ]
        ],
        "area_revisions": _revisions(),
        "area_intake": [
            {
                "metro_key": "m",
                "zcta5ce": " ? ",
                "zori": number,
                "income_segment": segment,
            }
            for number, segment in zip(DIRTY_NUMBERS, ["Low", "low", " High", None] * 9)
        ]
        + [{"metro_key": "m", "period": date} for date in DIRTY_DATES],
        "household_survey": [
            {},
            {"metro_key": "?", "tenure": " ?", "remarks": "??", "monthly_rent": NAN},
            {
                "tenure": "",
                "remarks": "cafe\u0301",
                "household_size": INF,
                "commute_minutes": -0.0,
            },
            {"tenure": "Unknown", "remarks": "caf\u00e9", "household_income": -INF},
        ],
        "metro_files": _files(),
        "area_archives": _archives(),
        "boundary_files": _layers(),
    }


def _areas() -> list[dict]:
    (flat_row,) = make_area_rows(
        "flat", 1, 3, rent_to_income=0.1, commute_min_proxy=30.1, stops_per_km2=0.7
    )
    missing_measures = dict.fromkeys(
        MEASURES, lambda i, _: [None, NAN, INF, -INF][i % 4]
    )
    codes = ["ZCTA5 00001", "00001-5678", "000020000", " 123 ", "?", "", None, "١٢٣٤٥"]
    return [
        *make_area_rows("crowded", 3_600, 1),
        *make_area_rows("crowded", 1, 2) * 1_800,
        *[flat_row] * 21,
        *make_area_rows("flat_burden", 31, 4, rent_to_income=0.3),
        *make_area_rows(
            "flat_commute", 30, 5, commute_min_proxy=20.1, median_income=50_000.0
        ),
        *make_area_rows(
            "collinear", 40, 6, renter_share=lambda _, row: 100 - row["pct_car"]
        ),
        *make_area_rows(
            "one_stop", 25, 7, stops_per_km2=lambda i, _: [3.0, -0.0, 0.0][min(i, 2)]
        ),
        *make_area_rows("three_points", 3, 8) * 5,
        *make_area_rows("four_points", 4, 9) * 4,
        *make_area_rows(
            "all_gaps",
            12,
            10,
            zcta5ce="?",
            period=None,
            income_segment=" Low",
            **missing_measures,
        ),
        *make_area_rows('Ünï, "x"/y=z', 58, 11, median_income=lambda i, _: i + 1.5),
        *make_area_rows(
            "", 16, 12, income_segment="High", zcta5ce=lambda i, _: codes[i % 8]
        ),
        *make_area_rows(
            "withheld", 12, 13, median_income=lambda i, _: -9999.0 * (i % 2)
        ),
        *make_area_rows(
            "far_from_zero", 40, 14, ttw_total=lambda _, row: 1e7 + row["ttw_total"]
        ),
        *make_area_rows(
            "even_split", 1, 15, pct_white=50.0, pct_black=50.0, pct_hispanic=0.0
        ),
    ]


def _revisions() -> list[dict]:
    columns = ["metro_key", "district_id", "zcta5ce", "period", *REVISED_MEASURES]
    periods = [JUNE, JULY, None, datetime(2024, 5, 31), datetime(2024, 7, 1), JUNE]
    conflicting_keys = {
        "period": lambda i, _: periods[i % 6],
        "zcta5ce": lambda i, _: f"{i % 23:05d}",
    }
    area_rows = [
        *make_area_rows("crowded", 60, 1, **conflicting_keys),
        *make_area_rows("flat_commute", 8, 5, commute_min_proxy=20.1, zori=NAN),
        *make_area_rows("flat_burden", 8, 20, rent_to_income=0.3, period=JULY),
        *make_area_rows("flat", 3, 21),
        *make_area_rows("collinear", 3, 22, pct_car=lambda i, _: [INF, None, 50.0][i]),
        *make_area_rows("crowded", 2, 23, rent_to_income=None, zcta5ce="12"),
        *make_area_rows("unknown", 7, 24),
    ]
    rows = [
        {name: row[name] for name in columns}
        | {"revision_id": 10**6 + i, "received_at": datetime(2024, 8, 1 + i % 2)}
        for i, row in enumerate(area_rows)
    ]
    return rows + rows[::3] + rows[:1] * 40


def _files() -> list[dict]:
    def make_file_row(
        name: str, rank: int, content: str | None, metro: str = "crowded"
    ) -> dict:
        return {
            "metro_key": metro,
            "file_name": name,
            "root_rank": rank,
            "content": content,
        }

    return [
        *(make_file_row(f"{i}.csv", 2, text) for i, text in enumerate(CSV_TEXTS)),
        *(make_file_row(f"{i}.csv", 3, CSV_TEXTS[2]) for i in range(len(CSV_TEXTS))),
        make_file_row("0.csv", 1, None),
        make_file_row("1.csv", 2, CSV_TEXTS[0]),
        make_file_row("nowhere.csv", 1, None),
        make_file_row("0.csv", 4, CSV_TEXTS[1], metro="unlisted"),
        make_file_row("0.csv", 4, CSV_TEXTS[3], metro="only_dropped"),
    ]


def _archives() -> list[dict]:
    uncompressed = zip_bytes({"a.csv": "x,y\n1,2\n"}, zipfile.ZIP_STORED)
    contents = [
        *(
            zip_bytes({"a.csv": text, "old/a.csv": "x\n1", "B.CSV": "x\n1"})
            for text in CSV_TEXTS
        ),
        zip_bytes({"a.csv": "x\n1", "b.csv": "x\n2"}),
        zip_bytes({"sub/a.csv": "x\n1"}),
        zip_bytes({}),
        uncompressed,
        uncompressed[:-30],
        uncompressed.replace(b"1,2", b"9,9"),
        b"",
        None,
    ]
    rows = [{"file_name": "a.zip", "content": content} for content in contents]
    return [
        *rows,
        {"file_name": "a.ZIP", "content": uncompressed},
        {"file_name": "a.7z", "content": None},
    ]


def _layers() -> list[dict]:
    shapes = [(" 01234", [SQUARE, HOLE, ISLAND]), ("", None), ("01234", [SQUARE])]
    valid_layer = shapefile(shapes)
    layers = [
        valid_layer | {"prj": "GRID"},
        shapefile(shapes, field="GEOID"),
        shapefile([]),
        valid_layer | {"shp": valid_layer["shp"][:-8]},
        valid_layer | {"shp": b"not a shapefile" * 10},
        valid_layer | {"shx": None},
        valid_layer | {"shx": shapefile(shapes[:2])["shx"]},
        valid_layer | {"dbf": valid_layer["dbf"][:-3]},
        valid_layer | {"dbf": shapefile(shapes[:2])["dbf"]},
        valid_layer | {"dbf": b""},
    ]
    return [{"district_id": DISTRICT} | layer for layer in layers]
