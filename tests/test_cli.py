"""End-to-end CLI tests that run studies from input files to an output directory."""

from __future__ import annotations

import pandas as pd
import pytest

from arealens.cli import main
from tests.comparing import read_csv_folder
from tests.odd_rows import SQUARE, make_area_rows, shapefile, zip_bytes

pytestmark = pytest.mark.usefixtures("spark")


def write_extracts(folder, columns=None) -> list[str]:
    """Write two synthetic metro extracts and return CLI args that also list a missing third."""
    for seed, metro in enumerate(["east", "west"]):
        rows = make_area_rows(
            metro, 30, seed, zcta5ce=lambda index, _: f"0{seed}{index:03d}"
        )
        extract = pd.DataFrame(rows).rename(columns={"zcta5ce": "ZCTA5CE"})
        extract.to_csv(folder / f"{metro}.csv", columns=columns, index=False)
    extract_args = [
        arg
        for metro in ("east", "west", "north")
        for arg in ("--extract", metro, f"{metro}.csv")
    ]
    return [*extract_args, "--roots", str(folder), "--output", str(folder / "out")]


def test_typology_from_csv_extracts_and_shapefiles(tmp_path, capsys):
    for ext, data in shapefile(
        [(f"00{index:03d}", [SQUARE]) for index in range(20)]
    ).items():
        (tmp_path / f"east.{ext}").write_bytes(data)
    main(["boundaries", str(tmp_path), "--output", str(tmp_path / "geo")])
    main(
        [
            "typology",
            *write_extracts(tmp_path),
            "--boundaries",
            str(tmp_path / "geo/boundaries"),
        ]
    )
    assert "description" in capsys.readouterr().out
    types = pd.read_parquet(tmp_path / "out/types")
    assert types.groupby("metro_key").n_areas.sum().tolist() == [30, 30]
    assert (
        pd.read_parquet(tmp_path / "out/cluster_map").clustered.tolist() == [True] * 20
    )
    files = read_csv_folder(tmp_path / "out/extracts/files.csv")
    assert files[~files.found].metro_key.tolist() == ["north"]


def test_explore_skips_analyses_with_missing_columns(tmp_path):
    (tmp_path / "out/burden_boxes").mkdir(parents=True)
    pd.DataFrame({"stale": [1]}).to_parquet(
        tmp_path / "out/burden_boxes/part-0.parquet"
    )
    main(
        ["explore", *write_extracts(tmp_path, ["ZCTA5CE", "commute_min_proxy", "zori"])]
    )
    output_names = {path.name for path in (tmp_path / "out").iterdir()}
    assert "correlations" in output_names
    assert not {"burden_histogram", "commute_slopes.csv", "model_fit"} & output_names
    assert pd.read_parquet(tmp_path / "out/burden_boxes").empty


def test_study_runs_on_combined_archives(tmp_path):
    extract = pd.DataFrame(make_area_rows("ignored", 30, 0)).to_csv(index=False)
    for name in ("East Side.zip", "west.zip"):
        (tmp_path / name).write_bytes(zip_bytes({"a.csv": extract}))
    main(
        [
            "combine-archives",
            str(tmp_path / "*.zip"),
            "--output",
            str(tmp_path / "loaded"),
        ]
    )
    main(
        [
            "tradeoff",
            "--areas",
            str(tmp_path / "loaded/areas"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    counts = pd.read_parquet(tmp_path / "out/row_counts").set_index("metro_key").n_rows
    assert counts.to_dict() == {"east_side": 30, "west": 30}


def test_unzip_and_missing_commands(tmp_path):
    (tmp_path / "a.zip").write_bytes(zip_bytes({"a.csv": "x,t\n1,?\n3,b\nNA,b\n"}))
    main(["unzip", str(tmp_path / "*.zip"), "--output", str(tmp_path / "cells")])
    assert len(pd.read_parquet(tmp_path / "cells/cells")) == 6

    (tmp_path / "a.csv").write_text("x,t,ZCTA5CE\n1,?,01\n3,b,02\nNA,b,03\n")
    main(["missing", str(tmp_path / "a.csv"), "--output", str(tmp_path / "audit")])
    imputed = pd.read_parquet(tmp_path / "audit/filled")
    assert list(imputed.pop("ZCTA5CE")) == ["01", "02", "03"]
    assert imputed.to_dict("list") == {"x": [1, 3, 2], "t": ["Unknown", "b", "b"]}
