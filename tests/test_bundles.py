"""Test that bundles are published atomically, regardless of where the job fails."""

from __future__ import annotations

from itertools import count

import pandas as pd
import pytest

from arealens.runtime import storage
from arealens.sources import sinks
from tests.comparing import read_csv_folder, collect_sorted_rows


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire job."""


def publish(spark, root, version: int, **extra_tables) -> None:
    df = spark.range(version, version + 1, numPartitions=1)
    sinks.write_bundle(
        spark, {"a": lambda: df, "nested/b.csv": lambda: df, **extra_tables}, str(root)
    )


def read_via_manifest(spark, root) -> dict:
    return {
        name: collect_sorted_rows(df)
        for name, df in sinks.read_bundle(spark, str(root)).items()
    }


def read_published_versions(root) -> set[int]:
    readers = {root / "a": pd.read_parquet, root / "nested/b.csv": read_csv_folder}
    return {read(path).id.item() for path, read in readers.items() if path.exists()}


def test_table_failure_preserves_previous_bundle(spark, tmp_path):
    def fail():
        raise SimulatedCrash

    with pytest.raises(FileNotFoundError):
        sinks.read_bundle(spark, str(tmp_path))
    publish(spark, tmp_path, 1)
    with pytest.raises(SimulatedCrash):
        publish(spark, tmp_path, 2, c=fail)
    assert read_via_manifest(spark, tmp_path) == {"a": [(1,)], "nested/b.csv": [(1,)]}
    assert read_published_versions(tmp_path) == {1}


@pytest.mark.parametrize("moves_done", range(5))
def test_crash_between_moves_does_not_mix_versions(
    spark, tmp_path, monkeypatch, moves_done
):
    original_move = storage.move
    call_counter = count()

    def move_or_crash(*args):
        if next(call_counter) == moves_done:
            raise SimulatedCrash
        original_move(*args)

    publish(spark, tmp_path, 1)
    monkeypatch.setattr(storage, "move", move_or_crash)
    with pytest.raises(SimulatedCrash):
        publish(spark, tmp_path, 2)
    expected_rows = [(2 if moves_done else 1,)]
    assert read_via_manifest(spark, tmp_path) == {
        "a": expected_rows,
        "nested/b.csv": expected_rows,
    }
    assert len(read_published_versions(tmp_path)) <= 1

    publish(spark, tmp_path, 3)
    assert read_published_versions(tmp_path) == {3}
    obsolete = [
        path.split("_runs/")[1] for path in sinks.obsolete_folders(spark, str(tmp_path))
    ]
    assert obsolete == ["0000000001", "0000000002", "0000000003/replaced"]
