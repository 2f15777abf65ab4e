"""Tests for slot maps, rebalancing and the assignment of records to shard positions."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
import pytest

from arealens.llm import queries
from arealens.llm.sharding import (
    SlotLoads,
    load_slot_map,
    rebalance,
    save_slot_map,
    shard_records,
)
from tests.comparing import to_pandas


def make_slot_loads(sizes: np.ndarray) -> SlotLoads:
    return SlotLoads((1,) * len(sizes), tuple(sizes.tolist()))


def assert_contiguous_positions(df: pd.DataFrame, position_col: str) -> None:
    for _, positions in df.groupby("shard")[position_col]:
        assert sorted(positions) == list(range(len(positions)))


@pytest.mark.parametrize("n_shards", [39, 40, 41])
def test_rebalance_evens_load_with_limited_data_movement(n_shards):
    sizes = np.random.default_rng(0).lognormal(10, 1, 4_096).astype(int)
    old_map = rebalance(None, make_slot_loads(sizes), 40)
    assert rebalance(old_map, make_slot_loads(sizes), 40) is old_map
    if n_shards == 40:
        sizes[np.array(old_map.shards) == 7] *= 2
    new_map = rebalance(old_map, make_slot_loads(sizes), n_shards)
    assert (old_map.version, new_map.version) == (1, 2)
    shard_sizes = np.bincount(new_map.shards, sizes)
    assert shard_sizes == pytest.approx([sizes.sum() / n_shards] * n_shards, rel=0.01)
    assert (
        sizes[np.not_equal(old_map.shards, new_map.shards)].sum() < 0.035 * sizes.sum()
    )


def test_initial_map_assigns_largest_slots_first_to_least_loaded_shard():
    sizes = np.random.default_rng(1).integers(1, 50, 300)
    shard_sizes = np.zeros(7)
    expected = np.empty(300, int)
    for slot in np.argsort(-sizes, kind="stable"):
        expected[slot] = shard_sizes.argmin()
        shard_sizes[expected[slot]] += sizes[slot]
    assert rebalance(None, make_slot_loads(sizes), 7).shards == tuple(expected)


def test_oversized_slot_gets_dedicated_shard():
    shards = rebalance(None, make_slot_loads(np.array([10**9, *[5] * 99])), 4).shards
    assert sorted(np.bincount(shards)) == [1, 33, 33, 33]
    with pytest.raises(ValueError, match="cannot make"):
        rebalance(None, make_slot_loads(np.ones(3, int)), 4)


def test_persists_map_versions_and_shards_edge_case_rows(
    spark, documents, clashing, tmp_path
):
    texts = [None, "", "é😀", "x" * 100_000, *["copy"] * 300]
    docs = clashing(documents(texts, [None, None, 1, 1, *range(300)]))
    map_dir = str(tmp_path)
    (tmp_path / "version-9-unfinished").mkdir()
    initial, rerun, resharded = (
        to_pandas(shard_records(docs, n, map_dir, n_slots=64)) for n in (3, 3, 4)
    )
    assert [df.map_version.max() for df in (initial, rerun, resharded)] == [1, 1, 2]
    assert sorted(initial["size"]) == sorted(
        len((text or "").encode()) + 16 for text in texts
    )
    assert initial.equals(rerun) and set(resharded.shard) == {0, 1, 2, 3}
    assert_contiguous_positions(resharded, "position")
    stored_map = load_slot_map(spark, map_dir, version=1)
    assert initial.shard.tolist() == [
        stored_map.shards[slot] for slot in initial.virtual_slot
    ]
    with pytest.raises(FileExistsError):
        save_slot_map(spark, stored_map, map_dir)


def test_empty_input_produces_balanced_slot_map(spark, documents, tmp_path):
    assert shard_records(documents([]), 4, str(tmp_path), n_slots=64).isEmpty()
    assert np.bincount(load_slot_map(spark, str(tmp_path)).shards).tolist() == [16] * 4


def test_query_balances_shard_bytes_without_python_udfs(spark, corpus_dir, capsys):
    result = queries.document_shards(spark, corpus_dir)
    df = to_pandas(result).merge(
        pd.read_parquet(f"{corpus_dir}/documents.parquet"), how="outer"
    )
    assert df.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in df.text]
    shard_sizes = df.groupby("shard")["size"].sum()
    assert shard_sizes.tolist() == pytest.approx([shard_sizes.mean()] * 40, rel=0.01)
    assert_contiguous_positions(df, "slot")
    result.explain()
    assert not re.search("Python|Arrow|RDD|SinglePartition", capsys.readouterr().out)
