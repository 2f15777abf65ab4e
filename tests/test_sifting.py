"""Tests for filtering out unmatched rows before a shuffle."""

from __future__ import annotations

import pyarrow as pa
import pytest

from arealens.runtime import lookups
from arealens.sources.merged_table import MergedTable
from tests.comparing import collect_sorted_rows, values


@pytest.mark.parametrize(
    ("words", "most_passing"), [(1 << 20, 1_010), (200, 1_700), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(lookups, "SIEVE_WORDS", words)
    keys_df = spark.range(0, 20_000, 20).selectExpr("int(id) AS id")
    splits = lookups.split_by_candidate_keys(spark.range(20_000), keys_df, ["id"])
    candidate_ids, unmatched_ids = (values(split, "id") for split in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert all(key % 20 for key in unmatched_ids) and len(candidate_ids) <= most_passing


def test_split_handles_null_keys_duplicates_name_collisions_and_empty_keys(frame):
    df = frame(
        **{"a.b": [None, "x", "x", "y"], "word": [1, 2, 2, 3], "bits": [0, 0, 0, 0]}
    )
    candidates, unmatched = lookups.split_by_candidate_keys(
        df, df.where("word < 3"), ["a.b", "word"]
    )
    assert candidates.columns == unmatched.columns == df.columns
    assert sorted(values(candidates, "word")) == [1, 2, 2] and unmatched.collect() == [
        ("y", 3, 0)
    ]
    assert [
        split.count()
        for split in lookups.split_by_candidate_keys(df, df.limit(0), ["word"])
    ] == [0, 4]


def test_inner_join_with_large_summary_prefilters_rows(spark, monkeypatch):
    row_counts = []
    original_join = lookups.salted_join

    def count_and_join(left, *args):
        row_counts.append(left.count())
        return original_join(left, *args)

    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(lookups, "salted_join", count_and_join)
    summary = spark.range(0, 5_000, 100).selectExpr("id", "-id AS figure")
    result = lookups.join_summary(spark.range(5_000), summary, ["id"])
    assert collect_sorted_rows(result) == [
        (key, -key) for key in range(0, 5_000, 100)
    ] and row_counts == [50]


def test_merged_table_deduplicates_only_changed_keys(
    spark, frame, tmp_path, monkeypatch
):
    base_df = frame(key=pa.array([None, *range(1, 1_000)]), version=[5] * 1_000)
    table = MergedTable(spark, str(tmp_path), base_df.schema, ["key"], ["version"])
    table.merge(base_df)
    table.merge(frame(key=[None, 1, 2], version=[6, 4, 6]))
    table.merge(frame(key=[2, 1_000], version=[7, 1]))
    row_counts = []
    original_deduplicate = MergedTable._winners

    def count_and_deduplicate(self, df):
        row_counts.append(df.count())
        return original_deduplicate(self, df)

    monkeypatch.setattr(MergedTable, "_winners", count_and_deduplicate)
    latest_rows = table.read().collect()
    assert len(latest_rows) == 1_001 and row_counts == [8]
    assert dict(latest_rows) == dict.fromkeys(range(1, 1_000), 5) | {
        None: 6,
        2: 7,
        1_000: 1,
    }
