"""Tests for sequence packing that splits chunks further to reduce padding."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arealens.llm import packing
from tests.comparing import to_pandas


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 256), st.integers(1, 10**9), max_size=12))
def test_plan_packs_all_tokens_within_padding_limit(histogram):
    splits, patterns = packing.plan_with_splits(histogram, 256, 0.05)
    expected_counts = Counter()
    packed_counts = Counter()
    for length, count in histogram.items():
        assert sum(parts := splits.get(length, [length])) == length and min(parts) > 0
        for part in parts:
            expected_counts[part] += count
    for pattern in patterns:
        assert sum(length * copies for length, copies in pattern.contents) <= 256
        for length, copies in pattern.contents:
            packed_counts[length] += copies * pattern.sequences
    n_tokens = sum(length * count for length, count in histogram.items())
    assert packed_counts == expected_counts
    assert sum(pattern.sequences for pattern in patterns) <= math.ceil(
        n_tokens / 256 / 0.95
    )


@pytest.mark.parametrize(
    ("histogram", "cuts"),
    [({1_100: 500, 940: 500}, {}), ({1_100: 500, 2_040: 500}, {1_100: [1_024, 76]})],
)
def test_splits_only_lengths_that_cause_excess_padding(histogram, cuts):
    assert packing.plan_with_splits(histogram, 2_048, 0.05)[0] == cuts


def test_each_text_is_tokenized_once_when_chunks_are_split(
    spark, documents, byte_pairs
):
    tokenized_count = spark.sparkContext.accumulator(0)

    class CountingTokenizer:
        def encode(self, texts):
            tokenized_count.add(len(texts))
            return byte_pairs.encode(texts)

    chunks = packing.chunk_documents(
        documents([" the" * 34] * 100), CountingTokenizer(), 64, 1
    )
    assert len(packing.pack_with_splitting(chunks, 64).collect()) > 100
    assert tokenized_count.value == 100


def test_chunks_just_over_half_sequence_length_pack_efficiently(
    documents, clashing, byte_pairs
):
    docs = clashing(documents([" the" * 34] * 100 + [" the" * 98, None, ""]))
    chunks = packing.chunk_documents(docs, byte_pairs, 64, 1)
    packed = to_pandas(packing.pack_with_splitting(chunks, 64))
    assert packed.length.sum() >= 0.94 * 64 * packed.sequence_id.nunique()
    assert (packed.ids.map(len) == 4 * packed.length).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 64
    for group_col, offset_col in (("sequence_id", "offset"), ("doc_id", "start")):
        ordered = packed.sort_values(offset_col)
        assert (
            ordered.groupby(group_col).length.cumsum() - ordered.length
            == ordered[offset_col]
        ).all()
    packed_ids, original_ids = (
        df.sort_values("start").groupby("doc_id").ids.agg(b"".join).to_dict()
        for df in (packed, to_pandas(chunks))
    )
    assert packed_ids == original_ids
    assert packing.pack_with_splitting(chunks.limit(0), 64).isEmpty()
