"""Test parity with the reference tokenizer, sequence packing plans and document round trips."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arealens.llm import packing, queries, segments
from arealens.llm.byte_pairs import BytePairEncoder
from tests.comparing import to_pandas, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        segments.resolve_tokenizer_path("byte_bpe_50k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_valid_packing(chunks: pd.DataFrame, capacity: int) -> None:
    chunks = chunks.sort_values(["sequence_id", "offset"])
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (
        chunks.offset + chunks.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    assert chunks.sequence_id.max() + 1 == chunks.sequence_id.nunique()


def test_cached_segment_encoding_matches_full_text_encoding(
    byte_pairs, ids_of, monkeypatch
):
    monkeypatch.setattr(segments, "_MAX_REMEMBERED_BYTES", 50_000)
    rng = np.random.default_rng(0)
    fragments = [*"   \n\n\t\r\u00a0\u2003\x1c\x85'''.,!-é中😀٣01stdm"]
    fragments += ["re", "ll", "The", "ing", "<|endoftext|>"]
    for _ in range(10):
        texts = ["".join(rng.choice(fragments, rng.integers(12))) for _ in range(500)]
        token_ids, offsets = byte_pairs.encode(make_texts(texts))
        assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
            map(ids_of, texts)
        )


def test_long_text_with_special_token_is_still_segmented(byte_pairs, ids_of):
    texts = make_texts(
        [text := "word  " * 200_000 + "<|endoftext|>" + " and more." * 100_000]
    )
    assert np.diff(np.flatnonzero(byte_pairs._cuts(texts)), prepend=0).max() < 40
    assert byte_pairs.encode(texts)[0].tolist() == ids_of(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(segments.resolve_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_patterns_preserve_length_histogram(histogram):
    patterns = packing.shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.sequences > 0 and sum(a * b for a, b in pattern.contents) <= 32
        packed_counts.update(
            {length: count * pattern.sequences for length, count in pattern.contents}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20)))
def test_patterns_match_greedy_per_chunk_packing(histogram):
    pack_lengths = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_lengths and min(pack_lengths) + length <= 32:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
            remaining -= 1
        while count := min(remaining, 32 // length):
            pack_lengths.append(count * length)
            remaining -= count
    planned_counts = Counter()
    for pattern in packing.shortest_pack_first(histogram, 32):
        planned_counts[
            sum(length * count for length, count in pattern.contents)
        ] += pattern.sequences
    assert planned_counts == Counter(pack_lengths)


def test_shortest_pack_is_filled_first():
    patterns = packing.shortest_pack_first({7: 1, 6: 1, 3: 1}, 10)
    assert {pattern.contents for pattern in patterns} == {((7, 1),), ((6, 1), (3, 1))}
    assert packing.shortest_pack_first({2: 500}, 10) == [
        packing.PackingPattern(((2, 5),), 100)
    ]


def test_edge_case_documents_round_trip_through_packing(
    documents, clashing, byte_pairs, ids_of
):
    texts = [*EDGE_CASE_TEXTS, *(" the" * count for count in (62, 63, 64, 127))]
    chunks_df = packing.chunk_documents(
        clashing(documents(texts)), byte_pairs, 64, end_id=1
    )
    packed = packing.pack_pieces(chunks_df, 64)
    sequences = to_pandas(
        packing.assemble_sequences(packed, 64, pad_id=9).sort("sequence_id")
    )
    token_matrix = np.frombuffer(b"".join(sequences.ids), "<u4").reshape(
        len(sequences), 64
    )
    packed = to_pandas(packed).sort_values("start")
    assert_valid_packing(packed, 64)
    for doc_id, text in enumerate(texts):
        doc_chunks = packed[packed.doc_id == doc_id]
        token_slices = [
            token_matrix[row.sequence_id, row.offset : row.offset + row.length]
            for row in doc_chunks.itertuples()
        ]
        assert np.concatenate(token_slices).tolist() == [*ids_of(text), 1]
    assert all(
        (row[sum(lengths) :] == 9).all()
        for row, lengths in zip(token_matrix, sequences.lengths)
    )


def test_packing_is_partition_invariant_with_skew_duplicates_and_null_ids(spark):
    chunks_df = spark.range(3_000).selectExpr(
        "nullif(id % 2000, 5) AS doc_id",
        "0 AS start",
        "IF(id % 2 = 0, 9, id % 50) AS length",
        "1 AS rank",
    )
    packed_df = packing.pack_pieces(chunks_df, 64)
    assert_valid_packing(to_pandas(packed_df), 64)
    assert collect_sorted_rows(
        packed_df.select(chunks_df.columns)
    ) == collect_sorted_rows(chunks_df)
    assert collect_sorted_rows(
        packing.pack_pieces(chunks_df.repartition(3), 64)
    ) == collect_sorted_rows(packed_df)


def test_accepts_empty_input_and_rejects_invalid_lengths(frame):
    chunks_df = frame(doc_id=[1, 2, 3], start=[0, 0, 0], length=[65, None, 0])
    assert packing.pack_pieces(chunks_df.limit(0), 64).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(chunks_df, 64)


def test_query_matches_reference_chunks_and_packs_efficiently(
    spark, small_dir, given_texts, ids_of
):
    result = to_pandas(queries.packed_pieces(spark, small_dir))
    expected = []
    for doc_id, text in given_texts.items():
        token_ids = np.array([*ids_of(text), 1], "<u4")
        chunks = {
            start: token_ids[start : start + 2_048]
            for start in range(0, len(token_ids), 2_048)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks.items()
        ]
    assert sorted(result.iloc[:, :5].itertuples(index=False, name=None)) == sorted(
        expected
    )
    assert_valid_packing(result, 2_048)
    assert result.length.sum() > 0.98 * 2_048 * result.sequence_id.nunique()
