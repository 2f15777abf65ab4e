"""Tests that encoding and decoding match the sentencepiece library."""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from arealens.llm import queries, sentence_pieces
from arealens.llm.segments import resolve_tokenizer_path
from tests.comparing import collect_sorted_rows, values
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(MODEL_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return sentence_pieces.load_vocabulary(resolve_tokenizer_path(MODEL_FILE))


@pytest.fixture(scope="module")
def backtracker(vocabulary):
    return sentence_pieces.BacktrackingEncoder(vocabulary)


@settings(deadline=None, max_examples=300)
@given(text=st.text(min_size=1) | st.text("aeinrst .=-\r\n", min_size=1, max_size=80))
def test_backtracking_encoder_matches_sentencepiece(library, backtracker, text):
    (packed_ids,) = backtracker.encode([f" {text}".replace("▁", " ")])
    assert np.frombuffer(packed_ids, np.uint32).tolist() == library.encode(text)


def test_round_trip_handles_edge_cases_tied_scores_and_concatenated_pieces(
    documents, clashing, library, vocabulary
):
    rng = np.random.default_rng(0)
    pieces = np.array(list(vocabulary.scores), object)
    concatenated = ["".join(rng.choice(pieces, 40)) for _ in range(500)]
    space_padded = [f"{' ' * count}a{' ' * count}" for count in range(70)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *concatenated,
        *space_padded,
        "▁a ▁▁",
        "<s>x</s><unk><0x41>",
        " " * 5_000,
    ]
    texts.append(LONG_TEXT)
    docs = clashing(documents(texts, [None] * len(texts)))
    encoded = sentence_pieces.encode(docs, vocabulary, add_bos=True, add_eos=True)
    result = sentence_pieces.decode(encoded, vocabulary).toArrow()
    expected = library.encode(
        [text or "" for text in texts], add_bos=True, add_eos=True
    )
    assert result["ids"].to_pylist() == expected
    assert result["decoded"].to_pylist() == library.decode(expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(frame, library, vocabulary):
    rng = np.random.default_rng(1)
    # Cover control IDs, valid and invalid UTF-8 bytes, and pieces with and without a space.
    id_pool = [
        0,
        1,
        2,
        *(3 + byte for byte in "é▁😀 ".encode() + b"\xfe\xff"),
        259,
        264,
        28705,
        28708,
    ]
    id_sequences = [
        rng.choice(id_pool, rng.integers(1, 8)).tolist() for _ in range(3_000)
    ]
    df = frame(ids=pa.array([*id_sequences, [], None, [None, 264]]))
    decoded = values(sentence_pieces.decode(df, vocabulary), "decoded")
    assert decoded == [*library.decode(id_sequences), "", "", "a"]


def test_rejects_model_with_normalization(tmp_path):
    # An appended protobuf field overrides the earlier value; this one enables whitespace collapsing.
    model_bytes = (
        Path(resolve_tokenizer_path(MODEL_FILE)).read_bytes() + b"\x1a\x02\x20\x01"
    )
    (tmp_path / "other.model").write_bytes(model_bytes)
    with pytest.raises(ValueError, match="no normalization"):
        sentence_pieces.load_vocabulary(str(tmp_path / "other.model"))


def test_round_trip_handles_empty_input_and_null_text(documents, vocabulary):
    assert sentence_pieces.round_trip(documents([]), vocabulary).isEmpty()
    assert collect_sorted_rows(
        sentence_pieces.round_trip(documents([None]), vocabulary)
    ) == [(0, None, [], "")]


def test_query_digests_match_sentencepiece(spark, small_dir, given_texts, library):
    expected = []
    for doc_id, text in sorted(given_texts.items()):
        ids = library.encode(text, add_eos=True)
        digests = (
            sha256(part.encode())
            for part in (" ".join(map(str, ids)), library.decode(ids))
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert (
        collect_sorted_rows(queries.sentence_piece_digests(spark, small_dir))
        == expected
    )
