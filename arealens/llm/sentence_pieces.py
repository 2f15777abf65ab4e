"""SentencePiece merge-type (BPE) encoding by backtracking, and decoding.

A sequence of pieces is the merge encoding of its text exactly if each adjacent pair, merged again
from its characters, comes out as that pair. So the encoder takes the longest piece at each place,
tries shorter ones while the pair check fails, and steps back when none is left. A bitfield marks
the places that led nowhere, which keeps the work linear in the length of the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce

from arealens.functions.sql import quote
from arealens.llm.arrays import from_list_array, to_list_array
from arealens.llm.segments import CHUNK_BYTES, SegmentCache
from arealens.llm.texts import TextBatch, map_column, map_texts

# How a model writes a space. It reads this character in a text as a space too.
SPACE_MARK = "▁"

_NO_PIECE = -1
_PROBE_TEXT = (
    "  Ａ\tunconditionally overrepresented antidisestablishmentarianism \U000e0041 "
)
# Neither byte occurs in UTF-8. One stands for a control id while decoding, and the other for both.
_CONTROL, _INVALID = b"\xff", b"\xfe"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class Vocabulary:
    """What a model file says about its ids. Pieces are written with plain spaces."""

    pieces: dict[int, str]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    bos_id: int
    eos_id: int


def load_vocabulary(path: str) -> Vocabulary:
    """Read a merge-type model with byte fallback that adds a leading space and changes no text.

    Any other kind of model raises ValueError.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    pieces, surfaces = {}, []
    for number in range(len(model)):
        if model.is_control(number):
            surfaces.append(_CONTROL)
        elif model.is_byte(number):
            surfaces.append(bytes([byte_ids.index(number)]).replace(_CONTROL, _INVALID))
        elif model.is_unknown(number):
            surfaces.append(model.decode([number]).encode())
        else:
            pieces[number] = model.id_to_piece(number).replace(SPACE_MARK, " ")
            surfaces.append(pieces[number].encode())
    scores = {piece: model.get_score(number) for number, piece in pieces.items()}
    vocabulary = Vocabulary(
        pieces, scores, surfaces, byte_ids, model.bos_id(), model.eos_id()
    )
    spelt = all(character in scores for piece in scores for character in piece)
    expected = [array("I", model.encode(_PROBE_TEXT)).tobytes()]
    if (
        not spelt
        or BacktrackingEncoder(vocabulary).encode([f" {_PROBE_TEXT}"]) != expected
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and no normalization."
        )
    return vocabulary


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    add_bos: bool = False,
    add_eos: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids``, the encoding of each whole text. A null or empty text has only the added ids.

    Every row stays, repeats included, and a column named ``ids`` is replaced. A long text is
    encoded segment by segment, and all its ids are held by one task.
    """
    encoder = _make_encoder(vocabulary, add_bos, add_eos)
    return map_texts(
        docs, text_col, lambda t: {"ids": encoder(t)}, "ids array<int>", CHUNK_BYTES
    )


def decode(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each list of ids.

    Control ids and nulls give no text, and each byte that is not valid UTF-8 gives U+FFFD. An id
    outside the vocabulary fails the job. Every row stays, and a column ``decoded`` is replaced.
    """
    ids = coalesce(array_compact(quote(ids_col)), F.array()).cast("array<int>")
    decoder = _make_decoder(vocabulary)
    return map_column(
        docs,
        ids,
        lambda lists: {"decoded": decoder(lists)},
        "decoded string",
        pc.list_value_length,
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    add_bos: bool = False,
    add_eos: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids`` as ``encode`` does and ``decoded`` as ``decode`` does, in one Python step."""
    encoder = _make_encoder(vocabulary, add_bos, add_eos)
    decoder = _make_decoder(vocabulary)

    def compute(texts: TextBatch) -> dict:
        ids = encoder(texts)
        return {"ids": ids, "decoded": decoder(ids)}

    return map_texts(
        docs, text_col, compute, "ids array<int>, decoded string", CHUNK_BYTES
    )


class BacktrackingEncoder:
    """Encodes segments of text. Its tables are built on first use, inside the task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._compatible: dict[int, bool] = {}

    def encode(self, segments: list[str]) -> list[bytes]:
        """The packed ids of each segment."""
        if len(self._compatible) > 1 << 20:
            self._compatible.clear()
        text = self._separator.join(segments)
        longest = self._longest_matches(text)
        failed = bytearray(len(text) // 8 + 1)
        encoded, start = [], 0
        for segment in segments:
            stop = start + len(segment)
            encoded.append(
                array("I", self._search(text, start, stop, longest, failed)).tobytes()
            )
            start = stop + 1
        return encoded

    def _search(
        self, text: str, place: int, stop: int, longest: list[int], failed: bytearray
    ) -> list[int]:
        lengths = self._lengths
        shorter = self._shorter
        compatible = self._compatible
        ids, before = [], _NO_PIECE
        while place < stop:
            piece = longest[place]
            if piece == _NO_PIECE:
                ids += [
                    self._vocabulary.byte_ids[byte] for byte in text[place].encode()
                ]
                place, before = place + 1, _NO_PIECE
                continue
            while True:
                end = place + lengths[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = compatible.get(pair := before * len(lengths) + piece)
                    if fits is None:
                        fits = compatible[pair] = self._survives_merging(before, piece)
                    if fits:
                        break
                piece = shorter[piece]
                while piece == _NO_PIECE:
                    failed[place >> 3] |= 1 << (place & 7)
                    place, piece = place - lengths[before], shorter[ids.pop()]
                    before = ids[-1] if ids and lengths[ids[-1]] else _NO_PIECE
            ids.append(piece)
            place, before = end, piece
        return ids

    def _survives_merging(self, left: int, right: int) -> bool:
        """Merge the characters of two pieces, best score and then leftmost first."""
        pieces = self._vocabulary.pieces
        score_of = self._vocabulary.scores.get
        never = -np.inf
        wanted = [pieces[right]] if left == _NO_PIECE else [pieces[left], pieces[right]]
        parts = list("".join(wanted))
        scores = [score_of(first + second, never) for first, second in pairwise(parts)]
        while scores and (best := max(scores)) > never:
            at = scores.index(best)
            parts[at] += parts.pop(at + 1)
            del scores[at]
            if at:
                scores[at - 1] = score_of(parts[at - 1] + parts[at], never)
            if at < len(scores):
                scores[at] = score_of(parts[at] + parts[at + 1], never)
        return parts == wanted

    def _longest_matches(self, text: str) -> list[int]:
        """The longest piece that starts at each place.

        The automaton reads backwards, so that all pieces with the same start are reported together,
        the longest first.
        """
        longest, seen = [_NO_PIECE] * len(text), None
        for place, piece in self._automaton.iter(text[::-1]):
            if place != seen:
                longest[place], seen = piece, place
        return longest[::-1]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for number, piece in self._vocabulary.pieces.items():
            automaton.add_word(piece[::-1], number)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _separator(self) -> str:
        """A character that no piece holds, so that no match reaches into the next segment."""
        return next(
            c for c in map(chr, range(0x110000)) if c not in self._vocabulary.scores
        )

    @cached_property
    def _lengths(self) -> list[int]:
        """The characters of each id; 0 for bytes and control ids."""
        pieces = self._vocabulary.pieces
        return [
            len(pieces.get(number, ""))
            for number in range(len(self._vocabulary.surfaces))
        ]

    @cached_property
    def _shorter(self) -> list[int]:
        """The longest piece that is a proper prefix of each piece."""
        numbers = {piece: number for number, piece in self._vocabulary.pieces.items()}
        shorter = [_NO_PIECE] * len(self._lengths)
        for piece, number in numbers.items():
            while (piece := piece[:-1]) and piece not in numbers:
                pass
            shorter[number] = numbers.get(piece, _NO_PIECE)
        return shorter


def _make_encoder(
    vocabulary: Vocabulary, add_bos: bool, add_eos: bool
) -> Callable[[TextBatch], pa.Array]:
    # A text is cut between two characters whose touching bytes are adjacent in no piece.
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    for pair in {
        pair for piece in vocabulary.scores for pair in pairwise(piece.encode())
    }:
        separable[pair] = False
    cache = SegmentCache()
    backtracker = BacktrackingEncoder(vocabulary)

    def encode_texts(texts: TextBatch) -> pa.Array:
        spaced = [
            text and f" {text}".replace(SPACE_MARK, " ")
            for text in texts.strings.tolist()
        ]
        texts = TextBatch(pa.array(spaced, pa.large_string()))
        cuts = np.ones(len(texts.data), bool)
        cuts[1:] = separable.ravel()[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        ids, offsets = cache.encode(texts, cuts, backtracker.encode)
        one_more = np.arange(len(offsets))
        if add_bos:
            ids = np.insert(ids, offsets[:-1], vocabulary.bos_id)
            offsets = offsets + one_more
        if add_eos:
            ids = np.insert(ids, offsets[1:], vocabulary.eos_id)
            offsets = offsets + one_more
        return to_list_array(ids, offsets)

    return encode_texts


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
    nothing = pa.scalar(b"", surfaces.type)

    def decode_lists(lists: pa.Array) -> pa.Array:
        ids, offsets = from_list_array(lists)
        joined = pc.binary_join(to_list_array(surfaces.take(ids), offsets), nothing)
        texts = []
        for start, raw in zip(offsets, joined.tolist()):
            body = raw.lstrip(_CONTROL)
            if body and ids[start + len(raw) - len(body)] in vocabulary.pieces:
                body = body.removeprefix(b" ")
            texts.append("".join(map(_decode_utf8, body.split(_CONTROL))))
        return pa.array(texts, pa.large_string())

    return decode_lists


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))
