"""Encode text as token ids using a byte-level BPE file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from arealens.llm.arrays import lengths_to_offsets
from arealens.llm.segments import ID_DTYPE, SegmentCache
from arealens.llm.texts import TextBatch

_LETTERS = string.ascii_letters.encode()
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_SEGMENTS_PER_CALL = 256


class BytePairEncoder:
    """BPE encoder matching ``tokenizers`` output on full texts, without adding special tokens."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            config["normalizer"]
            or not is_plain_byte_level
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves text as it is."
            )
        self._special = [token["content"] for token in config["added_tokens"]]
        self._cache = SegmentCache()

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts, returning flat token ids and per-text offsets."""
        return self._cache.encode(texts, self._cuts(texts), self._encode_segments)

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        """Return a mask of byte positions where the byte-level pre-tokenizer always splits."""
        data = texts.data
        is_letter = texts.among(_LETTERS)
        is_visible = texts.among(_VISIBLE_ASCII)
        split_mask = np.zeros(len(data), bool)
        split_mask[:-1] = (data[:-1] == ord(" ")) & is_visible[1:]
        split_mask[1:] |= (data[1:] == ord(" ")) & is_visible[:-1]
        split_mask[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        split_mask[2:] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
        # The tokenizer extracts special tokens first and splits the preceding text as if the input
        # ended there, so keep each special token in the same segment as its leading whitespace.
        for token in map(str.encode, self._special):
            for match in re.finditer(re.escape(token), data):
                split_mask[max(match.start() - 1, 0) : match.end()] = False
        return split_mask

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        encoded = []
        for batch_start in range(0, len(segments), _SEGMENTS_PER_CALL):
            batch = segments[batch_start : batch_start + _SEGMENTS_PER_CALL]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [self._glued(batch)], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_DTYPE)
            text_offsets = lengths_to_offsets(
                [len(segment.encode()) for segment in batch]
            )
            packed_offsets = (
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[ids]), text_offsets
                )
                * ID_DTYPE.itemsize
            )
            packed = ids.tobytes()
            encoded += [
                packed[start:stop] for start, stop in pairwise(packed_offsets.tolist())
            ]
        return encoded

    def _glued(self, segments: list[str]) -> list[str]:
        """Merge adjacent segments to reduce the number of tokenizer inputs.

        Segments are only merged at a space before a word, where the tokenizer splits anyway.
        """
        if any(" " in token or token[0].isalnum() for token in self._special):
            return segments
        starts = [
            index
            for index, segment in enumerate(segments)
            if not (index and segment[0] == " " and segment[1:2].isalnum())
        ]
        return [
            "".join(segments[start:stop]) for start, stop in pairwise([*starts, None])
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, and each extra thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Regular tokens use one character per byte."""
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.array(
            [
                len(token.encode() if token in self._special else token)
                for token in tokens
            ]
        )
