"""Small test corpora. All texts, insults and credentials here are synthetic."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from arealens.llm.texts import CHUNK_BYTES, TextBatch

SYLLABLES = "ka lo mi ren tu sha vel or in da qué nö".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two words",
    "  leading and  trailing   ",
    "nul\0 and\u00a0no-break\u2003spaces\x1c\x85",
    "ÀÉÎ İ ß ǅ 中文没有空格 😀👩\u200d👩\u200d👧 e\u0301 \ufeff\ufffd\U0010ffff",
    "line\n\n \nline\nline\r\n \nlast",
    "x" * 70_000,
    "echo " * 30_000,
]

# Too long to fit in a single chunk.
LONG_TEXT = " ".join(f"word{i % 150_000}é" for i in range(CHUNK_BYTES // 5))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(random: np.random.Generator, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(random.choice(SYLLABLES, random.integers(1, 5))) for _ in range(n_words)
    ]
    sentences = [" ".join(words[start : start + 9]) for start in range(0, n_words, 9)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(random: np.random.Generator, n_words: int) -> str:
    """Generate low-quality text with all caps, repeated words or excessive symbols."""
    words = prose(random, n_words).split()
    noisy_variants = [
        [f"{word.upper()}!!" for word in words],
        [word for word in words[::10] for _ in range(10)],
        [f"{word} $$$" for word in words],
    ]
    return " ".join(noisy_variants[random.integers(3)])


def make_texts(strings: Sequence[str]) -> TextBatch:
    return TextBatch(pa.array(strings, pa.string()))
