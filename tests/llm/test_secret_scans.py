"""Tests for secret scanning against a Python reference. All credentials here are fake."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col

from arealens.llm import queries, secret_scans
from arealens.llm.secret_scans import ALLOW_LIST, CHARACTER_CLASSES
from tests.comparing import values
from tests.llm.corpus import EDGE_CASE_TEXTS

FAKE_SECRET = "q7Zr2LmX9vKd4TnB8wYs1Hf6"
ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
KINDS = [*BASE_RULES, "entropy"]


def peak(token: str, window: int) -> float:
    return max(
        -sum(
            n / window * math.log2(n / window)
            for n in Counter(token[i : i + window]).values()
        )
        for i in range(len(token) - window + 1)
    )


def spans_of(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = {
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in BASE_RULES.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    }
    allow_pattern = re.compile(
        "|".join(ALLOW_LIST).replace(r"\p{XDigit}", "[0-9a-fA-F]")
    )
    for char_class in CHARACTER_CLASSES:
        for candidate in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text or ""
        ):
            if (
                not allow_pattern.search(candidate[0])
                and peak(candidate[0], char_class.window) > char_class.min_bits - 1e-9
            ):
                spans.add(("entropy", *candidate.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def masked(text: str | None) -> str | None:
    redacted_positions = {
        pos for _, start, end in spans_of(text) for pos in range(start, end)
    }
    output_chars = (
        "█" * (i - 1 not in redacted_positions) if i in redacted_positions else c
        for i, c in enumerate(text or "")
    )
    return text and "".join(output_chars)


def test_max_window_entropy_matches_reference(frame):
    rng = np.random.default_rng(0)
    char_class = CHARACTER_CLASSES[0]
    sizes = zip(rng.integers(1, 67, 60), [20, 21, *rng.integers(20, 200, 58)])
    tokens = [
        "".join(rng.choice(list(char_class.alphabet[:n]), size)) for n, size in sizes
    ]
    entropies = values(
        frame(run=tokens), secret_scans.max_window_entropy(col("run"), char_class)
    )
    assert entropies == pytest.approx([peak(token, 20) for token in tokens], abs=1e-9)


def test_entropy_rule_flags_random_keys_and_ignores_benign_strings(documents):
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "getQuickBrownFoxJumpingValue",
        "src/main/java/org/project/widgets",
        "3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a",
        "31415926535897932384626433",
        f"{FAKE_SECRET}EXAMPLE",
        string.ascii_letters,
    ]
    texts = [
        f"é😀 {FAKE_SECRET}.",
        f"{'A' * 200}{FAKE_SECRET}{'A' * 200}",
        "token: EXAMPLE-EXAMPLE",
        *benign_texts,
    ]
    scanned = secret_scans.find_secrets(documents(texts))
    findings = [list(map(tuple, spans)) for spans in values(scanned, "secrets")]
    assert findings[:3] == [
        [("entropy", 3, 27)],
        [("entropy", 0, 424)],
        [("assign", 7, 22)],
    ]
    assert [span for spans in findings[3:] for span in spans] == [("hex", 0, 26)]


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters]
)
def test_detects_short_keys_regardless_of_case(documents, letters):
    keys = np.random.default_rng(0).choice(list(letters + string.digits), (400, 20))
    scanned = secret_scans.find_secrets(
        documents([f"use {''.join(key)}." for key in keys])
    )
    assert np.mean([bool(spans) for spans in values(scanned, "secrets")]) >= 0.93


def test_spans_and_redaction_match_reference_for_edge_case_and_random_texts(
    documents, clashing
):
    rng = np.random.default_rng(1)
    parts = [
        "PassWord",
        "token",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "\ufeff",
    ]
    parts += ["AKIA", "J4QX7ZP2", "0d1e2a3d", "beef", FAKE_SECRET, "."]
    texts = ["".join(rng.choice(parts, 25)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        FAKE_SECRET,
        "token=secret: abcdefghijklmnop",
        f"é {'0a' * 8} " * 3_000,
    ]
    docs = clashing(documents(texts, [None] * len(texts)))
    rows = secret_scans.redact_secrets(docs, "█").select("secrets", "text").collect()
    assert [list(map(tuple, row.secrets)) for row in rows] == list(map(spans_of, texts))
    assert [row.text for row in rows] == list(map(masked, texts))
    assert {span.kind for row in rows for span in row.secrets} == set(KINDS)


def test_redaction_handles_empty_input(documents):
    assert secret_scans.redact_secrets(documents([]), classes=()).isEmpty()


def test_query_matches_reference_without_python_udfs_or_shuffle(
    spark, small_dir, given_texts, capsys
):
    expected = []
    for doc_id, text in sorted(given_texts.items()):
        entries = [
            ":".join(map(str, span)) for span in spans_of(text, whole_matches=True)
        ]
        base_spans = ",".join(
            entry for entry in entries if not entry.startswith("entropy")
        )
        counts = (base_spans.count(kind) for kind in BASE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(base_spans.encode()).hexdigest(),
                ",".join(entries),
            )
        )
    result = queries.secret_findings(spark, small_dir)
    assert sorted(map(tuple, result.collect())) == expected
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_query_assignment_spans_start_at_key_name(spark, documents, tmp_path):
    expected = {
        f'é😀 Token = "{"0a" * 8}"': "assign:3:28,hex:12:28",
        f"token=short api_key: AKIA{'Q' * 14}": "assign:12:39,access:21:39",
        f"{'0' * 15}apikey={'x' * 12}": "hex:0:16,assign:15:34",
        f"password = {'x' * 11}": "",
    }
    documents(list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert [row[1:] for row in rows] == [
        (*map(spans.count, BASE_RULES), sha256(spans.encode()).hexdigest(), spans)
        for spans in expected.values()
    ]
