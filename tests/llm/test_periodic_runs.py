"""Test periodic runs and longest common extensions against word-by-word comparison.

The repetitive texts are synthetic.
"""

from __future__ import annotations

import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arealens.llm.arrays import lengths_to_offsets
from arealens.llm.extensions import (
    DIFFERENCE_COVER,
    COVER_MODULUS,
    LongestCommonExtensionIndex,
)
from arealens.llm.periodic_runs import find_periodic_runs, detect_runs

# Repeat short patterns over a small alphabet so that runs nest and overlap.
PERIODIC_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 30)),
    max_size=4,
).map(
    lambda parts: [
        symbol for pattern, repeats in parts for symbol in pattern * repeats
    ][:220]
)


def reference_runs(words, min_words=12):
    runs = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = len(list(group))
            run = words[start : start + group_size + period] if is_match else []
            if len(run) >= max(min_words, 2 * period):
                if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                    runs.append((start, len(run), period))
            start += group_size
    return sorted(runs, key=lambda run: (run[0], run[2]))


def plain_result(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = reference_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    retained_words = (word for i, word in enumerate(words) if i not in dropped_indices)
    return len(words), runs, len(dropped_indices), " ".join(retained_words)


def collect_run_results(docs_df):
    rows = find_periodic_runs(docs_df).orderBy("doc_id").collect()
    return [
        (row.n_words, list(map(tuple, row.runs)), row.n_dropped, row.collapsed)
        for row in rows
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_MODULUS for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_MODULUS))


@settings(deadline=None, max_examples=60)
@given(PERIODIC_SEQUENCES)
def test_longest_common_extensions_match_reference_for_all_pairs(sequence):
    symbols = np.array([*sequence, 5, -1])
    expected = np.zeros((len(symbols) + 1,) * 2, int)
    for i in reversed(range(len(symbols))):
        expected[i, :-1] = (symbols == symbols[i]) * (expected[i + 1, 1:] + 1)
    left, right = np.nonzero(~np.eye(len(symbols), dtype=bool))
    assert (
        LongestCommonExtensionIndex(symbols).lengths(left, right)
        == expected[left, right]
    ).all()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(PERIODIC_SEQUENCES, min_size=1, max_size=3),
    st.sampled_from([1, 2, 5, 12, 40]),
)
def test_detect_runs_matches_reference_for_multiple_rows(rows, min_words):
    offsets = lengths_to_offsets([len(row) for row in rows])
    expected = [
        [row_offset + start, length, period]
        for row_offset, row in zip(offsets, rows)
        for start, length, period in reference_runs(row, min_words)
    ]
    assert (
        detect_runs(np.array(sum(rows, []), int), offsets, min_words).T.tolist()
        == expected
    )


def test_corpus_and_edge_case_texts_match_reference(documents, given_texts, clashing):
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    edge_cases = [
        None,
        "",
        " \t\n",
        "a " * 11,
        "a " * 12,
        "a " * 12,
        "\v x\fy\r\n" * 7,
        "é é É " * 4,
    ]
    edge_cases += ["a\xa0a \x1c " * 9, "\0 \0\0 " * 8, " ".join(fibonacci[-1])]
    texts = [*edge_cases, *(text for text in given_texts.values() if len(text) < 6_000)]
    assert collect_run_results(clashing(documents(texts))) == list(
        map(plain_result, texts)
    )


@pytest.mark.parametrize("period", [1, 7, 150_000])
def test_detects_run_spanning_multiple_chunks(documents, period):
    pattern = [
        f"w{word_id}" for word_id in random.Random(1).sample(range(10**6), period)
    ]
    words = ["before", *(pattern * (450_000 // period + 1))[:450_000], "after"]
    collapsed = " ".join(["before", *pattern, "after"])
    expected = 450_002, [(1, 450_000, period)], 450_000 - period, collapsed
    assert collect_run_results(documents([" ".join(words)])) == [expected]


def test_preserves_extra_columns_and_handles_empty_input(documents):
    docs_df = documents(["x " * 20], [None]).selectExpr("*", "1 AS RUNS", "2 AS other")
    (row,) = find_periodic_runs(docs_df).collect()
    assert (row.doc_id, row.other, row.collapsed, len(row)) == (None, 2, "x", 7)
    assert collect_run_results(documents([])) == []
