"""Tests for quality metrics against a Python reference and the n-gram model on held-out data."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from arealens.llm import queries, quality_rules
from arealens.llm.linear import LinearModel
from arealens.llm.quality_rules import (
    NgramFeatures,
    NgramModel,
    apply_quality_rules,
    fit_ngram_model,
)
from arealens.sources.tables import read_table
from tests.comparing import assert_same_rows, to_pandas, values
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, prose, make_texts, split_words

FEATURES = NgramFeatures(bits=4)
ACCEPT_ALL_MODEL = NgramModel(FEATURES, LinearModel(np.zeros(FEATURES.width), 3.0))


def counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def test_counts_match_reference_for_edge_case_and_duplicate_rows(documents, clashing):
    words = [f"w{number}" for number in range(60)]
    boundary_cases = [
        words[:19],
        words[:20],
        words[:51] + words[:9],
        words[:50] + words[:9],
    ]
    texts = [*EDGE_CASE_TEXTS, *map(" ".join, boundary_cases), "<a> #1 | 5% & $*"] * 2
    docs = clashing(documents(texts, [None] * len(texts)))
    result = to_pandas(apply_quality_rules(docs, ACCEPT_ALL_MODEL))
    assert result[list(counts(""))].to_dict("records") == list(map(counts, texts))
    expected_kept = [False] * len(EDGE_CASE_TEXTS) + [False, True, True, False, False]
    assert result.kept.tolist() == expected_kept * 2


def test_counts_cover_all_chunks_of_long_text(documents):
    result = to_pandas(apply_quality_rules(documents([LONG_TEXT]), ACCEPT_ALL_MODEL))
    assert result[list(counts(""))].to_dict("records") == [counts(LONG_TEXT)]


def test_features_are_independent_of_batching():
    strings = ["ab ab", "", "a", "ab cd é😀 cd"]
    weights = np.sin(np.arange(FEATURES.width))
    unbatched = [FEATURES.of(make_texts([text])).dot(weights)[0] for text in strings]
    assert FEATURES.of(make_texts(strings)).dot(weights).tolist() == unbatched


@pytest.mark.parametrize("window", [1, 7, 1_000])
def test_features_are_sqrt_ngram_frequencies_for_any_window_size(monkeypatch, window):
    monkeypatch.setattr(quality_rules, "_WINDOW", window)
    strings = ["ab cd ab cd é😀 ab", "", "a", prose(np.random.default_rng(0), 12)]
    rows = NgramFeatures(bits=24).of(make_texts(strings))
    for text, features in zip(strings, np.split(rows.values, rows.offsets[1:-1])):
        words = split_words(text)
        counters = map(
            Counter, [words, zip(words, words[1:]), zip(text, text[1:], text[2:])]
        )
        frequencies = [
            count / counter.total()
            for counter in counters
            for count in counter.values()
        ]
        assert sorted(features**2) == pytest.approx(sorted(frequencies))


def test_probabilities_are_accurate_and_calibrated_on_held_out_rows(
    spark, corpus_dir, labelled
):
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = fit_ngram_model(docs, labels.where("doc_id % 3 > 0"))
    scored = apply_quality_rules(docs.where("doc_id % 3 = 0"), model)
    holdout = to_pandas(scored.select("doc_id", "probability")).merge(labelled)
    is_correct = (holdout.probability >= 0.5) == holdout.quality
    assert is_correct.groupby(holdout.quality).mean().min() > 0.9
    assert ((holdout.probability - holdout.quality) ** 2).mean() < 0.02


def test_falls_back_to_count_rules_without_labels(documents, frame):
    docs = documents([prose(np.random.default_rng(0), 40), "short"])
    model = fit_ngram_model(docs, frame(doc_id=[0, 5], quality=[None, 1]))
    assert values(apply_quality_rules(docs, model), "kept") == [True, False]
    assert apply_quality_rules(documents([]), model).isEmpty()


def test_query_matches_reference_counts_and_applies_thresholds(
    spark, small_dir, given_texts
):
    result = to_pandas(queries.quality_rule_verdicts(spark, small_dir))
    expected = [
        {"doc_id": doc_id} | counts(text) for doc_id, text in given_texts.items()
    ]
    assert_same_rows(result.drop(columns=["kept", "probability"]), expected)
    assert result.kept.equals(~result.base_failed & (result.probability >= 0.5))
    assert result.kept.mean() == pytest.approx(0.85, abs=0.1)
