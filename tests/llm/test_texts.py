"""Tests for word tokenization, feature hashing, logistic regression and training samples."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arealens.llm.arrays import bounded_slices
from arealens.llm.linear import (
    LinearModel,
    SparseRows,
    calibrate,
    fit_logistic,
    sigmoid,
)
from arealens.llm.sampling import SampleLimits, draw_training_sample
from arealens.llm.texts import map_texts
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_texts, split_words


@settings(deadline=None)
@given(st.lists(st.text("ab\0é😀 \n", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(strings):
    words = make_texts(strings).words()
    expected = [split_words(text) for text in strings]
    assert words.counts.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_oversized_row_gets_dedicated_chunk():
    chunks = bounded_slices(np.array([2, 3, 9, 1, 0, 4, 1]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_invalid_utf8_is_replaced_and_filter_does_not_reevaluate_udf(spark, capsys):
    df = spark.sql("SELECT string(X'61FF2062') AS text, 'old' AS N")
    counts_df = map_texts(
        df, "text", lambda texts: {"n": texts.words().counts}, "n long"
    )
    assert collect_sorted_rows(counts_df.where("n > 1").drop("text")) == [(2,)]
    counts_df.where("n > 1").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_sparse_operations_match_dense_matrix():
    rng = np.random.default_rng(0)
    left, right = rng.integers(3, size=(2, 5, 4)).astype(float)
    sparse = SparseRows.side_by_side(*map(SparseRows.of_matrix, (left, right))).select(
        np.r_[1, 2, 6]
    )
    dense = np.hstack([left, right])[:, [1, 2, 6]]
    assert sparse.dot(np.r_[1.0, 2, 3]) == pytest.approx(dense @ [1, 2, 3])
    assert sparse.column_sums(np.arange(5.0)) == pytest.approx(np.arange(5) @ dense)


def test_fit_recovers_true_weights_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(1)
    weights = np.array([1.0, -2.0, 0.0])
    features = rng.normal(size=(20_000, 3))
    targets = 1.0 * (rng.random(20_000) < sigmoid(features @ weights + 0.5))
    rows = SparseRows.of_matrix(features)
    sample_weights = np.ones(20_000)
    calibrated = calibrate(
        LinearModel(5 * weights, -3.0), rows, targets, sample_weights
    )
    for model in (fit_logistic(rows, targets, sample_weights, 1), calibrated):
        assert [*model.weights, model.bias] == pytest.approx([*weights, 0.5], abs=0.08)


def test_sample_respects_limits_and_class_proportions_for_any_partitioning(
    documents, frame
):
    docs = documents(["x" * 10] * 300 + ["y" * 50] * 100 + ["far too long" * 100])
    labels = frame(
        id=[*range(401), 0, None, 7, 999], label=[0] * 300 + [1] * 101 + [0, 1, None, 5]
    )
    first, second = (
        draw_training_sample(
            docs.repartition(n_partitions),
            labels.selectExpr("*", "id AS drawn_id"),
            lambda df: df.selectExpr("*", "length(text) AS characters"),
            SampleLimits(rows=30, text_bytes=500),
            "doc_id",
            "text",
        ).to_pandas()
        for n_partitions in (1, 3)
    )
    assert first.equals(second) and first.drawn_id.is_unique
    assert first.groupby("label").characters.agg(list).tolist() == [
        [10] * 30,
        [50] * 10,
    ]
    assert first.weight @ first.label / len(first) == pytest.approx(101 / 402)


def test_long_texts_do_not_exhaust_sample_byte_limit(documents, frame):
    docs = documents(["short"] * 20 + ["x" * 990] * 20)
    labels = frame(id=range(40), label=[1] * 40)
    limits = SampleLimits(rows=40, text_bytes=1_000)
    assert (
        len(draw_training_sample(docs, labels, lambda df: df, limits, "doc_id", "text"))
        == 20
    )
