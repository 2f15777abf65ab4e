"""Tests for the positive-unlabelled (PU) quality classifier."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from arealens.llm import queries
from arealens.llm.linear import sigmoid
from arealens.llm.quality_classifier import (
    fit_positive_unlabelled,
    fit_quality_classifier,
    score_quality,
    extract_style_features,
)
from arealens.llm.sampling import SampleLimits
from tests.comparing import to_pandas, values
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose, make_texts


def generate_texts(generator, count: int, seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return [generator(rng, rng.integers(20, 80)) for _ in range(count)]


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_fit_estimates_prior_and_separates_classes_without_negative_labels(prior):
    n_positive = round(500 * prior)
    unlabelled = generate_texts(prose, n_positive, 1) + generate_texts(
        junk, 500 - n_positive, 2
    )
    train_features = (
        extract_style_features(make_texts(texts))
        for texts in (generate_texts(prose, 400, 0), unlabelled)
    )
    model = fit_positive_unlabelled(*train_features, prior=None, penalty=1e-4)
    assert model.prior == pytest.approx(prior, abs=0.05)
    holdout_features = extract_style_features(
        make_texts(generate_texts(prose, 100, 3) + generate_texts(junk, 100, 4))
    )
    accepted = sigmoid(model.linear.margins(holdout_features)) >= 0.7
    assert accepted[:100].mean() >= 0.97 and accepted[100:].mean() <= 0.03


def test_fit_minimises_risk_over_all_unlabelled_rows(documents):
    texts = generate_texts(prose, 700, 0) + generate_texts(junk, 300, 1)
    docs = documents(texts)
    features = extract_style_features(make_texts(texts))
    limits = SampleLimits(rows=100, text_bytes=1 << 20)
    model = fit_quality_classifier(docs, docs.where("doc_id < 100"), 0.7, limits)
    scale = features.std(axis=0) + 0.05

    def compute_risk(weights: np.ndarray, bias: float) -> float:
        scores = 1 / (1 + np.exp(-features @ weights - bias))
        positive_term = 0.7 * scores[:100].mean()
        l2_penalty = 1e-4 / 2 * ((weights * scale) ** 2).sum()
        return 0.7 - positive_term + max(scores.mean() - positive_term, 0) + l2_penalty

    weights = model.linear.weights
    bias = model.linear.bias
    steps = np.random.default_rng(0).normal(0, 0.02, (300, len(scale))) / scale
    perturbed_risks = [
        compute_risk(weights + step, bias - features.mean(axis=0) @ step)
        for step in steps
    ]
    assert compute_risk(weights, bias) < min(perturbed_risks) + 1e-5
    scores = values(score_quality(docs, model).orderBy("doc_id"), "score")
    np.testing.assert_allclose(
        scores, 1 / (1 + np.exp(-features @ weights - bias)), atol=1e-12
    )


def test_scores_edge_case_and_duplicate_rows(documents, clashing):
    texts = (
        generate_texts(prose, 60, 0) + generate_texts(junk, 30, 1) + EDGE_CASE_TEXTS * 2
    )
    docs = clashing(documents(texts, [*range(91), *[None, 0, 0] * 7]))
    model = fit_quality_classifier(docs, docs.where("doc_id < 40"))
    scored = to_pandas(score_quality(docs, model))
    assert scored.score.between(0, 1).all()
    assert scored.predicted.equals((scored.score >= 0.7).astype("int32"))
    first, second = scored.score[90:].to_numpy().reshape(2, -1)
    assert first.tolist() == second.tolist() and first[:3].tolist() == [0, 0, 0]


def test_empty_training_set_gives_neutral_scores(documents):
    model = fit_quality_classifier(documents([]), documents([]))
    assert score_quality(documents([]), model).isEmpty()
    assert values(score_quality(documents(["any text"]), model), "score") == [0.5]


def test_query_is_accurate_on_held_out_rows(spark, corpus_dir, labelled):
    result = to_pandas(queries.quality_scores(spark, corpus_dir))
    assert list(result.columns) == ["doc_id", "held_out", "score", "predicted"]
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in result.doc_id
    ]
    holdout = result[result.held_out].merge(labelled)
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.94


def test_training_ignores_held_out_and_negative_labels(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    relabel_expr = (
        f"IF({queries.HOLDOUT_PREDICATE}, 1 - quality, nullif(quality, 0)) AS quality"
    )
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").selectExpr(
        "doc_id", relabel_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    original, retrained = (
        queries.quality_model(spark, str(path)) for path in (small_dir, tmp_path)
    )
    assert original.linear.weights.tolist() == retrained.linear.weights.tolist()
