"""Tests for the toxicity classifier chain. The abusive words in these texts are made up."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from arealens.llm import queries, toxicity
from arealens.llm.linear import SparseRows
from arealens.sources.tables import read_table
from tests.comparing import to_pandas, values
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, make_texts

CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def cases() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    df = pd.DataFrame(1 * (rng.random((500, 2)) < 0.2), columns=CATEGORIES[:2])
    df["toxic"] = df.insult | df.threat
    df["text"] = [
        prose(rng, 40)
        + f" Zorbl{prose(rng, 1).lower()}" * insult
        + " gnaxx, gnaxx" * threat
        for insult, threat in zip(df.insult, df.threat)
    ]
    return df.reset_index(names="doc_id")


@pytest.fixture(scope="module")
def chain(frame, cases, clashing) -> toxicity.ClassifierChain:
    train_df = frame(**cases[:400])
    nullable_insult_expr = "IF(doc_id % 9 > 0, insult, NULL) AS insult"
    labels = train_df.selectExpr("doc_id", nullable_insult_expr, "threat", "toxic")
    return toxicity.fit_chain(
        clashing(train_df.select("doc_id", "text")), labels, CATEGORIES
    )


def test_predicts_each_category_correctly_on_held_out_rows(frame, cases, chain):
    scored = toxicity.score_toxicity(frame(**cases[400:]), chain)
    predicted = pd.DataFrame(values(scored, "category_scores"))[CATEGORIES] > 0.5
    assert (predicted.to_numpy() == cases[400:][CATEGORIES].to_numpy()).all()


def test_later_classifiers_use_earlier_probabilities_as_features(chain):
    chain_weights = [link.linear.weights[len(link.terms) :] for link in chain.links]
    assert list(map(len, chain_weights)) == [0, 1, 2] and (chain_weights[2] > 0).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    fold_ids = np.arange(300) % 3
    targets = 1.0 * (np.arange(300) < 150)
    first_fold_positives = np.flatnonzero(targets * (fold_ids == 0))
    features = SparseRows.of_hashes(
        first_fold_positives, np.ones(50, np.uint64), 300, 4
    )
    fit_args = features, np.empty((300, 0)), targets, np.ones(300)
    in_sample = toxicity.fit_category_model(*fit_args, 0.05).probabilities(
        *fit_args[:2]
    )
    out_of_fold = toxicity.predict_out_of_fold(*fit_args, fold_ids, 0.05)
    assert in_sample[0] > 0.9 and out_of_fold[0] == pytest.approx(0.5, abs=0.01)


def test_flags_abuse_at_end_of_long_text_but_not_edge_case_rows(
    documents, clashing, chain
):
    long_text = prose(np.random.default_rng(1), 20_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} gnaxx gnaxx"] * 2
    scored = toxicity.score_toxicity(
        clashing(documents(texts, [None] * len(texts))), chain
    )
    scored = to_pandas(scored.select("toxic", "score"))
    assert scored.toxic.tolist() == ([False] * len(EDGE_CASE_TEXTS) + [False, True]) * 2
    assert scored.score[:3].tolist() == [0, 0, 0]


def test_empty_training_set_flags_nothing_as_toxic(documents):
    chain = toxicity.fit_chain(
        documents([]), documents([]).selectExpr("*", "1 AS bad"), ["bad"]
    )
    assert values(toxicity.score_toxicity(documents(["gnaxx"]), chain), "toxic") == [
        False
    ]
    assert toxicity.score_toxicity(documents([]), chain).isEmpty()


def test_scores_match_dense_reference(frame, cases, chain):
    expected = []
    for text in cases.text[400:440]:
        row = toxicity.term_counts(make_texts([text]))
        probabilities = []
        counts = dict(zip(row.indices, row.values))
        for link in chain.links:
            inputs = [counts.get(term, 0) for term in link.terms] + probabilities
            probabilities.append(
                1 / (1 + np.exp(-link.linear.weights @ inputs - link.linear.bias))
            )
        expected.append(probabilities)
    scores = values(
        toxicity.score_toxicity(frame(**cases[400:440]), chain), "category_scores"
    )
    np.testing.assert_allclose(pd.DataFrame(scores)[CATEGORIES], expected, atol=1e-6)


def test_discovers_categories_and_scores_empty_category_as_null(frame, cases):
    cases = cases[cases.insult + cases.threat < 2]
    train_df = frame(**cases[:400])
    holdout = cases[400:]
    chain = toxicity.fit_chain(
        train_df, train_df.select("doc_id", "toxic"), ["toxic"], list("abc")
    )
    scored = toxicity.score_toxicity(frame(**holdout), chain)
    scores = pd.DataFrame(values(scored, "category_scores"))
    predicted = {tuple(scores[category] > 0.5) for category in "ab"}
    assert predicted == {tuple(holdout.insult == 1), tuple(holdout.threat == 1)}
    assert scores.c.isna().all()


def held_out_predictions(spark, data_dir: str) -> pd.DataFrame:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    chain = toxicity.fit_chain(
        docs, labels.where("doc_id % 4 > 0"), ["toxic"], queries.TOXICITY_CATEGORIES
    )
    scored = toxicity.score_toxicity(docs.where("doc_id % 4 = 0"), chain)
    predictions = scored.selectExpr("doc_id", "toxic AS found")
    return to_pandas(predictions.join(labels, "doc_id"))


def test_accuracy_on_held_out_corpus_rows_with_few_labels(spark, corpus_dir):
    holdout = held_out_predictions(spark, corpus_dir)
    assert (holdout.found == holdout.toxic).mean() >= 0.93
    assert holdout[holdout.toxic == 0].found.mean() <= 0.02


def test_recall_on_held_out_corpus_rows(spark, corpus_dir):
    holdout = held_out_predictions(spark, str(Path(corpus_dir).with_name("sf0.1")))
    assert holdout[holdout.toxic == 1].found.mean() >= 0.9
    assert holdout[holdout.toxic == 0].found.mean() <= 0.005


def test_query_scores_all_documents_and_applies_threshold(
    spark, small_dir, given_texts
):
    result = to_pandas(queries.toxicity_scores(spark, small_dir))
    assert sorted(result.doc_id) == sorted(given_texts)
    assert result.toxic.equals(result.score > 0.5) and 0 < result.toxic.mean() < 0.2
