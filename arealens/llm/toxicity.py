"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a logistic regression model whose features are the terms of a text and the
probabilities of all preceding categories. Training uses out-of-fold probabilities, so each model
relies on its predecessors only to the extent that they generalize to unseen text.

When only a binary toxicity label is available, the preceding categories are discovered by
clustering the toxic rows on their discriminative terms. This needs no lexicon and works in any
language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, map_from_arrays, when

from arealens.functions.sql import quote
from arealens.llm.arrays import matrix_to_list_array, mix64, row_sums
from arealens.llm.linear import (
    SPARSE_SCHEMA,
    LinearModel,
    SparseRows,
    fit_logistic,
    sigmoid,
)
from arealens.llm.sampling import SampleLimits, draw_training_sample
from arealens.llm.texts import TextBatch, map_texts

# With fewer bits, the many distinct words of a long text would collide with abusive terms' hashes.
HASH_BITS = 31
# Word prefixes of these byte lengths serve as language-independent stems.
STEM_BYTES = (4, 5, 6, 8)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# A model selects the terms that are this many standard errors more frequent in its category.
_MIN_Z_SCORE = 4.5
# K-means stops once an iteration improves the total cosine similarity by no more than this.
_MIN_GAIN = 1e-6


@dataclass(frozen=True)
class CategoryModel:
    """Logistic regression model for one category, over its selected hashed ``terms``."""

    terms: np.ndarray
    linear: LinearModel
    examples: int

    def probabilities(self, features: SparseRows, prev_probs: np.ndarray) -> np.ndarray:
        """Predict probabilities, given one ``prev_probs`` column per preceding category."""
        return sigmoid(
            self.linear.margins(_build_feature_matrix(features, self.terms, prev_probs))
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Categories and their models, in prediction order. The last category is overall toxicity."""

    categories: tuple[str, ...]
    links: tuple[CategoryModel, ...]

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return a probability matrix with one column per category."""
        probs = np.empty((len(features), 0))
        for model in self.links:
            probs = np.column_stack([probs, model.probabilities(features, probs)])
        return probs


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    discovered: Sequence[str] = (),
    n_folds: int = 3,
    limits: SampleLimits = SampleLimits(rows=4_000, text_bytes=16 << 20),
    penalty: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain on a sample of toxic and clean labelled rows, bounded by ``limits``.

    ``categories`` are 0/1 columns of ``labels``, the last being the overall toxicity label. The
    categories in ``discovered`` precede them and need no label column: their examples are the
    clusters from ``discover_categories``. A null label excludes the row from that category, and a
    null overall label excludes it from all. Ids are deduplicated within each class, and other
    columns are ignored.
    """
    target_cols = {f"target_{i}": name for i, name in enumerate(categories)}
    label_cols = {"label": categories[-1]} | target_cols

    def add_features(df: DataFrame) -> DataFrame:
        return map_texts(
            df, "text", lambda t: term_counts(t).to_columns(), SPARSE_SCHEMA
        )

    cast_exprs = [
        f"try_cast({quote(name)} AS int) AS {alias}"
        for alias, name in label_cols.items()
    ]
    labels = labels.selectExpr(f"{quote(id_col)} AS id", *cast_exprs)
    sample = draw_training_sample(docs, labels, add_features, limits, id_col, text_col)
    features, sample = SparseRows.of_table(sample, 1 << HASH_BITS), sample.drop(
        ["indices", "values"]
    )
    vocabulary, features = features.compacted()
    fold_ids = sample["place"].to_numpy() % n_folds
    cluster_masks = discover_categories(
        features, sample["label"].to_numpy() == 1, len(discovered)
    )
    targets = [*cluster_masks, *(sample[name].to_numpy() for name in target_cols)]

    models, prev_probs = [], np.empty((len(features), 0))
    for target in targets:
        y = 1.0 * (target == 1)
        weights = sample["weight"].to_numpy() * np.isin(target, (0, 1))
        models.append(fit_category_model(features, prev_probs, y, weights, penalty))
        if len(models) < len(targets):
            oof_probs = predict_out_of_fold(
                features, prev_probs, y, weights, fold_ids, penalty
            )
            prev_probs = np.column_stack([prev_probs, oof_probs])
    models = tuple(replace(model, terms=vocabulary[model.terms]) for model in models)
    return ClassifierChain((*discovered, *categories), models)


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Score the full text of each row in a single scan, without a shuffle.

    Adds ``category_scores`` (a map), ``score`` (the last category's score) and ``toxic`` (whether
    ``score`` exceeds ``threshold``). Null texts and texts without words score 0. A category with no
    positive training examples scores null; if it is the last one, no row is flagged as toxic. All
    rows are preserved, including duplicates, and existing columns with these names are replaced.
    Abuse anywhere in a long text counts in full.
    """

    def score_batch(texts: TextBatch) -> dict:
        features = term_counts(texts)
        scores = chain.probabilities(features) * (features.lengths > 0)[:, None]
        return {"category_scores": matrix_to_list_array(scores)}

    scored = map_texts(docs, text_col, score_batch, "category_scores array<double>")
    score_cols = [
        when(lit(model.examples > 0), col("category_scores")[i])
        for i, model in enumerate(chain.links)
    ]
    score_map = map_from_arrays(lit(list(chain.categories)), array(*score_cols))
    is_toxic = coalesce(score_cols[-1] > threshold, lit(False))
    return scored.withColumns(
        {"category_scores": score_map, "score": score_cols[-1], "toxic": is_toxic}
    )


def discover_categories(
    features: SparseRows, is_toxic: np.ndarray, n_clusters: int
) -> list[np.ndarray]:
    """Cluster toxic rows with spherical k-means and return one mask per cluster, largest first.

    Only terms that discriminate toxic from clean rows are used, and rows without any stay
    unassigned. Each cluster is seeded with the unassigned rows that contain the most frequent term
    among those rows. Clusters stay empty if no rows are left to seed them.
    """
    selected = features.select(
        _select_discriminative_terms(features, 1.0 * is_toxic, 1.0 * ~is_toxic)
    )
    eligible, cluster_ids = is_toxic & (selected.lengths > 0), np.full(
        len(features), -1
    )
    if n_clusters and eligible.any():
        for cluster in range(n_clusters):
            unassigned = eligible & (cluster_ids < 0)
            top_term = selected.column_sums(1.0 * unassigned, presence=True).argmax()
            cluster_ids[
                unassigned & (selected.select(np.array([top_term])).lengths > 0)
            ] = cluster
        norms = np.sqrt(row_sums(selected.values**2, selected.offsets))
        normalized = replace(
            selected, values=selected.values / np.repeat(norms, selected.lengths)
        )
        prev_objective, objective = -np.inf, 0.0
        while objective - prev_objective > _MIN_GAIN:
            sums = [
                normalized.column_sums(1.0 * (cluster_ids == cluster))
                for cluster in range(n_clusters)
            ]
            similarities = np.array(
                [normalized.dot(vec / (np.linalg.norm(vec) or 1)) for vec in sums]
            )
            cluster_ids = np.where(eligible, similarities.argmax(axis=0), -1)
            prev_objective = objective
            objective = similarities.max(axis=0) @ eligible
    return sorted(
        (cluster_ids == cluster for cluster in range(n_clusters)),
        key=np.sum,
        reverse=True,
    )


def term_counts(texts: TextBatch) -> SparseRows:
    """Return log-scaled counts of hashed lowercase words and stems, not normalized by length."""
    texts = TextBatch(pc.utf8_lower(texts.strings))
    words = texts.words(_SEPARATORS)
    row_indices = [words.owners]
    hashes = [words.hashes]
    for stem_length in STEM_BYTES:
        long_words = np.flatnonzero(words.lengths >= stem_length)
        row_indices.append(words.owners[long_words])
        hashes.append(mix64(texts.packed(words.starts[long_words], stem_length)))
    counts = SparseRows.of_hashes(
        np.hstack(row_indices), np.hstack(hashes), len(texts), HASH_BITS
    )
    return replace(counts, values=np.log1p(counts.values))


def fit_category_model(
    features: SparseRows,
    prev_probs: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    penalty: float,
) -> CategoryModel:
    """Select terms and fit the model for one category, using only rows with positive weight."""
    terms = _select_discriminative_terms(
        features, y * (weights > 0), (1 - y) * (weights > 0)
    )
    linear = fit_logistic(
        _build_feature_matrix(features, terms, prev_probs), y, weights, penalty
    )
    return CategoryModel(terms, linear, int(np.count_nonzero(y * weights)))


def predict_out_of_fold(
    features: SparseRows,
    prev_probs: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Predict each row's probability, with term selection and fitting done on the other folds."""
    probs = np.zeros(len(features))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        model = fit_category_model(
            features, prev_probs, y, weights * ~held_out, penalty
        )
        probs[held_out] = model.probabilities(features, prev_probs)[held_out]
    return probs


def _select_discriminative_terms(
    features: SparseRows, positive: np.ndarray, negative: np.ndarray
) -> np.ndarray:
    """Select the terms overrepresented in positive texts, using a two-proportion z-test.

    Without this feature selection, small spurious weights on ordinary words add up in long texts.
    """
    class_sizes = positive.sum(), negative.sum()
    if not all(class_sizes):
        return np.empty(0, np.int64)
    pos_counts, neg_counts = (
        features.column_sums(mask, presence=True) for mask in (positive, negative)
    )
    pooled = (pos_counts + neg_counts) / sum(class_sizes)
    std_error = np.sqrt(
        pooled * (1 - pooled) * (1 / class_sizes[0] + 1 / class_sizes[1])
    )
    return np.flatnonzero(
        pos_counts / class_sizes[0] - neg_counts / class_sizes[1]
        > _MIN_Z_SCORE * std_error
    )


def _build_feature_matrix(
    features: SparseRows, terms: np.ndarray, prev_probs: np.ndarray
) -> SparseRows:
    return SparseRows.side_by_side(
        features.select(terms), SparseRows.of_matrix(prev_probs)
    )
