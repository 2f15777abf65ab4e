"""A quality classifier trained on trusted and unlabelled texts, without negative examples.

Style features for all unlabelled texts are materialised once, at about a hundred bytes per text,
and Spark aggregates the ``positive_unlabelled`` risk over them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from arealens.functions.sql import quote
from arealens.llm import positive_unlabelled
from arealens.llm.arrays import offsets_to_row_indices, row_sums
from arealens.llm.linear import LinearModel, SparseRows, sigmoid
from arealens.llm.positive_unlabelled import make_average_fn
from arealens.llm.sampling import SampleLimits, draw_training_sample
from arealens.llm.texts import TextBatch, map_texts
from arealens.runtime.storage import stage

# Bytes are counted by class. Unlisted bytes, which mostly belong to non-ASCII letters, count as
# lowercase so that the model scores style rather than language.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|/\\",
    b"#$%&*+=@^_`~",
    b"<>[]{}",
)
MAX_WORD_LENGTH = 12
N_FEATURES = len(BYTE_CLASSES) + MAX_WORD_LENGTH + 4

_STORAGE_DTYPE = np.float32
_FIXED_POINT_RESOLUTION = 2.0**-48


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over style features, and the estimated fraction of good unlabelled texts."""

    linear: LinearModel
    prior: float


_UNTRAINED_CLASSIFIER = QualityClassifier(LinearModel(np.zeros(N_FEATURES), 0.0), 0.5)


def fit_quality_classifier(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    limits: SampleLimits = SampleLimits(rows=10_000, text_bytes=256 << 20),
    penalty: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityClassifier:
    """Fit a classifier using the ids in ``trusted`` as positives and all ``docs`` as unlabelled.

    Positives are sampled within ``limits``. The unlabelled risk, and ``prior`` if not given, are
    computed over every row of ``docs``, including duplicates. Without trusted documents, the result
    is an untrained model with a constant score of 1/2.
    """
    labels = trusted.select(col(quote(id_col)).alias("id"), lit(1).alias("label"))
    positive = _to_feature_matrix(
        draw_training_sample(
            docs, labels, _with_style_features, limits, id_col, text_col
        )
    )
    if not len(positive):
        return _UNTRAINED_CLASSIFIER
    stored = stage(
        _with_style_features(docs.select(col(quote(text_col)).alias("text"))).select(
            "style"
        )
    )
    n_rows = stored.count()

    # The fit on a small sample is only a warm start, which saves most passes over the full data.
    hashed = stored.selectExpr("style", f"pmod(xxhash64(style), {n_rows}) AS draw")
    sample = (
        hashed.where(col("draw") < limits.rows)
        .orderBy("draw", "style")
        .limit(limits.rows)
    )
    sample = _to_feature_matrix(sample.toArrow())
    warm_start = None
    if len(sample):
        warm_start = positive_unlabelled.fit(
            positive, make_average_fn(sample), prior, penalty
        )
    unlabelled = partial(_distributed_average, stored, n_rows)
    result = positive_unlabelled.fit(positive, unlabelled, prior, penalty, warm_start)
    return QualityClassifier(result.linear, result.prior)


def score_quality(
    docs: DataFrame,
    model: QualityClassifier,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the full text. Null texts and texts without words score 0. Duplicate
    rows and other columns are preserved, but existing columns with those two names are overwritten.
    Empty input produces empty output.
    """

    def score_batch(texts: TextBatch) -> dict:
        features = extract_style_features(texts)
        has_words = features[:, -1] > 0
        return {"score": sigmoid(model.linear.margins(features)) * has_words}

    scored = map_texts(docs, text_col, score_batch, "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def extract_style_features(texts: TextBatch) -> np.ndarray:
    """Extract byte class and word length frequencies, repetition ratios and log word count."""

    def sqrt_frequencies(
        row_indices: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(row_indices * n_bins + bins, minlength=len(texts) * n_bins)
        counts = counts.reshape(-1, n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    words = texts.words()
    repeat_counts = [row_sums(words.echoes(), words.offsets)]
    for starts, hashes in map(words.ngrams, (1, 2)):
        counts = SparseRows.of_hashes(words.owners[starts], hashes, len(texts), 22)
        repeat_counts.append(row_sums(counts.values - 1, counts.offsets))
    return np.column_stack(
        [
            sqrt_frequencies(
                offsets_to_row_indices(texts.offsets),
                byte_to_class[texts.data],
                len(BYTE_CLASSES),
            ),
            sqrt_frequencies(
                words.owners,
                np.minimum(words.lengths, MAX_WORD_LENGTH) - 1,
                MAX_WORD_LENGTH,
            ),
            *(np.array(repeat_counts) / np.maximum(words.counts, 1)),
            np.log1p(words.counts) / 10,
        ]
    )


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, penalty: float
) -> QualityClassifier:
    """Minimise the non-negative risk under the sigmoid loss, given two feature matrices."""
    if not len(positive) or not len(unlabelled):
        return _UNTRAINED_CLASSIFIER
    result = positive_unlabelled.fit(
        positive, make_average_fn(unlabelled), prior, penalty
    )
    return QualityClassifier(result.linear, result.prior)


def _with_style_features(rows: DataFrame) -> DataFrame:
    def compute_features(texts: TextBatch) -> dict:
        return {
            "style": pa.array(
                map(bytes, extract_style_features(texts).astype(_STORAGE_DTYPE, "C"))
            )
        }

    return map_texts(rows, "text", compute_features, "style binary")


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    packed = b"".join(rows["style"].to_numpy(zero_copy_only=False))
    return np.frombuffer(packed, _STORAGE_DTYPE).reshape(-1, N_FEATURES).astype(float)


def _distributed_average(stored: DataFrame, n_rows: int, total: Callable) -> np.ndarray:
    """Average a statistic in one pass. Fixed-point sums make it independent of task order."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled_sums = (
            total(_to_feature_matrix(batch)) / n_rows / _FIXED_POINT_RESOLUTION
            for batch in batches
        )
        sums = np.atleast_1d(
            sum(np.rint(scaled).astype(np.int64) for scaled in scaled_sums)
        )
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    sums = (
        stored.mapInArrow(sum_batches, "place long, part long")
        .groupBy("place")
        .sum("part")
    )
    return (
        np.array([value for _, value in sorted(sums.collect())])
        * _FIXED_POINT_RESOLUTION
    )
