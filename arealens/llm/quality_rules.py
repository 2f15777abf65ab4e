"""Quality filtering with heuristic rules for degenerate text and a calibrated n-gram model."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from operator import add

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from arealens.functions.sql import quote
from arealens.llm.arrays import GOLDEN_GAMMA, offsets_to_row_indices, row_sums
from arealens.llm.linear import (
    SPARSE_SCHEMA,
    LinearModel,
    SparseRows,
    calibrate,
    fit_logistic,
    sigmoid,
)
from arealens.llm.sampling import SampleLimits, draw_training_sample
from arealens.llm.texts import WHITESPACE, TextBatch, WordSpans, map_texts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Every fourth sampled row of each class is held out from training and used for calibration.
_CALIBRATION_STRIDE = 4
# Number of character n-grams hashed at a time, regardless of text length.
_WINDOW = 1 << 20


@dataclass(frozen=True)
class QualityThresholds:
    """Fixed thresholds that a document must meet."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramFeatures:
    """Word and character n-grams, each size hashed into its own ``2 ** bits`` columns."""

    word_sizes: tuple[int, ...] = (1, 2)
    character_sizes: tuple[int, ...] = (3,)
    bits: int = 16

    @property
    def width(self) -> int:
        """The number of feature columns."""
        return len(self.word_sizes + self.character_sizes) << self.bits

    def of(self, texts: TextBatch, words: WordSpans | None = None) -> SparseRows:
        """Return square-root n-gram frequencies, so each size has unit norm at any text length."""
        words = words or texts.words()
        # Words equal to their predecessor share one hash, so repetition is learnt only once.
        words = replace(
            words, hashes=np.where(words.echoes(), GOLDEN_GAMMA, words.hashes)
        )
        blocks = []
        for size in self.word_sizes:
            starts, hashes = words.ngrams(size)
            blocks.append(
                SparseRows.of_hashes(
                    words.owners[starts], hashes, len(texts), self.bits
                )
            )
        code_points, offsets = texts.code_points()
        blocks += [
            self._character_counts(code_points, offsets, size)
            for size in self.character_sizes
        ]
        return SparseRows.side_by_side(*map(self._shares, blocks))

    def _character_counts(
        self, code_points: np.ndarray, offsets: np.ndarray, size: int
    ) -> SparseRows:
        """Count character n-grams in windows that overlap so each n-gram is counted once."""

        def count_window(start: int) -> SparseRows:
            window = code_points[start : start + _WINDOW + size - 1]
            row_indices = offsets_to_row_indices(
                np.clip(offsets - start, 0, len(window))
            )
            n_ngrams = max(len(window) - size + 1, 0)
            hashes = np.zeros(n_ngrams, np.uint64)
            for shift in range(size):
                hashes *= GOLDEN_GAMMA
                hashes += window[shift : shift + n_ngrams]
            valid = np.flatnonzero(row_indices[:n_ngrams] == row_indices[size - 1 :])
            return SparseRows.of_hashes(
                row_indices[valid], hashes[valid], len(offsets) - 1, self.bits
            )

        return reduce(
            add, map(count_window, range(0, max(len(code_points), 1), _WINDOW))
        )

    @staticmethod
    def _shares(counts: SparseRows) -> SparseRows:
        totals = np.repeat(row_sums(counts.values, counts.offsets), counts.lengths)
        return replace(counts, values=np.sqrt(counts.values / totals))


@dataclass(frozen=True)
class NgramModel:
    """A model of the calibrated log-odds that a text is high quality."""

    features: NgramFeatures
    linear: LinearModel


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    features: NgramFeatures = NgramFeatures(),
    limits: SampleLimits = SampleLimits(rows=2_000, text_bytes=8 << 20),
    penalty: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> NgramModel:
    """Fit logistic regression on a sample of the rows labelled 0 or 1, bounded by ``limits``.

    Without labelled rows, every probability is 1/2. Calibration is skipped if either class has
    fewer than four rows, because none of them are held out.
    """
    label_expr = f"try_cast({quote(label_col)} AS int) AS label"
    sample = draw_training_sample(
        docs,
        labels.selectExpr(f"{quote(id_col)} AS id", label_expr),
        lambda df: map_texts(
            df, "text", lambda t: features.of(t).to_columns(), SPARSE_SCHEMA
        ),
        limits,
        id_col,
        text_col,
    )
    feature_matrix = SparseRows.of_table(sample, features.width)
    targets, weights, ranks = (
        sample[name].to_numpy() for name in ("label", "weight", "place")
    )
    is_holdout = ranks % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    linear = fit_logistic(feature_matrix, targets, 1.0 * ~is_holdout, penalty)
    if len(set(targets[is_holdout])) == 2:
        linear = calibrate(linear, feature_matrix, targets, weights * is_holdout)
    return NgramModel(features, linear)


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add counts, the model's ``probability`` and filter flags for each full text, in one scan.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated 8-gram). ``base_failed`` flags texts that are
    too short or too repetitive, and ``kept`` flags the remaining texts that meet the probability
    threshold.

    Null text is treated as empty, so it has zero counts and fails. All rows are preserved,
    including duplicates, and existing columns with these names are overwritten. Character n-grams
    of long texts are counted in windows, but all their words are held in memory, since a repeat
    can occur anywhere.
    """

    def compute_metrics(texts: TextBatch) -> dict:
        words = texts.words()
        n_chars = pc.utf8_length(texts.strings).to_numpy()
        return {
            "n_words": words.counts,
            "word_chars": n_chars - texts.count(texts.among(WHITESPACE)),
            "n_symbols": texts.count(texts.among(SYMBOLS)),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(words),
            "probability": sigmoid(
                model.linear.margins(model.features.of(texts, words))
            ),
        }

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "probability double"
    )
    fails_rules = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * col("n_words")
    )
    passes_model = col("probability") >= thresholds.min_probability
    flags = {"base_failed": fails_rules, "kept": ~fails_rules & passes_model}
    return map_texts(docs, text_col, compute_metrics, schema).withColumns(flags)


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    line_lists = pc.split_pattern(texts.strings, "\n")
    lines = line_lists.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_ids = lines.dictionary_encode().indices.to_numpy()
    keys = np.sort(
        (line_lists.value_parent_indices().to_numpy() << 32 | line_ids)[non_blank]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    starts, hashes = words.ngrams(REPEAT_WINDOW)
    keys = hashes + words.owners[starts].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    is_repeated = np.zeros(len(words.hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + shift] = True
    return row_sums(is_repeated, words.offsets, np.int64)
