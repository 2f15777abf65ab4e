"""Bounded, deterministic training samples, with sampling and feature extraction done in Spark."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from arealens.functions.sql import quote
from arealens.llm.texts import sanitize_text
from arealens.runtime.storage import stage

CLASSES = (0, 1)

_HASH_RANGE = 1 << 52
_MAX_TEXT_FRACTION = 1 / 8


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on a training sample: ``rows`` untruncated texts and ``text_bytes`` bytes.

    Texts larger than an eighth of ``text_bytes`` are skipped, so that no single text dominates the
    byte budget.
    """

    rows: int
    text_bytes: int


def draw_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    add_features: Callable[[DataFrame], DataFrame],
    limits: SampleLimits,
    id_col: str,
    text_col: str,
) -> pa.Table:
    """Draw a stratified sample in id hash order and collect its features to the driver.

    ``labels`` has ``id``, ``label`` and any extra columns. Rows with a null id, no matching
    document or a label other than 0 or 1 are ignored, and ids are deduplicated within each class.
    ``add_features`` receives the label columns and ``text``. Its result is returned without the
    text, in a deterministic order, with ``place`` (the zero-based rank within the class) and a
    ``weight`` with mean 1 that restores the original class proportions.
    """
    labels = labels.where(col("id").isNotNull() & col("label").isin(*CLASSES))
    class_counts = dict(labels.groupBy("label").count().collect())
    class_samples = [
        _sample_class(labels, label, class_counts.get(label, 0), limits.rows)
        for label in CLASSES
    ]
    texts = docs.select(
        col(quote(id_col)).alias("id"), col(quote(text_col)).alias("text")
    )
    sample = stage(
        texts.join(broadcast(class_samples[0].union(class_samples[1])), "id")
        .withColumn("text", sanitize_text("text"))
        .where(octet_length("text") <= limits.text_bytes * _MAX_TEXT_FRACTION)
        .groupBy("label", "draw", "id")
        .agg(F.min(struct("*")).alias("row"))
        .select("row.*", octet_length("row.text").alias("size"))
    )
    class_window = Window.partitionBy("label").orderBy("draw", "id")
    ranks = (
        sample.withColumn("place", row_number().over(class_window) - 1)
        .withColumn("size", F.sum("size").over(class_window))
        .where(col("size") <= limits.text_bytes)
        .select("label", "id", "place")
    )
    selected = sample.join(broadcast(ranks), ["label", "id"]).drop("id", "draw", "size")
    table = add_features(selected.orderBy("label", "place")).drop("text").toArrow()
    targets = table["label"].to_numpy()
    weights = np.array([class_counts.get(label, 0) for label in CLASSES])[targets]
    weights = weights / np.bincount(targets, minlength=len(CLASSES))[targets]
    return table.append_column(
        "weight", pa.array(weights * len(weights) / max(weights.sum(), 1))
    )


def _sample_class(
    labels: DataFrame, label: int, class_count: int, max_rows: int
) -> DataFrame:
    """Return the ``max_rows`` rows of a class with the smallest hashes.

    Prefiltering with a loose threshold avoids sorting the whole class.
    """
    threshold = min((2 * max_rows + 100) / max(class_count, 1), 1) * _HASH_RANGE
    return (
        labels.where(col("label") == label)
        .withColumn("draw", pmod(xxhash64("id", "label"), lit(_HASH_RANGE)))
        .where(col("draw") < threshold)
        .orderBy("draw", *map(quote, labels.columns))
        .limit(max_rows)
    )
