"""Serialization of points into binary blocks, each holding points from a single group.

Spark stores, joins or shuffles a block as one row instead of thousands, and a task can read it
as a matrix without conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from arealens.runtime.tasks import reduce_chunks

POINTS_PER_BLOCK = 8_192


def pack_points(
    points: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Pack each row into exactly one ``_points`` block, grouped by ``keys``, without a shuffle."""
    return reduce_chunks(points, keys, features, _packed, "_points binary")


def unpack_points(block: bytes, n_features: int) -> np.ndarray:
    """Read a block, or several concatenated blocks, as a matrix with one row per point."""
    return np.frombuffer(block).reshape(-1, n_features)


def _packed(points: np.ndarray) -> dict[str, np.ndarray]:
    blocks = np.split(points, range(POINTS_PER_BLOCK, len(points), POINTS_PER_BLOCK))
    return {"_points": np.array([block.tobytes() for block in blocks], object)}
