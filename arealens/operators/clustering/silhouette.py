"""Mean silhouette score (Rousseeuw, 1987) with Euclidean distances and a guaranteed error bound.

The exact score compares every pair of points. MLlib avoids this by using squared distances, which
gives quite different results. Here, one scan summarises each label as a partition tree, and a
second scores every row against as few nodes as the error bound allows (see ``part_trees``). Groups
whose bounds are still too wide are rescored with finer trees. Large groups start with finer trees,
because building a tree is much cheaper than another pass over their rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from arealens.functions.sql import group_hash_sql, quote
from arealens.operators.cleaning import complete_cases, complete_numeric_cases
from arealens.operators.clustering.blocks import pack_points, unpack_points
from arealens.operators.clustering.grid import grid_cells, grid_widths, read_cells
from arealens.operators.clustering.part_trees import PartitionTree, build_tree
from arealens.runtime.iteration import iterate_until_converged
from arealens.runtime.lookups import join_summary, materialize, get_table_size
from arealens.runtime.tasks import reduce_chunks, apply_to_groups, apply_to_cogroups

# Leaves per group in the first pass, and the factor by which leaves and cells grow in each pass.
FIRST_PARTS = 1_024
REFINEMENT_FACTOR = 4
# Large groups start with FIRST_PARTS leaves per ROWS_PER_START rows. The multiplier is capped at
# the number of labels and at MAX_STARTS.
ROWS_PER_START = 4_096
MAX_STARTS = 8
# Above this total size, trees are cogrouped with slices of the rows instead of being broadcast.
MAX_SHARED_BYTES = 64 << 20
ROWS_PER_SLICE = 65_536
# Each task distributes a group's rows across about 1 / _FAN_OUT of its slices, up to _FAN_OUT.
_FAN_OUT = 16

_TREE_SCHEMA = "_slices int, _labels array<string>, _parts binary"
_SUMS_SCHEMA = (
    "n bigint, n_labels int, distances bigint, low double, estimate double, high double"
)


def silhouette(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    by: Sequence[str] = (),
    widths: DataFrame | None = None,
    tolerance: float = 0.0199,
    max_passes: int = 4,
) -> DataFrame:
    """Return each group's labelled point count ``n``, ``n_labels`` and mean ``silhouette``.

    The score is within ``tolerance`` of the exact value, or ConvergenceError is raised. It is null
    for groups with a single label, and points in singleton clusters score 0. Pass the ``widths``
    of a k-means model fitted to the same points to save a scan.
    """
    clamped_estimate = (
        f"least(greatest(estimate, high - {tolerance}D), low + {tolerance}D)"
    )
    return silhouette_bounds(
        df, features, label, by, widths, tolerance, max_passes
    ).selectExpr(
        *by,
        "n",
        "n_labels",
        f"IF(n_labels > 1, {clamped_estimate}, NULL) AS silhouette",
    )


def silhouette_bounds(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    by: Sequence[str] = (),
    widths: DataFrame | None = None,
    tolerance: float = 0.0199,
    max_passes: int = 4,
) -> DataFrame:
    """Return the ``low``, ``estimate`` and ``high`` values used by :func:`silhouette`.

    The bounds are at most twice ``tolerance`` apart. ``distances`` is the number of distances
    computed per row in the last pass.
    """
    points = complete_numeric_cases(complete_cases(df, [label]), features, [*by, label])
    points = points.withColumn(label, col(quote(label)).cast("string"))

    def compute_bounds(unconverged: DataFrame | None, iteration: int) -> DataFrame:
        rows = points
        refinement = REFINEMENT_FACTOR**iteration
        if iteration and by:
            rows = join_summary(points, unconverged.select(*by), by)
        grid = (
            widths
            if widths and not iteration
            else grid_widths(rows, features, by, refinement)
        )
        cells = grid_cells(rows, features, [*by, label], grid, "fine_width")
        build_fn = partial(_build_cluster_tree, label, refinement)
        trees = materialize(
            apply_to_groups(cells, by, build_fn, _TREE_SCHEMA, heavy=True)
        )
        score_fn = (
            _score_in_place
            if get_table_size(trees).bytes <= MAX_SHARED_BYTES
            else _score_in_slices
        )
        mean_exprs = (
            f"sum({x}) / sum(n) AS {x}"
            for x in ("distances", "low", "estimate", "high")
        )
        return (
            score_fn(rows, trees, features, label, by, 1.999 * tolerance)
            .groupBy(*by, "n_labels")
            .agg(F.sum("n").alias("n"), *map(expr, mean_exprs))
            .selectExpr("*", f"high - low <= {2 * tolerance}D AS converged")
        )

    return iterate_until_converged(compute_bounds, None, by, max_passes).drop(
        "converged"
    )


def _build_cluster_tree(label: str, finer: int, cells: pa.Table) -> Iterator[dict]:
    cells, centroids, weights = read_cells(cells, decimals=None)
    labels = cells[label].combine_chunks().dictionary_encode()
    variances = cells["variance"].to_numpy()
    label_ids = labels.indices.to_numpy()
    initial_multiplier = min(
        weights.sum() // ROWS_PER_START + 1, len(labels.dictionary), MAX_STARTS
    )
    max_leaves = FIRST_PARTS * max(int(initial_multiplier), finer)
    yield {
        "_slices": int(weights.sum() // ROWS_PER_SLICE) + 1,
        "_labels": labels.dictionary.to_pylist(),
        "_parts": build_tree(
            centroids, weights, variances, label_ids, max_leaves
        ).tobytes(),
    }


def _score_in_place(
    rows: DataFrame,
    trees: DataFrame,
    features: Sequence[str],
    label: str,
    by: Sequence[str],
    width: float,
) -> DataFrame:
    """Sum the scores for each chunk of rows, broadcasting the trees to avoid a shuffle."""
    group_hash = f"{group_hash_sql(by)} AS _group"
    tree_rows = trees.selectExpr(group_hash, "_labels", "_parts").toArrow().to_pylist()
    broadcast_trees = rows.sparkSession.sparkContext.broadcast(
        {tree["_group"]: tree for tree in tree_rows}
    )

    def score_chunk(points: np.ndarray, keys: dict) -> dict[str, np.ndarray]:
        sums = _score(broadcast_trees.value[keys["_group"]], points, keys[label], width)
        return {name: np.array([value]) for name, value in sums.items()}

    rows = rows.selectExpr("*", group_hash)
    return reduce_chunks(
        rows, [*by, "_group", label], features, score_chunk, _SUMS_SCHEMA, keyed=True
    )


def _score_in_slices(
    rows: DataFrame,
    trees: DataFrame,
    features: Sequence[str],
    label: str,
    by: Sequence[str],
    width: float,
) -> DataFrame:
    """Sum the scores for each slice of a group by cogrouping it with a copy of the group's tree.

    Rows are shuffled in packed blocks. Each task writes to only a few slices to keep blocks large.
    """

    def score_slice(blocks: pa.Table, trees: pa.Table) -> Iterator[dict]:
        (tree,) = trees.to_pylist()
        labels = blocks[label].to_numpy()
        packed = blocks["_points"].to_numpy()
        for name in sorted(set(labels)):
            points = unpack_points(b"".join(packed[labels == name]), len(features))
            yield _score(tree, points, name, width)

    n_salts = f"least(_slices div {_FAN_OUT} + 1, {_FAN_OUT})"
    salt = f"pmod(xxhash64({', '.join(map(quote, features))}), {n_salts})"
    slice_id = (
        f"int(pmod(spark_partition_id() * {n_salts} + {salt}, _slices)) AS _slice"
    )
    rows = join_summary(rows, trees.select(*by, "_slices"), by).selectExpr(
        "*", slice_id
    )
    slices = pack_points(rows, features, [*by, "_slice", label])
    replicated_trees = trees.selectExpr(
        "*", "explode(sequence(0, _slices - 1)) AS _slice"
    )
    return apply_to_cogroups(
        slices, replicated_trees, [*by, "_slice"], score_slice, _SUMS_SCHEMA
    )


def _score(tree_row: dict, points: np.ndarray, label: str, width: float) -> dict:
    tree = PartitionTree(np.frombuffer(tree_row["_parts"]), points.shape[1])
    labels = tree_row["_labels"]
    sums, n_distances = tree.score(
        points, np.ones(len(points)), labels.index(label), width
    )
    counts = {"n": len(points), "n_labels": len(labels), "distances": n_distances}
    return counts | dict(zip(("low", "estimate", "high"), sums))
