"""K-means for many groups and several values of k in a few shared passes.

MLlib fits one model at a time and scans the rows in each of dozens of iterations. Here the centres
are initialized from each group's grid cells, then refined by Lloyd iterations over all rows. The
iterations read points from blocks that are packed once, and Spark merges the per-block sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, struct

from arealens.functions.sql import array_sql, quote
from arealens.operators.cleaning import complete_numeric_cases, is_complete_sql
from arealens.operators.clustering.blocks import pack_points, unpack_points
from arealens.operators.clustering.grid import grid_cells, grid_widths
from arealens.operators.clustering.seeding import SEED_SCHEMA, seed_centres
from arealens.runtime.expressions import with_pushdown_barrier
from arealens.runtime.iteration import ConvergenceError, iterate_until_converged
from arealens.runtime.lookups import join_summary, materialize
from arealens.runtime.tasks import decode_files, apply_to_groups

DEFAULT_SEED = 42

_N_POINTS_SQL = "aggregate(sizes, 0L, (total, size) -> total + size)"
_SUMS_SCHEMA = """k int, _id int, _size bigint, _sums array<double>, _moved bigint,
    _distances double, _squares double, _outpost struct<square: double, point: array<double>>"""


@dataclass(frozen=True)
class KMeansModel:
    """Fitted k-means models, stored in ``table`` with one row per group and ``k``.

    Each point is assigned to the nearest of ``centers``. ``means``, ``sizes``, ``distortion`` and
    ``inertia`` describe the resulting clusters, and ``converged`` indicates that updating the
    centres to the means would have a negligible effect. ``n_distinct`` is the distinct point count
    for groups with few distinct points. Cluster IDs start at 0 and are not comparable across groups.
    """

    table: DataFrame
    features: tuple[str, ...]
    by: tuple[str, ...]
    max_k: int
    widths: DataFrame


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int | Sequence[int],
    by: Sequence[str] = (),
    overrides: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.005,
    max_passes: int = 300,
) -> KMeansModel:
    """Fit k-means to the complete rows of each group. ``features`` should be z-scores.

    ``k`` is one value or a sequence. ``overrides`` has the columns ``by`` and ``k``, and sets ``k``
    for individual groups. A group is skipped for any ``k`` above its number of distinct points.
    Fitting stops once the fraction of a group's points closer to another cluster's mean than to
    their own is at most ``tolerance``. A group that fails to converge is named in a
    ConvergenceError. The result is independent of row order and partitioning.
    """
    points = complete_numeric_cases(df, features, by)
    widths = grid_widths(points, features, by)
    cells = grid_cells(points, features, by, widths)
    k_values = [k] if isinstance(k, int) else list(k)
    max_k = max(k_values)
    if overrides is not None:
        overrides = materialize(overrides.select(*by, "k"))
        cells = join_summary(cells, overrides, by, "left")
        max_k = max(
            [max_k, *(row.k or 1 for row in overrides.orderBy(desc("k")).take(1))]
        )
    seeds = apply_to_groups(
        cells, by, partial(seed_centres, k_values, seed), SEED_SCHEMA, heavy=True
    )

    state = seeds.selectExpr(
        "*",
        "slice(means, 1, 0) AS centers",
        "array_repeat(0L, 0) AS sizes",
        "0D AS distortion",
        "0D AS inertia",
    )
    blocks = materialize(pack_points(points, features, by))

    def step(state: DataFrame, _: int) -> DataFrame:
        return _lloyd_step(blocks, state, len(features), by, tolerance)

    table = materialize(iterate_until_converged(step, state, [*by, "k"], max_passes))
    if degenerate := table.where("size(sizes) < k").select(*by, "k").take(1):
        raise ConvergenceError(
            f"The points of {degenerate[0].asDict()} are too close to tell apart."
        )
    return KMeansModel(table, tuple(features), tuple(by), max_k, widths)


def assign_clusters(df: DataFrame, model: KMeansModel, how: str = "inner") -> DataFrame:
    """Add ``k``, ``cluster_id``, and the ``distance`` to the cluster's mean, for each fitted k.

    Rows that cannot be clustered are dropped, or kept with a null ``cluster_id`` if ``how="left"``.
    """
    features = model.features
    is_complete = is_complete_sql(df, features)
    rows, is_assignable = (
        (df.where(is_complete), "true") if how == "inner" else (df, is_complete)
    )
    centres = model.table.selectExpr(
        *model.by, "k", *_flatten_centres_sql(features, model.max_k)
    )
    labelled = _with_nearest_centre(
        join_summary(rows, centres, model.by, how), "_centers", features, model.max_k
    )
    return with_pushdown_barrier(labelled, "_centers_nearest").selectExpr(
        *map(quote, df.columns),
        "k",
        f"IF({is_assignable}, _centers_nearest, NULL) AS cluster_id",
        f"sqrt({_squared_distance_sql('_means', 'cluster_id', features)}) AS distance",
    )


def cluster_centers(
    model: KMeansModel, names: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per cluster with ``n_rows``, its group's ``n_points`` and feature means."""
    return model.table.selectExpr(
        "*", "posexplode(means) AS (cluster_id, mean)"
    ).selectExpr(
        *model.by,
        "k",
        "cluster_id",
        "sizes[cluster_id] AS n_rows",
        f"{_N_POINTS_SQL} AS n_points",
        *(
            f"mean[{i}] AS {quote(name)}"
            for i, name in enumerate(names or model.features)
        ),
    )


def elbow(model: KMeansModel) -> DataFrame:
    """Return elbow method metrics per group and ``k``.

    Includes the point count ``n``, the ``centers``, the mean distance to the nearest centre
    (``distortion``) and the sum of squared distances (``inertia``).
    """
    return model.table.selectExpr(
        *model.by, "k", f"{_N_POINTS_SQL} AS n", "centers", "distortion", "inertia"
    )


def _lloyd_step(
    blocks: DataFrame,
    state: DataFrame,
    n_features: int,
    by: Sequence[str],
    tolerance: float,
) -> DataFrame:
    """Update centres to the cluster means unless the reassignment rate is within ``tolerance``."""
    keys = [*by, "k"]
    state_cols = [name for name in state.columns if name not in keys]
    fits_expr = collect_list(struct("k", *state_cols)).alias("_fits")
    fits = materialize(state.groupBy(*by).agg(fits_expr))
    # Reinitialize an empty cluster at the point farthest from any centre.
    farthest_points = (
        "filter(sort_array(clusters.outpost, false), o -> o.square > 1e-24).point"
    )
    max_shift = (
        "array_max(zip_with(flatten(means), flatten(next_means), (a, b) -> abs(a - b)))"
    )
    return (
        join_summary(_compute_cluster_stats(blocks, fits, n_features, by), fits, by)
        .selectExpr("* EXCEPT (_fits)", "filter(_fits, fit -> fit.k = k)[0] AS _fit")
        .select("*", *(f"_fit.{name}" for name in state_cols))
        .selectExpr(
            "*",
            f"size(sizes) = k AND moved <= {tolerance}D AS settled",
            f"slice(concat(clusters.mean, {farthest_points}), 1, k) AS next_means",
            "size(next_means) = size(clusters) AND size(means) = size(clusters) AS all_used",
        )
        .selectExpr(
            *keys,
            "n_distinct",
            "IF(settled, centers, means) AS centers",
            "IF(settled, sizes, clusters.size) AS sizes",
            *(
                f"IF(settled, {x}, next_{x}) AS {x}"
                for x in ("means", "distortion", "inertia")
            ),
            f"settled OR all_used AND {max_shift} < 1e-9 AS converged",
        )
    )


def _compute_cluster_stats(
    blocks: DataFrame, fits: DataFrame, n_features: int, by: Sequence[str]
) -> DataFrame:
    """Assign points to the nearest mean in one pass.

    Returns per-cluster statistics (``clusters``) and the fraction of points reassigned (``moved``).
    """
    keys = [*by, "k"]
    joined = join_summary(blocks, fits, by)
    cluster_sql = f"""named_struct(
        'id', _id,
        'size', sum(_size),
        'mean', {array_sql(f"sum(_sums[{i}]) / sum(_size)" for i in range(n_features))},
        'outpost', max(_outpost))"""
    return (
        decode_files(
            joined, ["_points", "_fits"], partial(_block_sums, n_features), _SUMS_SCHEMA
        )
        .groupBy(*keys, "_id")
        .agg(
            F.expr(f"{cluster_sql} AS cluster"),
            *(F.expr(f"sum(_{x}) AS {x}") for x in ("moved", "distances", "squares")),
        )
        .groupBy(*keys)
        .agg(
            F.expr("sort_array(collect_list(cluster)) AS clusters"),
            F.expr("sum(moved) / sum(cluster.size) AS moved"),
            F.expr("sum(distances) / sum(cluster.size) AS next_distortion"),
            F.expr("sum(squares) AS next_inertia"),
        )
    )


def _block_sums(n_features: int, block: bytes, fits: list[dict]) -> Iterator[dict]:
    """Yield one block's partial aggregates per cluster, for every ``k`` of its group."""
    coords = np.ascontiguousarray(unpack_points(block, n_features).T)
    for fit in fits:
        for sums in _cluster_sums(coords, fit["centers"], fit["means"]):
            yield {"k": fit["k"]} | sums


def _cluster_sums(coords: np.ndarray, centres: list, means: list) -> Iterator[dict]:
    labels, min_sq_distances = _nearest(coords, means)
    reassigned = labels != (_nearest(coords, centres)[0] if centres else 0)
    for cluster_id in np.flatnonzero(np.bincount(labels)):
        indices = np.flatnonzero(labels == cluster_id)
        members = coords.take(indices, axis=1)
        sq_distances = min_sq_distances[indices]
        candidates = members[:, sq_distances == sq_distances.max()]
        farthest_point = candidates[:, np.lexsort(candidates[::-1])[-1]]
        yield {
            "_id": cluster_id,
            "_size": len(indices),
            "_sums": members.sum(axis=1).tolist(),
            "_moved": np.count_nonzero(reassigned[indices]),
            "_distances": np.sqrt(sq_distances).sum(),
            "_squares": sq_distances.sum(),
            "_outpost": {
                "square": sq_distances.max(),
                "point": farthest_point.tolist(),
            },
        }


def _nearest(coords: np.ndarray, centres: list) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it.

    Assignments match those of :func:`_with_nearest_centre`.
    """
    sq_distances = np.zeros((len(centres), coords.shape[1]))
    for total, centre in zip(sq_distances, centres):
        for feature_values, centre_value in zip(coords, centre):
            total += (feature_values - centre_value) ** 2
    return sq_distances.astype(np.float32).argmin(axis=0), sq_distances.min(axis=0)


def _flatten_centres_sql(features: Sequence[str], max_k: int) -> list[str]:
    """Build SQL that flattens the centres and means and pads them to ``max_k`` clusters.

    Padding with infinity ensures that no point is assigned to a padded centre.
    """
    return [
        f"concat(flatten({name}), array_repeat(double('inf'), "
        f"({max_k} - size({name})) * {len(features)})) AS _{name}"
        for name in ("centers", "means")
    ]


def _squared_distance_sql(
    centres_col: str, cluster_id: int | str, features: Sequence[str]
) -> str:
    diffs = (
        f"{quote(name)} - get({centres_col}, {cluster_id} * {len(features)} + {i})"
        for i, name in enumerate(features)
    )
    return " + ".join(f"pow({diff}, 2)" for diff in diffs)


def _with_nearest_centre(
    df: DataFrame, centres_col: str, features: Sequence[str], max_k: int
) -> DataFrame:
    """Add ``<centres_col>_nearest``, the index of the nearest centre.

    Distances are compared in single precision, so rounding noise never breaks a tie. Each distance
    expression appears twice, so subexpression elimination compiles it once into its own small method.
    """
    sq_distances = [
        _squared_distance_sql(centres_col, i, features) for i in range(max_k)
    ]
    minimum = f"least({', '.join(sq_distances)}, NULL)"
    position = f"array_position({array_sql(f'float({expr})' for expr in sq_distances)}, float({minimum}))"
    return df.selectExpr("*", f"int({position}) - 1 AS {centres_col}_nearest")
