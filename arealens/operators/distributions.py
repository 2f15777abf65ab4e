"""Aggregations for histograms, box plots, density curves and pair plots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from arealens.functions.numeric import equal_width_bin_sql, finite_sql
from arealens.functions.sql import quote
from arealens.operators.cleaning import complete_cases
from arealens.operators.order_statistics import quantile_edges
from arealens.operators.reshape import (
    melt_numbered,
    column_name_sql,
    restore_column_names,
    with_overall_rows,
)
from arealens.operators.summaries import (
    MOMENTS,
    pooled_moments,
    quartiles,
    value_moments,
)
from arealens.runtime.lookups import join_summary, join_groups, materialize
from arealens.runtime.tasks import reduce_chunks

WHISKER_IQRS = 1.5
# Values within this tolerance of a fence count as on the fence, to allow for rounding error.
FENCE_TOLERANCE = 1e-9
# KDE bins per bandwidth, and the distance in bandwidths at which kernels are truncated.
SLICES_PER_BANDWIDTH = 16
KERNEL_CUTOFF = 8
_BANDWIDTH = "std * pow(n, -0.2D)"

# Use the larger of Sturges' rule and Freedman-Diaconis (capped at twice the square-root rule).
_STURGES = "length(bin(n - 1)) + 1"
_FREEDMAN_DIACONIS = "try_divide((_high - _low) * cbrt(n), 2 * (q75 - q25))"
_AUTO_BINS = f"IF(_low = _high, 1, greatest({_STURGES}, ceil(least({_FREEDMAN_DIACONIS}, 2 * sqrt(n)))))"


def histogram(
    df: DataFrame,
    cols: Sequence[str],
    bins: int | None = None,
    by: Sequence[str] = (),
    known: DataFrame | None = None,
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    Returns ``column_name``, ``bin``, ``bin_low``, ``bin_high``, ``n_values`` and the column's
    ``mean``. If ``bins`` is omitted, the bin count is derived from the quartiles and ``median`` is
    also returned. The range of a constant column is padded by 0.5 on each side. Pass precomputed
    value counts as ``tallies`` (see ``summaries.quartiles``) to avoid scanning ``df``.
    """
    keys = [*by, "_column"]
    weight = "n_rows" if tallies else "1"
    values = tallies or melt_numbered(df, by, cols).where("value IS NOT NULL")
    mean = f"sum(value * {weight}) / sum({weight}) AS mean"
    agg_exprs = [
        f"sum({weight}) AS n",
        "min(value) AS _low",
        "max(value) AS _high",
        mean,
    ]
    bin_specs = values.groupBy(*keys).agg(*map(expr, agg_exprs))
    if bins is None:
        bin_specs = join_groups(
            bin_specs, known or quartiles(df, cols, by, tallies=tallies), keys
        )
    margin = "IF(_low = _high, 0.5D, 0D)"
    bin_specs = materialize(
        bin_specs.selectExpr(
            "* EXCEPT (_low, _high)",
            f"int({bins or _AUTO_BINS}) AS _bins",
            f"_low - {margin} AS _low",
            f"_high + {margin} AS _high",
        )
    )
    counts = (
        join_summary(values, bin_specs, keys)
        .groupBy(
            *keys,
            expr(f"{equal_width_bin_sql('value', '_low', '_high', '_bins')} AS bin"),
        )
        .agg(expr(f"sum({weight}) AS _count"))
    )
    all_bins = bin_specs.selectExpr("*", "explode(sequence(1, _bins)) AS bin")
    histograms = join_groups(all_bins, counts, [*keys, "bin"], "left").selectExpr(
        *keys,
        "bin",
        "_low + (_high - _low) * (bin - 1) / _bins AS bin_low",
        "IF(bin = _bins, _high, _low + (_high - _low) * bin / _bins) AS bin_high",
        "coalesce(_count, 0) AS n_values",
        "mean",
        *(["q50 AS median"] if bins is None else []),
    )
    return restore_column_names(histograms, cols)


def box_stats(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    known: DataFrame | None = None,
    moments: Sequence[str] = ("n", "mean"),
) -> DataFrame:
    """Compute ``moments``, quartiles, whiskers and ``n_outliers`` per group and ``column_name``.

    Each whisker ends at the most extreme value within its fence, and never inside the box.
    """
    keys = [*by, "_column"]
    within_fences = f"value BETWEEN fence_low - {FENCE_TOLERANCE} AND fence_high + {FENCE_TOLERANCE}"
    stats = [
        *(f"{MOMENTS[name]} AS {name}" for name in moments),
        "max(q25) AS q25",
        "max(q50) AS q50",
        "max(q75) AS q75",
        f"least(min(IF({within_fences}, value, NULL)), max(q25)) AS whisker_low",
        f"greatest(max(IF({within_fences}, value, NULL)), max(q75)) AS whisker_high",
        f"count_if(NOT {within_fences}) AS n_outliers",
    ]
    fences = _with_fences(known or quartiles(df, cols, by))
    values_with_fences = join_summary(melt_numbered(df, by, cols), fences, keys, "left")
    return restore_column_names(
        values_with_fences.groupBy(*keys).agg(*map(expr, stats)), cols
    )


def find_outliers(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return rows outside their group's fences, with ``side``, ``fence_low`` and ``fence_high``."""
    side = f"""CASE
        WHEN {quote(col)} < fence_low - {FENCE_TOLERANCE} THEN 'low'
        WHEN {quote(col)} > fence_high + {FENCE_TOLERANCE} THEN 'high'
    END AS side"""
    return (
        join_summary(
            complete_cases(df, [col]), _with_fences(quartiles(df, [col], by)), by
        )
        .selectExpr(*map(quote, df.columns), side, "fence_low", "fence_high")
        .where("side IS NOT NULL")
    )


def kde(
    df: DataFrame, col: str, by: Sequence[str] = (), grid_size: int = 200
) -> DataFrame:
    """Estimate each group's Gaussian kernel ``density`` on a shared grid spanning all groups.

    The ``bandwidth`` follows Scott's rule, so constant groups have no curve.
    """
    keys = [*by, "_column"]
    values = melt_numbered(df, by, [col]).where("value IS NOT NULL")
    moments = materialize(value_moments(values, keys))
    grid_spec = moments.selectExpr(
        "min(min_value) AS _start",
        f"(max(max_value) - min(min_value)) / {grid_size - 1} AS _step",
    )
    return _density_curves(
        values, join_summary(moments, grid_spec, ()), keys, grid_size
    ).drop("_column")


def column_densities(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    grid_size: int = 200,
    margin: str = "3",
    overall: str | None = None,
) -> DataFrame:
    """Compute :func:`kde` for every ``column_name`` in two scans, with a separate grid per curve.

    Each grid spans the values plus ``margin`` bandwidths on each side, where ``margin`` is a SQL
    expression over ``by``. If ``overall`` names a key, the binned values of its groups are also
    pooled into a curve where that key is null.
    """
    keys = [*by, "_column"]
    values = melt_numbered(df, by, cols).where("value IS NOT NULL")
    moments = (
        pooled_moments(values, keys, overall)
        if overall
        else value_moments(values, keys)
    )
    grid_specs = moments.selectExpr(
        "*",
        f"min_value - ({margin}) * {_BANDWIDTH} AS _start",
        f"(max_value + ({margin}) * {_BANDWIDTH} - _start) / {grid_size - 1} AS _step",
    )
    return restore_column_names(
        _density_curves(values, grid_specs, keys, grid_size, overall), cols
    )


def _slices(points: DataFrame, bandwidths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's weighted points into bins much narrower than its ``bandwidth``."""
    bin_key = expr(
        f"xxhash64(rint(_centre / bandwidth * {SLICES_PER_BANDWIDTH})) AS _sliver"
    )
    agg_exprs = (
        "sum(_weight * _centre) / sum(_weight) AS _centre",
        "sum(_weight) AS _weight",
    )
    return (
        join_summary(points, bandwidths, keys)
        .groupBy(*bandwidths.columns, bin_key)
        .agg(*map(expr, agg_exprs))
    )


def _pool_kde_points(
    points: DataFrame, grid_specs: DataFrame, keys: Sequence[str], overall: str
) -> DataFrame:
    """Bin points finely enough for the group and pooled curves, and emit them under both keys."""
    other_keys = [key for key in keys if key != overall]
    pooled = grid_specs.where(f"{quote(overall)} IS NULL AND bandwidth > 0")
    bandwidths = join_summary(
        grid_specs, pooled.selectExpr(*other_keys, "bandwidth AS _pooled"), other_keys
    )
    bandwidths = bandwidths.selectExpr(
        *keys, "least(nullif(bandwidth, 0), _pooled) AS bandwidth"
    )
    return with_overall_rows(
        _slices(points, bandwidths, keys).select(points.columns), overall
    )


def _density_curves(
    values: DataFrame,
    grid_specs: DataFrame,
    keys: Sequence[str],
    grid_size: int,
    overall: str | None = None,
) -> DataFrame:
    """Compute a binned KDE by summing kernels over bins much narrower than the bandwidth.

    Binning introduces an error below 0.1% of the curve's peak, and makes the cost of evaluating
    the kernels independent of the row count.
    """
    grid_specs = grid_specs.selectExpr(
        *keys, "n", f"{_BANDWIDTH} AS bandwidth", "_start", "_step"
    )
    points = values.selectExpr(*keys, "value AS _centre", "1L AS _weight")
    if overall:
        grid_specs = materialize(grid_specs)
        points = _pool_kde_points(points, grid_specs, keys, overall)
    curves = materialize(grid_specs.where("bandwidth > 0"))
    binned_points = _slices(points, curves, keys)
    first_index = (
        f"floor(greatest((_centre - {KERNEL_CUTOFF} * bandwidth - _start) / _step, 0))"
    )
    last_index = f"ceil(least((_centre + {KERNEL_CUTOFF} * bandwidth - _start) / _step, {grid_size - 1}))"
    kernel = "exp(-pow((_start + _place * _step - _centre) / bandwidth, 2) / 2)"
    contributions = binned_points.selectExpr(
        "*", f"explode(sequence({first_index}, {last_index})) AS _place"
    ).selectExpr(*curves.columns, "_place", f"_weight * {kernel} AS _mass")
    baseline = curves.selectExpr(
        "*", f"explode(sequence(0L, {grid_size - 1})) AS _place", "0D AS _mass"
    )
    return (
        contributions.unionByName(baseline)
        .groupBy(*curves.columns, "_place")
        .agg(F.sum("_mass").alias("_mass"))
        .selectExpr(
            *keys,
            "int(_place + 1) AS grid_no",
            "_start + _place * _step AS grid_value",
            "n",
            "bandwidth",
            "_mass / (n * bandwidth * sqrt(2 * pi())) AS density",
        )
    )


def pairwise_histograms(
    df: DataFrame,
    cols: Sequence[str],
    bins: int = 20,
    by: Sequence[str] = (),
    against: str | None = None,
) -> DataFrame:
    """Compute 2D histograms of all rows, with ``n_rows`` per non-empty cell ``bin_x``, ``bin_y``.

    Covers every pair ``column_x``, ``column_y`` of ``cols``, or pairs each column with ``against``
    if given. Each axis spans its column's range within the group.
    """
    if against is None:
        pairs = list(combinations(range(len(cols)), 2))
    else:
        pairs, cols = [(i, len(cols)) for i in range(len(cols))], [*cols, against]
    col_indices = range(len(cols))
    ranges = df.groupBy(*by).agg(
        count("*").alias("_rows"),
        *(
            expr(f"coalesce(min({finite_sql(cols[i])}), 0) AS _low{i}")
            for i in col_indices
        ),
        *(
            expr(f"coalesce(max({finite_sql(cols[i])}), 0) AS _high{i}")
            for i in col_indices
        ),
    )
    axes = ranges.selectExpr(
        "*",
        *(
            f"IF(_low{i} < _high{i}, _high{i} - _low{i}, 1) AS _span{i}"
            for i in col_indices
        ),
    )
    count_fn = partial(_count_cells, pairs, bins)
    schema = "i int, j int, bin_x int, bin_y int, n_rows bigint"
    if by:
        positions = join_summary(df, axes, by).selectExpr(
            *by,
            *(
                f"try_divide({bins} * (double({quote(cols[i])}) - _low{i}), _span{i}) AS _at{i}"
                for i in col_indices
            ),
        )
        counts = reduce_chunks(
            positions, by, [f"_at{i}" for i in col_indices], count_fn, schema
        )
    else:
        # All rows share the same axes, so binning can be vectorised over each chunk.
        bounds = axes.first()
        lows, spans = (
            np.array([bounds[f"_{x}{i}"] for i in col_indices]) for x in ("low", "span")
        )

        def bin_and_count(values: np.ndarray) -> dict[str, np.ndarray]:
            positions = bins * (values - lows) / spans
            positions[np.isinf(positions)] = np.nan
            return count_fn(positions)

        counts = reduce_chunks(df, by, cols, bin_and_count, schema)
    return (
        counts.groupBy(*by, "i", "j", "bin_x", "bin_y")
        .agg(F.sum("n_rows").alias("n_rows"))
        .selectExpr(
            *by,
            f"{column_name_sql(cols, 'i')} AS column_x",
            f"{column_name_sql(cols, 'j')} AS column_y",
            "bin_x",
            "bin_y",
            "n_rows",
        )
    )


def scatter_grid(
    df: DataFrame, x: str, y: str, axes: DataFrame, bins: int, by: Sequence[str]
) -> DataFrame:
    """Count each group's rows per cell ``x_bin``, ``y_bin``, using shared :func:`scatter_axes`."""
    bin_exprs = [
        expr(
            f"{equal_width_bin_sql(quote(col), f'{axis}_lo', f'{axis}_hi', bins)} AS {axis}_bin"
        )
        for axis, col in zip("xy", (x, y))
    ]
    join_keys = [key for key in axes.columns if key in by]
    axis_cols = axes.drop(*by).columns
    return (
        join_summary(complete_cases(df, [x, y]), axes, join_keys)
        .groupBy(*by, *bin_exprs, *axis_cols)
        .agg(count("*").alias("n_rows"))
        .select(*by, "x_bin", "y_bin", "n_rows", *axis_cols)
    )


def scatter_axes(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Return each group's ``x_lo``, ``x_hi`` and ``x_median``, and the same for ``y``."""
    edges = quantile_edges(
        melt_numbered(df, by, [x, y]), "value", [0, 1, 0.5], [*by, "_column"]
    )
    agg_exprs = (
        f"max(quantiles[{i}]) FILTER (WHERE _column = {col_index}) AS {axis}_{stat}"
        for col_index, axis in enumerate("xy")
        for i, stat in enumerate(("lo", "hi", "median"))
    )
    return edges.groupBy(*by).agg(*map(expr, agg_exprs))


def _count_cells(
    pairs: Sequence[tuple[int, int]], bins: int, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Count rows per cell from their axis positions. NaNs go to an extra bin that is dropped."""
    size = bins + 1
    bin_indices = [
        np.fmin(axis.clip(max=bins - 1), bins).astype(np.intp) for axis in positions.T
    ]
    counts = [
        np.bincount(bin_indices[i] * size + bin_indices[j], minlength=size**2)
        for i, j in pairs
    ]
    grids = np.reshape(counts, (-1, size, size))[:, :bins, :bins]
    pair, x, y = grids.nonzero()
    i, j = np.reshape(pairs, (-1, 2))[pair].T
    return {"i": i, "j": j, "bin_x": x + 1, "bin_y": y + 1, "n_rows": grids[pair, x, y]}


def _with_fences(quartiles_df: DataFrame) -> DataFrame:
    offset = f"{WHISKER_IQRS}D * (q75 - q25)"
    return quartiles_df.selectExpr(
        "*", f"q25 - {offset} AS fence_low", f"q75 + {offset} AS fence_high"
    )
