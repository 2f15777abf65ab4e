"""Aggregation of points into a bounded number of weighted grid cells.

Every point contributes, and the cells are independent of row order and partitioning. The grid is
uniform in asinh space, so cells are narrow where z-scores are dense and wide in the tails.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arealens.functions.sql import array_sql, quote
from arealens.runtime.expressions import with_pushdown_barrier
from arealens.runtime.lookups import join_summary, materialize

# Cell budget per group. Larger groups occupy more of the sparse outer cells, so their budget
# grows with the fourth root of their size, up to the maximum.
MIN_CELLS = 8_192
MAX_CELLS = 65_536
# The fine grid gets one cell budget per this many rows in a group, up to the maximum.
ROWS_PER_CELL_BUDGET = 16_384
MAX_CELL_BUDGETS = 4

# Width 0 gives each distinct point its own cell, and the last width puts all points in one.
_CELL_WIDTHS = (
    0,
    2**-20,
    2**-13,
    2**-9,
    2**-6,
    2**-4,
    0.125,
    0.25,
    0.35,
    0.5,
    0.7,
    1,
    2,
    4,
    2_000,
)


def grid_widths(
    points: DataFrame, features: Sequence[str], by: Sequence[str], budget_scale: int = 1
) -> DataFrame:
    """Find each group's smallest cell ``width`` that fits ``budget_scale`` times its cell budget.

    ``fine_width`` is the cell width of the fine grid, which differs only for large groups.
    Occupied cell counts are estimated by sampling the lowest 1/64 of the hash range.
    """
    widths = array_sql(f"{width!r}D" for width in _CELL_WIDTHS)
    hashed = (
        _with_companded_axes(points, features)
        .selectExpr("*", f"explode({widths}) AS width")
        .selectExpr(*by, "width", f"{_cell_hash_sql(features)} AS cell")
    )
    budget = f"least({MAX_CELLS}, {MIN_CELLS} * greatest(1, pow(max(n) / 2e4, 0.25D)))"
    fine_scale = (
        f"least({MAX_CELL_BUDGETS}, greatest(1, max(n) / {ROWS_PER_CELL_BUDGET}))"
    )

    def min_width_sql(max_cells: str) -> str:
        # Exact coordinates carry rounding noise, so their count must never decide a borderline case.
        over_budget = f"grid.cells * IF(grid.width = 0, 2, 1) > {max_cells}"
        too_fine = f"array_max(filter(collect_list(struct(width, cells)), grid -> {over_budget}).width)"
        allowed = f"filter({widths}, candidate -> candidate > coalesce({too_fine}, -1))"
        return f"coalesce(array_min({allowed}), {_CELL_WIDTHS[-1]})"

    return materialize(
        with_pushdown_barrier(hashed, "cell")
        .where(f"cell >>> 58 = 0 OR width = {_CELL_WIDTHS[-1]}")
        .groupBy(*by, "width")
        .agg(
            expr("count(*) AS n"),
            expr("64 * approx_count_distinct(cell, 0.1D) AS cells"),
        )
        .groupBy(*by)
        .agg(
            expr(min_width_sql(f"{budget_scale} * {budget}")).alias("width"),
            expr(
                min_width_sql(f"greatest({budget_scale}, {fine_scale}) * {budget}")
            ).alias("fine_width"),
        )
    )


def grid_cells(
    points: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    widths: DataFrame,
    width_col: str = "width",
) -> DataFrame:
    """Aggregate points by ``keys`` and grid cell. Read the result with :func:`read_cells`."""
    # Plain sums keep the partial aggregates small, and are precise enough for z-scores.
    centroid = [f"sum({quote(name)}) / count(*)" for name in features]
    mean_square = (
        f"sum({' + '.join(f'pow({quote(name)}, 2)' for name in features)}) / count(*)"
    )
    variance = " - ".join([mean_square, *(f"pow({mean}, 2)" for mean in centroid)])
    by = [key for key in widths.columns if key not in ("width", "fine_width")]
    cell_keys = (
        f"{width_col} = 0 AS exact",
        f"{_cell_hash_sql(features, width_col)} AS cell",
    )
    return (
        join_summary(
            _with_companded_axes(points.select(*keys, *features), features), widths, by
        )
        .groupBy(*keys, *map(expr, cell_keys))
        .agg(
            expr("count(*) AS weight"),
            expr(f"greatest({variance}, 0) AS variance"),
            *(expr(f"{mean} AS centroid{i}") for i, mean in enumerate(centroid)),
        )
        .selectExpr("* EXCEPT (cell, variance)", "IF(exact, 0, variance) AS variance")
    )


def read_cells(
    cells: pa.Table, decimals: int | None = 10
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return one group's cells, centroids and weights, sorted by centroid.

    Rounding the centroids to ``decimals`` makes their values and sort order reproducible.
    """
    centroid_cols = [name for name in cells.column_names if name.startswith("centroid")]
    centroids = np.column_stack([cells[name].to_numpy() for name in centroid_cols])
    centroids = centroids if decimals is None else centroids.round(decimals)
    order = np.lexsort(centroids.T[::-1])
    return (
        cells.take(order),
        centroids[order],
        cells["weight"].to_numpy()[order].astype(float),
    )


def _with_companded_axes(points: DataFrame, features: Sequence[str]) -> DataFrame:
    axis_exprs = (
        f"signum({quote(name)}) * asinh(abs({quote(name)})) AS _axis{i}"
        for i, name in enumerate(features)
    )
    return with_pushdown_barrier(
        points.selectExpr("*", *axis_exprs),
        *(f"_axis{i}" for i in range(len(features))),
    )


def _cell_hash_sql(features: Sequence[str], width_col: str = "width") -> str:
    exact_coords = ", ".join(map(quote, features))
    grid_coords = ", ".join(
        f"floor(_axis{i} / {width_col} + 0.5D)" for i in range(len(features))
    )
    return f"IF({width_col} = 0, xxhash64({exact_coords}), xxhash64({grid_coords}))"
