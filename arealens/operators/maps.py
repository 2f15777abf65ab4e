"""Build tables for choropleth maps. Boundary geometries are opaque bytes, joined by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, lit

from arealens.functions.numeric import finite
from arealens.functions.sql import array_sql, quote
from arealens.operators.scaling import minmax
from arealens.runtime.lookups import SLOT, bucketed_join, materialize, salted_join


def profile_join_keys(
    boundaries: DataFrame,
    df: DataFrame,
    on: Sequence[str],
    measures: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Find duplicate join keys and measure ranges in one scan, without reading the geometry.

    Rows with non-null ``n_rows`` and ``n_outlines`` identify keys duplicated on either side. Taken
    over all rows, ``_ends`` gives each group's minimum and maximum of the ``measures``, counting
    only input rows that match a boundary.
    """
    group_cols = [key for key in by if key not in on]
    data_rows = df.select(
        *on, *group_cols, *map(finite, measures), lit(1).alias("n_rows")
    )
    boundary_keys = boundaries.select(*on, lit(1).alias("n_outlines"))
    combined = data_rows.unionByName(boundary_keys, allowMissingColumns=True).dropna(
        subset=list(on)
    )
    agg_specs = [
        (fn, f"_{fn}{i}", col)
        for fn in ("min", "max")
        for i, col in enumerate(measures)
    ]
    count_cols = "n_rows", "n_outlines"
    per_key = (
        combined.groupBy(*on, *group_cols)
        .agg(
            *(count(name).alias(name) for name in count_cols),
            *(expr(f"{fn}({quote(col)}) AS {name}") for fn, name, col in agg_specs),
        )
        .withColumns(
            {name: F.sum(name).over(Window.partitionBy(*on)) for name in count_cols}
        )
    )
    detail_cols = (name for name in (*on, *count_cols) if name not in by)
    duplicate_exprs = (
        expr(f"IF(greatest(n_rows, n_outlines) > 1, {x}, NULL) AS {x}")
        for x in detail_cols
    )

    def matched_bound_sql(bound_fn: str) -> str:
        fields = (
            f"{fn}({name}) FILTER (WHERE n_outlines > 0) AS {quote(col)}"
            for fn, name, col in agg_specs
            if fn == bound_fn
        )
        return f"struct({', '.join(fields)})"

    extremes = expr(f"{array_sql(map(matched_bound_sql, ('min', 'max')))} AS _ends")
    return materialize(per_key.groupBy(*by, *duplicate_exprs).agg(extremes))


def get_duplicate_keys(key_profile: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return each duplicate key from :func:`profile_join_keys` once, with its row counts."""
    return (
        key_profile.where("n_rows IS NOT NULL")
        .select(*on, "n_rows", "n_outlines")
        .distinct()
    )


def join_boundaries(
    boundaries: DataFrame,
    df: DataFrame,
    on: Sequence[str],
    key_profile: DataFrame | None = None,
) -> DataFrame:
    """Join each row to every boundary with the same key. Unmatched rows and null keys are dropped.

    A many-to-many key produces far more rows than it reads, which adaptive query execution cannot
    predict. The output size per key is therefore computed first, and hot keys are salted.
    Boundaries bucketed by ``on`` are not shuffled, except for those with hot keys.
    """
    df, boundaries = (side.dropna(subset=list(on)) for side in (df, boundaries))
    duplicate_keys = get_duplicate_keys(
        key_profile or profile_join_keys(boundaries, df, on), on
    )
    output_sizes = duplicate_keys.selectExpr(
        *on, "double(n_rows) * n_outlines AS _load"
    )
    row_hash = f"xxhash64({', '.join(map(quote, df.columns))})"
    join_fn = bucketed_join if SLOT in boundaries.columns else salted_join
    return join_fn(df, boundaries, on, output_sizes, spread_by=row_hash)


def map_layer(
    boundaries: DataFrame,
    df: DataFrame,
    on: Sequence[str],
    scaled_cols: Mapping[str, str],
    by: Sequence[str] = (),
    key_profile: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`join_boundaries` and add 0-1 colour scales over each group's matched rows.

    ``scaled_cols`` maps each measure to its min-max scaled output column. The minimum and maximum
    come from :func:`profile_join_keys`, so the geometry is read only once.
    """
    key_profile = key_profile or profile_join_keys(
        boundaries, df, on, list(scaled_cols), by
    )
    extremes = key_profile.select(*by, inline("_ends"))
    return minmax(
        join_boundaries(boundaries, df, on, key_profile), scaled_cols, by, over=extremes
    )
