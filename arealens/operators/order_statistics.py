"""Exact quantiles and order statistics for groups of any size.

Spark's ``percentile`` keeps every value of a group in one task, and sorting shuffles every row.
This module instead counts values in narrow ranges, called slices. Cumulative counts identify the
slices that contain the target positions, and only those are subdivided. Each pass is a scan with a
map-side aggregate. A typical group needs two passes for up to a million rows, three for a hundred
million and four for a trillion. Heavily tied values cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from arealens.functions.numeric import finite, is_finite_sql
from arealens.functions.sql import array_sql, group_hash_sql, quote
from arealens.operators.reshape import roll_up
from arealens.runtime.lookups import join_summary, materialize

# Slices are split into equal-width buckets until they have at most this many rows, then by value.
MAX_EXACT_ROWS = 65_536
# Initial slices hold a large share of all rows, so a coarse first split keeps the shuffle small.
FIRST_PARTS = 128
REFINEMENT_BUCKETS = 16_384
MIN_ROWS_PER_BUCKET = 256
# The rank error of an approximate quantile is at most the group size divided by this number.
SKETCH_ACCURACY = 10_000

# Initial slices come from rounding values to five significant bits with Veltkamp splitting. This
# needs no prior knowledge of the value range and yields at most 16 slices per power of two.
_CLAMPED = "greatest(least(_key0, 1e290), -1e290)"
_SPLIT = f"({_CLAMPED} * {2**48 + 1}D)"
_LEADING_BITS = f"{_SPLIT} - ({_SPLIT} - {_CLAMPED})"


def order_statistics(
    df: DataFrame,
    col: str,
    positions: Sequence[str],
    by: Sequence[str] = (),
    id_col: str | None = None,
    overall: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Find the rows at the given positions when each group is sorted by ``col``, then ``id_col``.

    ``positions`` are zero-based SQL expressions in terms of the group size ``n``. The result has
    ``by``, ``n`` and ``picks``, which holds one struct per position with ``value`` and, if
    ``id_col`` is set, ``id``. Missing values are skipped, and groups without values are omitted.
    ``overall`` names a grouping key to also roll up in the same passes; it is null in the rollup
    rows. ``weight`` names a column of positive integer frequency weights.
    """
    sort_keys = [f"double({quote(col)})"] + ([quote(id_col)] if id_col else [])
    key_indices = range(len(sort_keys))
    values = df.where(is_finite_sql(col)).selectExpr(
        *map(quote, by),
        *(f"coalesce({sort_keys[i]}, 0) AS _key{i}" for i in key_indices),
        f"{_LEADING_BITS} AS _leading",
        f"coalesce(bigint({quote(weight) if weight else 1}), 0) AS _weight",
    )
    # Hash the group and initial slice into one join key, so joins in later passes are cheap.
    slice_key = _slice_sql(by, overall)
    if overall:
        rollup_key = _slice_sql([key for key in by if key != overall])
        slice_key = f"explode(array(IF({quote(overall)} IS NULL, NULL, {slice_key}), {rollup_key}))"
    rows = values.selectExpr("*", f"{slice_key} AS _slice")
    contains_target = " OR ".join(
        f"_start <= {position} AND {position} < _end"
        for position in sorted(set(positions))
    )
    is_splittable = " OR ".join(f"_low{i} < _high{i}" for i in key_indices)

    initial_slices = _build_initial_slices(values, by, key_indices, overall)
    slices = materialize(initial_slices.where(contains_target))
    max_buckets = FIRST_PARTS
    while slices.where(f"({is_splittable}) AND _end - _start > {MAX_EXACT_ROWS}").take(
        1
    ):
        refined = _refine_slices(
            rows,
            slices,
            by,
            key_indices,
            _equal_width_bucket_sql(key_indices, max_buckets),
        )
        slices = materialize(refined.where(contains_target))
        max_buckets = REFINEMENT_BUCKETS
    value_hash = f"xxhash64({', '.join(f'_key{i}' for i in key_indices)})"
    slices = _refine_slices(rows, slices, by, key_indices, value_hash).where(
        contains_target
    )

    pick_struct = "named_struct('value', _low0" + (", 'id', _low1)" if id_col else ")")
    candidates = f"collect_list(struct(_start, _end, {pick_struct} AS pick))"
    lookup = f"filter({candidates}, slice -> slice._start <= place AND place < slice._end)[0].pick"
    picks = F.expr(f"transform({array_sql(positions)}, place -> {lookup}) AS picks")
    return slices.groupBy(*by, "n").agg(picks)


def quantile_position(probability: float | Fraction, above: bool = False) -> str:
    """Build exact integer SQL for a quantile's position, rounded down (or up if ``above``)."""
    numerator, denominator = _to_integer_ratio(probability)
    return f"((n - 1) * {numerator} + {(denominator - 1) * above}) div {denominator}"


def quantile_edges(
    df: DataFrame,
    col: str,
    probs: Sequence[float | Fraction],
    by: Sequence[str] = (),
    exact: bool = True,
    overall: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return ``by``, the value count ``n`` and the ``quantiles`` array for each group.

    Exact quantiles are linearly interpolated at position p(n - 1). With ``exact=False`` they are
    observed values, approximated in a single pass. Only exact quantiles support an ``overall``
    rollup or a frequency ``weight``.
    """
    if not exact:
        if overall:
            raise ValueError(
                "For estimates that are pooled too, use sketches.approx_quantiles()."
            )
        if weight:
            raise ValueError("Only exact quantiles take a weight.")
        levels = [float(probability) for probability in probs]
        estimates = percentile_approx(quote(col), levels, SKETCH_ACCURACY).alias(
            "quantiles"
        )
        n_values = count(quote(col)).alias("n")
        return (
            df.select(*by, finite(col))
            .groupBy(*by)
            .agg(n_values, estimates)
            .where("n > 0")
        )

    positions, interpolated = [], []
    for probability in probs:
        numerator, denominator = _to_integer_ratio(probability)
        remainder = f"pmod((n - 1) * {numerator}, {denominator})"
        low, high = (f"picks[{len(positions) + offset}].value" for offset in (0, 1))
        positions += [
            quantile_position(probability),
            quantile_position(probability, above=True),
        ]
        interpolated.append(
            f"IF(2 * {remainder} = {denominator}, {low} / 2 + {high} / 2, "
            f"{low} + ({high} - {low}) * {remainder} / {denominator})"
        )
    return order_statistics(
        df, col, positions, by, overall=overall, weight=weight
    ).selectExpr("* EXCEPT (picks)", f"{array_sql(interpolated)} AS quantiles")


def _to_integer_ratio(probability: float | Fraction) -> tuple[int, int]:
    if not 0 <= probability <= 1:
        raise ValueError(f"A probability lies between 0 and 1, unlike {probability}.")
    return Fraction(probability).limit_denominator(10**6).as_integer_ratio()


def _size_and_bounds_aggs(key_indices: range) -> list:
    bounds = [f"min(_key{i}) AS _low{i}" for i in key_indices]
    bounds += [f"max(_key{i}) AS _high{i}" for i in key_indices]
    return [F.expr(expr) for expr in ["sum(_weight) AS _size", *bounds]]


def _slice_sql(by: Sequence[str], overall: str | None = None) -> str:
    """Build the slice join key. Hashing skips nulls, so a null ``overall`` gives the rollup key."""
    trailing_keys = [quote(overall)] if overall else []
    return group_hash_sql(
        [key for key in by if key != overall], "_leading", *trailing_keys
    )


def _build_initial_slices(
    values: DataFrame, by: Sequence[str], key_indices: range, overall: str | None
) -> DataFrame:
    counts = values.groupBy(*by, "_leading").agg(*_size_and_bounds_aggs(key_indices))
    if overall:
        bounds = [f"min(_low{i}) AS _low{i}" for i in key_indices]
        bounds += [f"max(_high{i}) AS _high{i}" for i in key_indices]
        rollup_aggs = map(F.expr, ["sum(_size) AS _size", *bounds])
        counts = roll_up(counts, [*by, "_leading"], overall, *rollup_aggs)
    window = Window.partitionBy(*by)
    totals = {
        "_end": F.sum("_size").over(window.orderBy("_low0")),
        "n": F.sum("_size").over(window),
    }
    return counts.withColumns(
        totals | {"_slice": F.expr(_slice_sql(by, overall))}
    ).selectExpr("* EXCEPT (_size, _leading)", "_end - _size AS _start")


def _equal_width_bucket_sql(key_indices: range, max_buckets: int) -> str:
    """Build SQL for a row's bucket within its slice, using the first non-constant sort key."""
    n_buckets = f"least({max_buckets}, (_end - _start) div {MIN_ROWS_PER_BUCKET} + 16)"
    fraction_cases = " ".join(
        f"WHEN _low{i} < _high{i} "
        f"THEN try_divide(double(_key{i}) - _low{i}, double(_high{i}) - _low{i})"
        for i in key_indices
    )
    return f"coalesce(floor({n_buckets} * CASE {fraction_cases} END), 0)"


def _refine_slices(
    rows: DataFrame, slices: DataFrame, by: Sequence[str], key_indices: range, part: str
) -> DataFrame:
    window = Window.partitionBy(*by, "_start").orderBy(
        *(f"_low{i}" for i in key_indices)
    )
    return (
        join_summary(rows.drop(*by), slices, ["_slice"])
        .where(
            " AND ".join(
                f"_low{i} <= _key{i} AND _key{i} <= _high{i}" for i in key_indices
            )
        )
        .groupBy(*by, "_slice", "n", "_start", F.expr(f"{part} AS _part"))
        .agg(*_size_and_bounds_aggs(key_indices))
        .withColumn("_end", F.col("_start") + F.sum("_size").over(window))
        .selectExpr("* EXCEPT (_start, _size, _part)", "_end - _size AS _start")
    )
