"""Hypothesis tests for differences between the labels of a categorical column.

A single aggregation computes the count, mean and sum of squares per label and outcome.
Every test is derived from those moments.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least, when

from arealens.functions.distributions import f_upper_tail, t_two_sided_p_value
from arealens.functions.labels import significance_stars
from arealens.functions.numeric import finite, variance_sql
from arealens.functions.sql import array_sql, quote
from arealens.operators.reshape import doubles_sql, restore_column_names
from arealens.runtime.lookups import join_summary, materialize, get_table_size

# Pairwise tests need a categorical column. Columns with higher cardinality are rejected.
MAX_LABELS = 1_000
TOO_FEW_OBSERVATIONS = "too few obs"

# Outcomes are batched to share one group key lookup, keeping the aggregate small enough to compile.
_OUTCOMES_PER_BAND = 6


def group_moments(
    df: DataFrame, group: str, outcomes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute moments per ``outcome`` and ``label``.

    Returns ``n_rows``, the value count ``n``, ``mean`` and the centred sum of ``squares``.
    """
    batches = array_sql(map(doubles_sql, batched(outcomes, _OUTCOMES_PER_BAND)))
    value_cols = [
        f"_value{i}" for i in range(min(len(outcomes), _OUTCOMES_PER_BAND) or 1)
    ]
    moments_expr = array_sql(
        f"""named_struct(
            'n', count({col}),
            'mean', IF(min({col}) = max({col}), min({col}), avg({col})),
            'squares', count({col}) * {variance_sql(col, ddof=0)})"""
        for col in value_cols
    )
    keys = list(map(quote, by))
    moments = (
        df.where(f"{quote(group)} IS NOT NULL")
        .selectExpr(
            *keys,
            f"{quote(group)} AS label",
            f"posexplode(CAST({batches} AS ARRAY<ARRAY<DOUBLE>>)) AS (_band, _values)",
        )
        .selectExpr(
            "*", *(f"get(_values, {i}) AS {col}" for i, col in enumerate(value_cols))
        )
        .select(*keys, "label", "_band", *map(finite, value_cols))
        .groupBy(*keys, "label", "_band")
        .agg(expr("count(*) AS n_rows"), expr(f"{moments_expr} AS _figures"))
        .selectExpr("*", "posexplode(_figures) AS (_place, _moments)")
        .withColumn("_column", expr(f"_band * {_OUTCOMES_PER_BAND} + _place"))
        .where(f"_column < {len(outcomes)}")
        .select(*keys, "_column", "label", "n_rows", "_moments.*")
    )
    return restore_column_names(moments, outcomes, "outcome")


def variance_components(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`group_moments` to each ``outcome``'s ``n``, ``n_groups``, ``grand_mean``,
    ``between_squares`` and ``within_squares``. Supports any number of labels.
    """
    keys = [*by, "outcome"]
    moments = materialize(moments)
    grand_means = moments.groupBy(*keys).agg(
        expr("try_divide(sum(n * mean), sum(n)) AS grand_mean")
    )
    between_squares = "sum(n * pow(mean - grand_mean, 2)) * int(min(mean) < max(mean))"
    return (
        join_summary(moments, grand_means, keys)
        .groupBy(*keys, "grand_mean")
        .agg(
            expr("sum(n) AS n"),
            expr("int(count(mean)) AS n_groups"),
            expr(f"{between_squares} AS between_squares"),
            expr("sum(squares) AS within_squares"),
        )
    )


def anova(
    df: DataFrame, group: str, outcomes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run a one-way ANOVA, returning ``n``, ``n_groups``, ``f_stat``, ``p_value`` and ``sig``.

    The test is undefined with fewer than two labels or zero within-label variance.
    """
    return anova_from_moments(group_moments(df, group, outcomes, by), by)


def anova_from_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`anova` from the output of :func:`group_moments`."""
    f_stat = (
        "try_divide(between_squares * (n - n_groups), within_squares * (n_groups - 1))"
    )
    return (
        variance_components(moments, by)
        .selectExpr(*by, "outcome", "n", "n_groups", f"{f_stat} AS f_stat")
        .withColumn("p_value", f_upper_tail("f_stat", "n_groups - 1", "n - n_groups"))
        .withColumn("sig", significance_stars("p_value"))
    )


def pairwise_student(
    df: DataFrame, group: str, outcome: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Student's pooled-variance t-test per pair of labels, including labels with no values."""
    return pairwise_student_from_moments(group_moments(df, group, [outcome], by), by)


def pairwise_student_from_moments(
    moments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`pairwise_student` from the :func:`group_moments` of one outcome."""
    pairs = group_pairs(moments, [*by, "outcome"])
    tests = _t_tests(pairs, by, equal_var=True, min_n=1)
    return tests.withColumn("sig", significance_stars("p_value")).drop("outcome")


def pairwise_welch(
    df: DataFrame, group: str, outcome: str, by: Sequence[str] = (), **options
) -> DataFrame:
    """Run Welch's unequal-variance t-test for one outcome; see :func:`pairwise_t_tests`."""
    return pairwise_t_tests(df, group, [outcome], by, **options).drop("outcome")


def pairwise_t_tests(
    df: DataFrame,
    group: str,
    outcomes: Sequence[str],
    by: Sequence[str] = (),
    equal_var: bool = False,
    adjust: bool = False,
    min_n: int = 2,
) -> DataFrame:
    """Run two-sided t-tests for each outcome and pair of labels with values, in a single scan.

    If either label has fewer than ``min_n`` values, the pair is kept with null statistics. With
    ``adjust``, :func:`bonferroni` is applied per outcome and ``sig`` is based on ``adj_p``.
    """
    family_keys = [*by, "outcome"]
    pairs = group_pairs(
        group_moments(df, group, outcomes, by).where("n > 0"), family_keys
    )
    tests = _t_tests(pairs, by, equal_var, min_n)
    tests = bonferroni(tests, family_keys) if adjust else tests
    too_few = when(least("n1", "n2") < min_n, TOO_FEW_OBSERVATIONS)
    return tests.withColumn(
        "sig", too_few.otherwise(significance_stars("adj_p" if adjust else "p_value"))
    )


def bonferroni(tests: DataFrame, family_keys: Sequence[str]) -> DataFrame:
    """Add the Bonferroni-adjusted ``adj_p``. Skipped tests count towards the family size."""
    adjusted = F.col("p_value") * count("*").over(Window.partitionBy(*family_keys))
    return tests.withColumn("adj_p", when(adjusted > 1, 1.0).otherwise(adjusted))


def group_pairs(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each unordered pair of labels in :func:`group_moments` as structs ``a`` < ``b``.

    Raises ValueError if a group exceeds ``MAX_LABELS``, before any task collects its labels.
    """
    moments = materialize(moments)
    oversized_groups = (
        moments.groupBy(*by).agg(count("*").alias("_n")).where(f"_n > {MAX_LABELS}")
    )
    if get_table_size(moments).rows > MAX_LABELS and not oversized_groups.isEmpty():
        raise ValueError(
            f"Pairwise tests need a category of at most {MAX_LABELS} labels."
        )
    return (
        moments.groupBy(*by)
        .agg(
            expr("sort_array(collect_list(struct(label, n, mean, squares))) AS labels")
        )
        .selectExpr("*", "posexplode(labels) AS (place, a)")
        .selectExpr(*by, "a", "explode(slice(labels, place + 2, size(labels))) AS b")
    )


def _t_tests(
    pairs: DataFrame, by: Sequence[str], equal_var: bool, min_n: int
) -> DataFrame:
    if equal_var:
        dof = "a.n + b.n - 2"
        variance = f"try_divide((a.squares + b.squares) * (a.n + b.n), double({dof}) * a.n * b.n)"
    else:
        u, v = (
            f"try_divide({side}.squares, double({side}.n) * ({side}.n - 1))"
            for side in "ab"
        )
        variance = f"{u} + {v}"
        dof_denominator = (
            f"try_divide(pow({u}, 2), a.n - 1) + try_divide(pow({v}, 2), b.n - 1)"
        )
        dof = f"try_divide(pow({variance}, 2), {dof_denominator})"
    return (
        pairs.selectExpr(
            *by,
            "outcome",
            "a.label AS group_1",
            "b.label AS group_2",
            "a.n AS n1",
            "b.n AS n2",
            f"IF(least(a.n, b.n) >= {min_n}, a.mean - b.mean, NULL) AS mean_diff",
            f"try_divide(mean_diff, sqrt({variance})) AS t_stat",
            f"{dof} AS dof",
        )
        .withColumn("p_value", t_two_sided_p_value("t_stat", "dof"))
        .drop("dof")
    )
