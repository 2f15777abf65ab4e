"""Linear model diagnostics: collinearity, normality and serial correlation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, try_divide

from arealens.functions.distributions import normal_quantile
from arealens.functions.sql import quote
from arealens.operators.cleaning import complete_cases
from arealens.operators.ranking import rank_first
from arealens.operators.regression.linear import LinearModel, predict
from arealens.operators.regression.moments import (
    CellMoments,
    Moments,
    cell_moments,
    least_squares,
    pool_moments_by_cell,
)
from arealens.runtime.lookups import join_summary
from arealens.runtime.tasks import apply_to_groups

# ID bits dropped at each aggregation level. IDs are unique, so this bounds window partition size.
_ID_BITS_PER_LEVEL = (18, 23, 23)

# Z-scores of the sample skewness (D'Agostino, 1970) and kurtosis (Anscombe and Glynn, 1983).
_NORMALITY_TEST_EXPRS = (
    "double(n) AS m",
    "skewness * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS skew_ratio",
    "36 * (m - 7) * (m * m + 2 * m - 5) / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) AS skew_excess",
    "2 * skew_excess / (sqrt(4 + 2 * skew_excess) + 2) AS skew_shape",
    "asinh(skew_ratio * sqrt(skew_shape / 2)) / sqrt(log1p(skew_shape) / 2) AS skew_z",
    "24 * m * (m - 2) * (m - 3) / ((m + 1) * (m + 1) * (m + 3) * (m + 5)) AS kurt_variance",
    "(kurtosis - 3 * (m - 1) / (m + 1)) / sqrt(kurt_variance) AS kurt_ratio",
    """6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))
        * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS kurt_skew""",
    "6 + 8 / kurt_skew * (2 / kurt_skew + sqrt(1 + 4 / (kurt_skew * kurt_skew))) AS kurt_dof",
    "cbrt(try_divide(1 - 2 / kurt_dof, 1 + kurt_ratio * sqrt(2 / (kurt_dof - 4)))) AS kurt_root",
    "(1 - 2 / (9 * kurt_dof) - kurt_root) / sqrt(2 / (9 * kurt_dof)) AS kurt_z",
)
_MIN_OMNIBUS_ROWS = 8


def vif(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), min_n: int = 1
) -> DataFrame:
    """Compute the variance inflation factor of each ``feature``, using complete cases.

    ``vif`` comes from a fit without an intercept, ``vif_centered`` from the standard fit with one.
    Each is null when its fit has a zero residual sum of squares.
    """
    return vif_of_cells(cell_moments(df, cols, by), cols, by, min_n)


def vif_of_cells(
    cells: CellMoments, cols: Sequence[str], by: Sequence[str] = (), min_n: int = 1
) -> DataFrame:
    """Compute :func:`vif` from cell moments whose grouping keys include ``by``."""
    solve = partial(_compute_vifs, list(cols), cells.places(cols), min_n)
    return apply_to_groups(
        cells.table, by, solve, "feature string, vif double, vif_centered double"
    )


def qq_points(df: DataFrame, model: LinearModel, id_col: str) -> DataFrame:
    """Return each row's ``fitted``, ``residual`` and ``rank_no`` with its normal QQ plot
    coordinates, ``sample_quantile`` and ``normal_quantile``.
    """
    residuals_df = predict(df, model).select(*model.keys, id_col, "fitted", "residual")
    scale_df = model.table.selectExpr(*model.keys, "sqrt(rss / n) AS _sd")
    return join_summary(
        rank_first(residuals_df, "residual", id_col, model.keys), scale_df, model.keys
    ).select(
        *residuals_df.columns,
        "rank_no",
        try_divide("residual", "_sd").alias("sample_quantile"),
        normal_quantile("rank_no", "n + 1 - rank_no").alias("normal_quantile"),
    )


def residual_tests(df: DataFrame, model: LinearModel, id_col: str) -> DataFrame:
    """Compute each model's ``skewness``, ``kurtosis``, Jarque-Bera and omnibus normality tests,
    ``durbin_watson`` (ordered by ``id_col``) and design ``condition_number``.
    """
    keys = model.keys
    sums_df = _residual_sums(
        complete_cases(predict(df, model), ["residual"]), id_col, keys
    )
    fits_df = model.table.select(*keys, "n", "rss", "condition_number")
    stats_df = join_summary(sums_df, fits_df, keys).selectExpr(
        *keys,
        "n AS n_rows",
        f"IF(n >= {_MIN_OMNIBUS_ROWS}, n, NULL) AS n",
        "nullif(power2 * int(rss > 0), 0) / n_rows AS variance",
        "power3 / n_rows / pow(variance, 1.5D) AS skewness",
        "power4 / n_rows / pow(variance, 2) AS kurtosis",
        "steps / n_rows / variance AS durbin_watson",
        "condition_number",
    )
    return stats_df.selectExpr("*", *_NORMALITY_TEST_EXPRS).selectExpr(
        *keys,
        "n_rows AS n",
        "skewness",
        "kurtosis",
        "n_rows / 6 * (pow(skewness, 2) + pow(kurtosis - 3, 2) / 4) AS jarque_bera",
        "exp(-jarque_bera / 2) AS jb_pvalue",
        "skew_z * skew_z + kurt_z * kurt_z AS omnibus",
        "exp(-omnibus / 2) AS omnibus_pvalue",
        "durbin_watson",
        "condition_number",
    )


def _residual_sums(
    residuals_df: DataFrame, id_col: str, by: Sequence[str]
) -> DataFrame:
    """Sum the powers of the residuals and their squared successive differences (``steps``).

    Uses a tree aggregation over blocks of adjacent IDs. Merging two blocks needs only their sums
    and their first and last residuals, so no task has to sort an entire group.
    """
    powers = (2, 3, 4)
    blocks_df = residuals_df.selectExpr(
        *by,
        f"bigint({quote(id_col)}) ^ {-(2**63)}L AS block",
        "residual AS head",
        "residual AS tail",
        "0D AS steps",
        *(f"{' * '.join(['residual'] * power)} AS power{power}" for power in powers),
    )
    for bits in _ID_BITS_PER_LEVEL:
        previous_tail = lag("tail").over(
            Window.partitionBy(*by, "block").orderBy("place")
        )
        blocks_df = (
            blocks_df.selectExpr(
                "* EXCEPT (block)",
                f"block & {2**bits - 1} AS place",
                f"shiftrightunsigned(block, {bits}) AS block",
            )
            .withColumn("previous", previous_tail)
            .groupBy(*by, "block")
            .agg(
                expr("min_by(head, place) AS head"),
                expr("max_by(tail, place) AS tail"),
                expr("sum(steps + coalesce(pow(head - previous, 2), 0)) AS steps"),
                *(expr(f"sum(power{power}) AS power{power}") for power in powers),
            )
        )
    return blocks_df.drop("block", "head", "tail")


def _compute_vifs(
    cols: list[str], places: list[int], min_n: int, rows: pa.Table
) -> Iterator[dict]:
    moments = pool_moments_by_cell(rows)[()].select(places)
    if moments.n < min_n:
        return
    for i, feature in enumerate(cols):
        reordered = moments.select([*range(i), *range(i + 1, len(cols)), i])
        yield {
            "feature": feature,
            "vif": _vif_from_moments(reordered.about_zero()),
            "vif_centered": _vif_from_moments(reordered),
        }


def _vif_from_moments(moments: Moments) -> float | None:
    fit = least_squares(moments)
    return (fit.ess + fit.rss) / fit.rss if fit.rss else None
