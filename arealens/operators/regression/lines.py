"""Simple linear regression of one response on each of several predictors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from arealens.functions.distributions import t_two_sided_p_value
from arealens.functions.numeric import finite_sql, variance_sql
from arealens.operators.correlation import pearson_sql
from arealens.operators.reshape import melt


def simple_regression(
    df: DataFrame,
    y: str,
    predictors: Sequence[str],
    by: Sequence[str] = (),
    min_n: int = 2,
) -> DataFrame:
    """Fit a simple linear regression per group and ``predictor`` on pairwise-complete rows.

    Returns ``n``, ``slope``, ``intercept``, ``r``, ``r2``, ``slope_std_err``, ``p_value`` and the
    predictor range, ``x_min`` and ``x_max``. The fit is null for a constant predictor, and the
    correlation is null for a constant response. Uses a single aggregation, so it also works on
    streaming DataFrames.
    """
    keys = [*by, "predictor"]
    x_variance = variance_sql("value", ddof=0)
    y_variance = variance_sql("_y", ddof=0)
    agg_exprs = [
        "count(*) AS n",
        "avg(value) AS x_mean",
        "avg(_y) AS y_mean",
        f"sqrt(try_divide({y_variance}, {x_variance})) AS sd_ratio",
        f"{pearson_sql('covar_pop(value, _y)', x_variance, y_variance)} AS r",
        "min(value) AS x_min",
        "max(value) AS x_max",
    ]
    fits_df = (
        melt(
            df.withColumn("_y", expr(finite_sql(y))),
            [*by, "_y"],
            predictors,
            name="predictor",
        )
        .where("value IS NOT NULL AND _y IS NOT NULL")
        .groupBy(*keys)
        .agg(*map(expr, agg_exprs))
        .where(f"n >= {min_n}")
        .selectExpr(
            *keys,
            "n",
            "coalesce(r, 0) * sd_ratio AS slope",
            "y_mean - slope * x_mean AS intercept",
            "r",
            "r * r AS r2",
            "sd_ratio * sqrt(try_divide(1 - coalesce(r2, 0), n - 2)) AS slope_std_err",
            "x_min",
            "x_max",
        )
    )
    p_value = when(expr("r2 = 1 AND n > 2"), 0.0).otherwise(
        t_two_sided_p_value("try_divide(slope, slope_std_err)", "n - 2")
    )
    return fits_df.withColumn("p_value", p_value).selectExpr(
        "* EXCEPT (x_min, x_max)", "x_min", "x_max"
    )
