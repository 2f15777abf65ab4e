"""Generate a data profiling report as a set of DataFrames rather than a rendered page."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, expr, greatest, least, lit

from arealens.operators.associations import associations, rank_associations
from arealens.operators.cleaning import columns_of_type
from arealens.operators.distributions import histogram, pairwise_histograms
from arealens.operators.missingness import missing_corr, missing_summary
from arealens.operators.profiling import describe_all, repeated_rows, value_frequencies
from arealens.operators.ranking import top_k
from arealens.operators.reshape import doubles_sql, column_name_sql, union_tagged
from arealens.operators.summaries import quartiles
from arealens.runtime.lookups import materialize
from arealens.runtime.storage import stage
from arealens.runtime.tasks import once

VALUES_LISTED = 10
HISTOGRAM_BINS = 50
INTERACTION_BINS = 10
HIGH_ASSOCIATION_THRESHOLD = 0.9

# Alert name -> (condition, metric to report), evaluated on each row of the variables table.
ALERTS = {
    "empty": ("n = 0", "missing_rate"),
    "missing": ("n > 0 AND missing_rate > 0.01", "missing_rate"),
    "constant": ("n_unique = 1", "n"),
    "unique": ("n > 1 AND n_unique = n", "n_unique"),
    "high_cardinality": ("data_type = 'string' AND n_unique > 50", "n_unique"),
    "imbalance": ("n_unique > 1 AND top_freq > 0.9 * n", "top_freq / n"),
    "zeros": ("n_zeros > 0.01 * n", "n_zeros / n"),
    "infinite": ("n_infinite > 0", "n_infinite"),
    "skewed": ("abs(skewness) > 20", "skewness"),
}

_NUMERIC_VALUE_SQL = "coalesce(number, try_cast(text AS DOUBLE))"


def profile(
    df: DataFrame, ids: Sequence[str] = (), minimal: bool = False
) -> dict[str, Callable[[], DataFrame]]:
    """Return lazily computed profile tables, keyed by name, for ``sinks.write_bundle``.

    The tables cover variables, alerts, frequent and extreme values, histograms and missing values.
    Unless ``minimal`` is set, they also include linear and rank associations, interactions,
    nullity correlations and duplicate rows.
    ``ids`` are treated as keys rather than measures, and the first one is the row identifier.
    """
    measures = columns_of_type(df, "number", exclude=ids)
    get_frequencies = once(lambda: stage(value_frequencies(df)))
    get_measure_counts = once(
        lambda: _get_measure_frequencies(get_frequencies(), measures)
    )
    get_variables = once(
        lambda: materialize(
            _profile_variables(df, measures, get_frequencies(), get_measure_counts())
        )
    )
    tables = {
        "variables": get_variables,
        "alerts": lambda: _build_alerts(get_variables()),
        "frequent_values": lambda: _get_top_values(
            get_frequencies(), [desc("n_rows"), "text", "number"]
        ),
        "extreme_values": lambda: _get_extreme_values(get_frequencies(), measures),
        "histograms": lambda: histogram(
            df, measures, HISTOGRAM_BINS, tallies=get_measure_counts()
        ),
        "missing": lambda: missing_summary(df, only_missing=False),
    }
    if minimal:
        return tables

    @once
    def get_associations() -> DataFrame:
        categorical_cols = sorted(set(df.columns) - {*ids, *measures})
        return materialize(associations(df, measures, categorical_cols))

    get_rank_associations = once(lambda: materialize(rank_associations(df, ids)))

    def get_strongest_associations() -> DataFrame:
        combined = get_associations().unionByName(
            get_rank_associations().withColumnRenamed("association", "strength")
        )
        pair = (fn("column_a", "column_b") for fn in (least, greatest))
        strength = expr("max_by(strength, abs(strength))")
        return (
            combined.groupBy(*pair)
            .agg(strength)
            .toDF("column_a", "column_b", "strength")
        )

    return tables | {
        "associations": get_associations,
        "rank_associations": get_rank_associations,
        "alerts": lambda: _build_alerts(get_variables(), get_strongest_associations()),
        "interactions": lambda: pairwise_histograms(df, measures, INTERACTION_BINS),
        "missing_correlations": lambda: missing_corr(df),
        "repeated_rows": lambda: repeated_rows(df, *ids[:1]),
    }


def _get_measure_frequencies(
    frequencies: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Select the value counts of ``measures``, so quartiles and histograms need no extra scans."""
    names = lit(list(measures)).cast("array<string>")
    return frequencies.where(col("column_name").isin(list(measures))).select(
        (array_position(names, col("column_name")) - 1).cast("int").alias("_column"),
        expr(f"{_NUMERIC_VALUE_SQL} AS value"),
        "n_rows",
    )


def _profile_variables(
    df: DataFrame,
    measures: Sequence[str],
    frequencies: DataFrame,
    measure_counts: DataFrame,
) -> DataFrame:
    value = "IF(abs(raw) < double('inf'), raw, NULL)"
    distribution_stats = (
        df.selectExpr(f"posexplode({doubles_sql(measures)}) AS (place, raw)")
        .groupBy("place")
        .agg(
            expr("count_if(raw = 0) AS n_zeros"),
            expr(f"count_if({value} < 0) AS n_negative"),
            expr("count_if(abs(raw) = double('inf')) AS n_infinite"),
            expr(
                f"IF(min({value}) < max({value}), skewness({value}), NULL) AS skewness"
            ),
        )
        .selectExpr(
            f"{column_name_sql(measures, 'place')} AS column_name", "* EXCEPT (place)"
        )
    )
    measure_quartiles = quartiles(df, measures, tallies=measure_counts)
    return describe_all(df, measures, frequencies, measure_quartiles).join(
        distribution_stats, "column_name", "left"
    )


def _build_alerts(
    variables: DataFrame, associations_df: DataFrame | None = None
) -> DataFrame:
    checks = ", ".join(
        f"'{alert}', IF({condition}, double({metric}), NULL)"
        for alert, (condition, metric) in ALERTS.items()
    )
    alerts = variables.selectExpr(
        "column_name",
        f"explode(map({checks})) AS (alert, figure)",
        "string(NULL) AS other_column",
    ).where("figure IS NOT NULL")
    if associations_df is None:
        return alerts
    strong_pairs = associations_df.where(
        f"abs(strength) >= {HIGH_ASSOCIATION_THRESHOLD}"
    )
    return alerts.union(
        strong_pairs.selectExpr(
            "column_a", "'high_association'", "strength", "column_b"
        )
    )


def _get_top_values(frequencies: DataFrame, order_by: Sequence) -> DataFrame:
    return top_k(frequencies, order_by, VALUES_LISTED, ["column_name"]).selectExpr(
        "column_name", "rank_no", "coalesce(text, string(number)) AS value", "n_rows"
    )


def _get_extreme_values(frequencies: DataFrame, measures: Sequence[str]) -> DataFrame:
    measure_counts = frequencies.where(col("column_name").isin(list(measures)))
    value = expr(_NUMERIC_VALUE_SQL)
    extremes = {
        "smallest": _get_top_values(measure_counts, [value.asc()]),
        "largest": _get_top_values(measure_counts, [value.desc()]),
    }
    return union_tagged(extremes, "end")
