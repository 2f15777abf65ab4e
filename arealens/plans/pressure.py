"""The affordability-commute index (``aci``): where do high rents and long commutes coincide?

Each metro has a model of rent burden. An area's index is the z-score of its predicted burden plus
that of its commute, so it reflects what the place is like rather than noise in one estimate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from arealens.functions.labels import label_at_index
from arealens.functions.numeric import finite
from arealens.functions.sql import quote
from arealens.operators import regression
from arealens.operators.cleaning import complete_cases, is_complete_sql
from arealens.operators.correlation import corr_from_pair_moments, merge_pair_moments
from arealens.operators.ranking import lot, split_by_ranks, top_k
from arealens.operators.regression import CellMoments, LinearModel
from arealens.operators.regression.linear import (
    HC3_SUMS,
    hc3_sums,
    linear_predictor_sql,
    term_sql,
    unpack_array_sql,
    with_hc3,
    with_influence,
)
from arealens.operators.regression.quantile import (
    QuantileModel,
    with_quantile_residuals,
)
from arealens.operators.regression.validation import (
    DEFAULT_SEED,
    CrossValidation,
    fold_end_positions,
)
from arealens.operators.reshape import union_tagged
from arealens.operators.scaling import zscore_sql
from arealens.operators.segmentation import (
    TIERS,
    bin_edges,
    bin_number,
    rank_tiers,
    tier_ends,
)
from arealens.operators.summaries import (
    describe_from_pair_moments,
    five_number_summary,
    tier_summary,
)
from arealens.plans.columns import (
    BURDEN,
    BY_METRO,
    COMMUTE,
    COMMUTE_SQUARED,
    METRO,
    MIN_MODEL_ROWS,
    ROW_ID,
    TRANSIT,
)
from arealens.runtime.expressions import with_pushdown_barrier
from arealens.runtime.lookups import join_summary, join_groups, materialize
from arealens.runtime.tasks import run_concurrently, once
from arealens.sources.sinks import Tables, publishing

PREDICTORS = (COMMUTE, "renter_share", "pct_car", "pop_density")
TERMS = (COMMUTE, *COMMUTE_SQUARED, *PREDICTORS[1:])
PREDICTION = "rent_to_income_pred"
INDEX = "aci"
TIER = "pressure_cat"
REPORT_COLUMNS = (BURDEN, PREDICTION, INDEX, *PREDICTORS, TRANSIT)

FOLDS = 5
TOP_AREAS = 10

# Maps each tier summary column to the source column it averages.
TIER_MEANS = {
    "mean_aci": INDEX,
    "mean_pred_rent": PREDICTION,
    "mean_commute": COMMUTE,
    "mean_transit": TRANSIT,
    "mean_renter_share": "renter_share",
    "mean_vehicle": "pct_car",
    "mean_density": "pop_density",
}


def model_rows(df: DataFrame) -> DataFrame:
    """Filter to complete cases for rent burden and its predictors, and add the squared commute."""
    return regression.design_terms(
        complete_cases(df, [BURDEN, *PREDICTORS]), COMMUTE_SQUARED
    )


def burden_model(areas: DataFrame) -> LinearModel:
    """Fit an OLS model of rent burden for each metro."""
    return regression.ols(model_rows(areas), BURDEN, TERMS, BY_METRO, MIN_MODEL_ROWS)


def cross_validation(areas: DataFrame) -> CrossValidation:
    """Run five-fold cross-validation of :func:`burden_model`."""
    return regression.cross_validate(
        model_rows(areas), BURDEN, TERMS, FOLDS, ROW_ID, BY_METRO, min_n=MIN_MODEL_ROWS
    )


def validated_model(
    areas: DataFrame,
) -> tuple[CellMoments, LinearModel, Callable[[], CrossValidation]]:
    """Fit :func:`burden_model` from per-fold moments.

    Return the moments, the model and a callable that completes the cross-validation.
    """
    rows = model_rows(areas)
    folds_df = regression.assign_folds(
        rows, FOLDS, ROW_ID, BY_METRO, min_n=MIN_MODEL_ROWS
    )
    moments = regression.cell_moments(folds_df, [*TERMS, BURDEN], [METRO, "fold"])
    validate = once(
        lambda: regression.validate_folds(
            folds_df, BURDEN, TERMS, BY_METRO, cells=moments
        )
    )
    return moments, regression.ols_of_cells(moments, BURDEN, TERMS, BY_METRO), validate


def model_metrics(
    burden_ols: LinearModel, validation: CrossValidation, transit_ols: LinearModel
) -> DataFrame:
    """Return per-metro fit metrics for both models, plus mean CV metrics for the burden model."""
    cv_aggs = (avg(name).alias(f"cv_{name}_mean") for name in ("rmse", "mae", "r2"))
    cv_metrics = validation.folds.groupBy(METRO).agg(*cv_aggs)
    metrics_by_model = {
        "RentBurdenModel": join_groups(
            regression.fit_metrics(burden_ols), cv_metrics, BY_METRO
        ),
        "ACI_OLS": regression.fit_metrics(transit_ols),
    }
    return union_tagged(metrics_by_model, "model").selectExpr(
        METRO, "model", f"* EXCEPT ({METRO}, model)"
    )


def index_parameters(model: LinearModel) -> DataFrame:
    """Return the per-metro coefficients and scaling parameters used for scoring. The mean and
    standard deviation of the predictions come from the fit, so standardizing needs no extra scan.
    """
    scaling_exprs = {
        "prediction_mean": "response_mean",
        "prediction_sd": "sqrt(ess / n)",
        "commute_mean": term_sql("means", COMMUTE),
        "commute_sd": term_sql("sds", COMMUTE),
    }
    return model.table.selectExpr(
        METRO,
        *unpack_array_sql("coef", len(TERMS) + 1),
        *(f"coalesce({expr}, 0) AS _{name}" for name, expr in scaling_exprs.items()),
    )


def score(df: DataFrame, parameters: DataFrame, how: str = "inner") -> DataFrame:
    """Add the prediction, both z-scores and the index using :func:`index_parameters`.

    The added columns are null where a predictor is missing or, with ``how="left"``, the metro has
    no model. The observed burden is not required.
    """
    prediction_sql = (
        f"IF({is_complete_sql(df, PREDICTORS)}, {linear_predictor_sql(TERMS)}, NULL)"
    )
    joined_df = join_summary(
        regression.design_terms(df, COMMUTE_SQUARED), parameters, BY_METRO, how
    )
    scored_df = joined_df.selectExpr(
        *map(quote, df.columns),
        f"{prediction_sql} AS {PREDICTION}",
        f"{zscore_sql(PREDICTION, '_prediction_mean', '_prediction_sd')} AS rent_pred_z",
        f"{zscore_sql(COMMUTE, '_commute_mean', '_commute_sd')} AS commute_z",
        f"rent_pred_z + commute_z AS {INDEX}",
    )
    return with_pushdown_barrier(
        scored_df, PREDICTION, "rent_pred_z", "commute_z", INDEX
    )


def indexed_areas(areas: DataFrame, model: LinearModel | None = None) -> DataFrame:
    """Compute the index for the complete cases used by each metro's model."""
    parameters = index_parameters(model or burden_model(areas))
    return score(complete_cases(areas, [BURDEN, *PREDICTORS]), parameters)


def with_tiers(scored_df: DataFrame) -> DataFrame:
    """Add ``pressure_cat``, the exact index tertile within each metro."""
    return rank_tiers(scored_df, INDEX, ROW_ID, BY_METRO).withColumnRenamed(
        "tier", TIER
    )


def tier_edges(scored_df: DataFrame, exact: bool = True) -> DataFrame:
    """Compute the bin ``edges`` of each metro's tiers as index values."""
    return bin_edges(scored_df, INDEX, len(TIERS), BY_METRO, exact).select(
        METRO, "edges"
    )


def assign_tiers_from_edges(scored_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each metro's :func:`tier_edges` as ``cut_low`` and ``cut_high``, and each row's tier."""
    binned_df = join_summary(scored_df, edges, BY_METRO, "left").withColumn(
        "tier_no", bin_number(INDEX, len(TIERS))
    )
    cutoff_cols = {"cut_low": F.expr("edges[1]"), "cut_high": F.expr("edges[2]")}
    return binned_df.withColumns(
        cutoff_cols | {TIER: label_at_index("tier_no", TIERS)}
    ).drop("edges", "tier_no")


def top_areas(scored_df: DataFrame) -> DataFrame:
    """Return the areas with the highest index in each metro, with their transit access."""
    return top_k(scored_df, [desc(INDEX), ROW_ID], TOP_AREAS, BY_METRO).select(
        METRO,
        "rank_no",
        ROW_ID,
        "district_id",
        "zcta5ce",
        INDEX,
        COMMUTE,
        finite(TRANSIT),
    )


def transit_model(scored_df: DataFrame) -> LinearModel:
    """Regress the index on transit density in each metro where the density is not constant."""
    return regression.ols(scored_df, INDEX, [TRANSIT], BY_METRO).where(
        "design_rank = 2"
    )


def transit_quantiles(
    scored_df: DataFrame, initial_model: LinearModel | None = None
) -> QuantileModel:
    """Fit quantile regressions of the index on transit density at each quartile."""
    return regression.quantile_regression(
        scored_df, INDEX, [TRANSIT], by=BY_METRO, start=initial_model
    )


def quantile_slopes(scored_df: DataFrame) -> DataFrame:
    """Return the ``slope``, standard error and p-value of each :func:`transit_quantiles` fit."""
    return _get_transit_slopes(
        regression.quantile_significance(scored_df, transit_quantiles(scored_df))
    )


def pressure_summary(tiered_df: DataFrame) -> DataFrame:
    """Compute means and distinct area counts by metro and tier."""
    summary = tier_summary(
        tiered_df, TIER_MEANS, ["district_id", "zcta5ce"], [METRO, TIER]
    )
    return summary.withColumnRenamed("n_keys", "n_zctas")


def skipped_metros(moments: CellMoments, metros: DataFrame | None = None) -> DataFrame:
    """Return metros with too few complete rows to fit, including any in ``metros`` with no rows."""
    count_exprs = "sum(_n) AS n_rows", "sum(_n * int(complete)) AS n_complete"
    counts = moments.table.groupBy(METRO).agg(*map(F.expr, count_exprs))
    if metros is not None:
        counts = counts.join(metros.select(METRO), METRO, "full").fillna(0)
    return counts.where(f"n_complete < {MIN_MODEL_ROWS}")


def run_pressure_study(
    areas: DataFrame, metros: DataFrame | None, output_dir: str
) -> DataFrame:
    """Build the index, publish its results as one bundle and return the cross-metro tier summary.

    ``rows`` holds the data and predictions, partitioned by metro. Reading all partitions gives the
    combined tables, so rows are written only once. ``by_metro`` holds per-metro models and
    diagnostics, and ``combined`` holds the summary, metrics and statistics pooled across metros.

    ``areas`` is scanned five times: once for the model, twice to find the tier and fold boundaries
    together, and once per row-level table. All other outputs read the narrow predictions table.
    """
    spark = areas.sparkSession
    variables = [*TERMS, BURDEN]
    rows = regression.design_terms(areas, COMMUTE_SQUARED)
    moments = regression.cell_moments(rows, variables, BY_METRO, optional=variables)
    model = regression.ols_of_cells(
        moments.complete(), BURDEN, TERMS, BY_METRO, MIN_MODEL_ROWS
    )

    scored_df = indexed_areas(areas, model).withColumn("lot", lot(ROW_ID, DEFAULT_SEED))
    split_points = {INDEX: tier_ends(len(TIERS)), "lot": fold_end_positions(FOLDS)}
    tiered_df = (
        split_by_ranks(scored_df, split_points, ROW_ID, BY_METRO)
        .withColumns(
            {TIER: label_at_index(f"{INDEX}_part", TIERS), "fold": col("lot_part")}
        )
        .drop("lot", "lot_part", f"{INDEX}_part")
    )
    id_cols = [METRO, ROW_ID, "district_id", "zcta5ce"]
    report_df = tiered_df.select(*id_cols, *map(finite, REPORT_COLUMNS), TIER, "fold")

    def write_reports() -> DataFrame:
        # An empty-string metro partition value is read back as null.
        predictions = run.store("rows/predictions", report_df, BY_METRO).fillna(
            {METRO: ""}
        )
        get_summary = once(lambda: materialize(pressure_summary(predictions)))
        tables = {
            "combined/summary.csv": get_summary,
            "combined/skipped_metros.csv": lambda: skipped_metros(moments, metros),
            "by_metro/variance_inflation": lambda: regression.vif_of_cells(
                moments.complete(), PREDICTORS, BY_METRO, MIN_MODEL_ROWS
            ),
        }
        run.write(tables | _build_model_tables(predictions, model))
        return get_summary()

    with publishing(spark, output_dir) as run:
        summary_df, _ = run_concurrently(
            spark,
            write_reports,
            lambda: run.write({"rows/data": lambda: tiered_df}, BY_METRO),
        )
    return summary_df


def _build_model_tables(predictions: DataFrame, model: LinearModel) -> Tables:
    """Build the descriptive statistics and model diagnostics tables, sharing scans between them.

    One scan computes the moments for cross-validation, the transit regression, correlations and
    descriptive statistics. After the quantile regressions, one search finds the quartiles of all
    measures and residuals. Each model's HC3 standard errors are then computed in the same pass as
    its cross-validation errors or its quantile regression standard errors.
    """
    rows = model_rows(predictions)
    variables = [*REPORT_COLUMNS, *COMMUTE_SQUARED]
    get_moments = once(
        lambda: regression.cell_moments(rows, variables, [METRO, "fold"], [TRANSIT])
    )

    @once
    def get_pair_moments() -> DataFrame:
        partial_moments = get_moments().pairs(REPORT_COLUMNS, BY_METRO)
        return materialize(
            merge_pair_moments(
                partial_moments, len(REPORT_COLUMNS), BY_METRO, overall=True
            )
        )

    @once
    def get_transit_ols() -> LinearModel:
        models = regression.ols_of_cells(
            get_moments().complete(), INDEX, [TRANSIT], BY_METRO
        )
        return models.where("design_rank = 2")

    @once
    def get_validation() -> CrossValidation:
        influence_df = with_influence(rows, model, ["fold"])
        hc3_aggs = hc3_sums(model)
        return regression.validate_folds(
            influence_df, BURDEN, TERMS, BY_METRO, 1, get_moments(), hc3_aggs
        )

    @once
    def get_quartiles() -> DataFrame:
        residuals_df = with_quantile_residuals(
            predictions.select(METRO, *REPORT_COLUMNS), get_quantile_model()
        )
        return materialize(
            five_number_summary(residuals_df, residuals_df.columns[1:], BY_METRO, METRO)
        )

    @once
    def get_slopes() -> DataFrame:
        residual_stats = get_quartiles().withColumn(
            "_column", col("_column") - len(REPORT_COLUMNS)
        )
        residual_stats = residual_stats.where("_column >= 0")
        hc3_aggs = hc3_sums(get_transit_ols())
        coefficients = regression.quantile_significance(
            predictions, get_quantile_model(), known=residual_stats, also=hc3_aggs
        )
        return materialize(_get_transit_slopes(coefficients))

    get_quantile_model = once(lambda: transit_quantiles(predictions, get_transit_ols()))
    get_metrics = once(
        lambda: materialize(model_metrics(model, get_validation(), get_transit_ols()))
    )
    get_descriptives = once(
        lambda: materialize(
            describe_from_pair_moments(
                get_pair_moments(), get_quartiles(), REPORT_COLUMNS, BY_METRO
            )
        )
    )
    get_correlations = once(
        lambda: corr_from_pair_moments(get_pair_moments(), REPORT_COLUMNS, BY_METRO)
    )
    return {
        "by_metro/burden_coefficients": lambda: regression.coef_table(
            with_hc3(model, get_validation().folds)
        ),
        "by_metro/transit_coefficients": lambda: regression.coef_table(
            with_hc3(get_transit_ols(), get_slopes().where("tau = 0.5"))
        ),
        "by_metro/transit_quantiles": lambda: get_slopes().drop(*HC3_SUMS),
        "by_metro/validation": lambda: get_validation().folds.drop(*HC3_SUMS),
        "by_metro/metrics": get_metrics,
        "by_metro/descriptives": lambda: get_descriptives().where(
            f"{METRO} IS NOT NULL"
        ),
        "by_metro/correlations": lambda: get_correlations().where(
            f"{METRO} IS NOT NULL"
        ),
        "combined/metrics": get_metrics,
        "combined/descriptives": lambda: get_descriptives()
        .where(f"{METRO} IS NULL")
        .drop(METRO),
        "combined/correlations": lambda: get_correlations()
        .where(f"{METRO} IS NULL")
        .drop(METRO),
    }


def _get_transit_slopes(coefficients: DataFrame) -> DataFrame:
    return (
        coefficients.where(f"term = '{TRANSIT}'")
        .drop("term")
        .withColumnRenamed("coef", "slope")
    )
