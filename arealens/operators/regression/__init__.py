"""Linear and quantile regression, fitted for all groups at once."""

from arealens.operators.regression.absorbed import fit_absorbed, fixed_effects
from arealens.operators.regression.design import (
    INTERCEPT,
    Absorbed,
    Design,
    Factor,
    design_terms,
)
from arealens.operators.regression.diagnostics import (
    qq_points,
    residual_tests,
    vif,
    vif_of_cells,
)
from arealens.operators.regression.levels import (
    LevelMoments,
    level_moments,
    level_moments_of_cells,
)
from arealens.operators.regression.linear import (
    LinearModel,
    fit_cells,
    model_ladder,
    ols,
    ols_hc3,
    ols_of_cells,
    predict,
    robust,
)
from arealens.operators.regression.lines import simple_regression
from arealens.operators.regression.moments import CellMoments, cell_moments
from arealens.operators.regression.quantile import (
    quantile_regression,
    quantile_significance,
)
from arealens.operators.regression.reports import (
    align_models,
    coef_table,
    compare_nested,
    fit_metrics,
    focus_table,
    nested_f_test,
)
from arealens.operators.regression.validation import (
    assign_folds,
    cross_validate,
    prediction_metrics,
    validate_folds,
)

__all__ = [
    "INTERCEPT",
    "Absorbed",
    "CellMoments",
    "Design",
    "Factor",
    "LevelMoments",
    "LinearModel",
    "align_models",
    "assign_folds",
    "cell_moments",
    "coef_table",
    "compare_nested",
    "cross_validate",
    "design_terms",
    "fit_absorbed",
    "fit_cells",
    "fit_metrics",
    "fixed_effects",
    "focus_table",
    "level_moments",
    "level_moments_of_cells",
    "model_ladder",
    "nested_f_test",
    "ols",
    "ols_hc3",
    "ols_of_cells",
    "predict",
    "prediction_metrics",
    "qq_points",
    "quantile_regression",
    "quantile_significance",
    "residual_tests",
    "robust",
    "simple_regression",
    "validate_folds",
    "vif",
    "vif_of_cells",
]
