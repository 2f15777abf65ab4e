"""Panel analysis of rent burden, using within-area variation over time.

Area fixed effects absorb time-invariant differences between areas, so the coefficients describe
how an area's rent burden varies with its commute time and other measures from month to month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from arealens.functions.numeric import finite
from arealens.operators import regression
from arealens.operators.joins import latest_per_key
from arealens.operators.regression import Absorbed, LinearModel
from arealens.plans import pressure
from arealens.plans.columns import (
    AREA_KEY,
    BURDEN,
    COMMUTE,
    METRO,
    REVISED_MEASURES,
    ROW_ID,
)
from arealens.plans.geography import burden_layer, with_area_code
from arealens.plans.revisions import with_month
from arealens.runtime.lookups import join_summary
from arealens.runtime.storage import stage
from arealens.runtime.tasks import once
from arealens.sources.sinks import write_bundle

TERMS = (*pressure.TERMS, "month_no")
AREA_EFFECTS = Absorbed(AREA_KEY, "area")

# Deduplication order within a month: latest period, then revision over snapshot, then last received.
_PRECEDENCE = ("period", "revised", "received_at", "source_id")


def monthly_panel(areas: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest record, as a whole row, per area and calendar month (``month_start``).

    Rows without an area code or a period are dropped.
    """
    snapshot = areas.selectExpr("*", f"{ROW_ID} AS source_id", "false AS revised")
    updates = revisions.selectExpr("*", "revision_id AS source_id", "true AS revised")
    df = with_month(
        with_area_code(snapshot.unionByName(updates, allowMissingColumns=True))
    )
    keys = [*AREA_KEY, "month_start"]
    df = df.where("code IS NOT NULL")
    df = df.select(*keys, *_PRECEDENCE, METRO, *map(finite, REVISED_MEASURES))
    return latest_per_key(df, keys, _PRECEDENCE).drop(*_PRECEDENCE)


def current_map(
    areas: DataFrame, revisions: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Build the rent burden and commute map layer from each area's latest month in the panel."""
    panel = monthly_panel(areas, revisions).select(
        *AREA_KEY, "month_start", METRO, BURDEN, COMMUTE
    )
    latest = stage(latest_per_key(panel, AREA_KEY, ["month_start"]))
    return burden_layer(latest, boundaries, ["month_start"])


def panel_model(panel: DataFrame) -> LinearModel:
    """Fit rent burden with area fixed effects and a ``month_no`` trend from the panel's start."""
    first_month = panel.selectExpr("min(month_start) AS first_month")
    month_no_sql = "int(months_between(month_start, first_month)) AS month_no"
    df = pressure.model_rows(
        join_summary(panel, first_month, ()).selectExpr("*", month_no_sql)
    )
    return regression.fixed_effects(df, BURDEN, TERMS, AREA_EFFECTS)


def panel_coefficients(model: LinearModel) -> DataFrame:
    """Return :func:`panel_model` coefficients and area effects with standard errors and p-values."""
    table = regression.coef_table(model, ["n", "n_levels AS n_areas"])
    return table.drop("t_stat", "ci_lower", "ci_upper")


def run_panel_study(
    areas: DataFrame, revisions: DataFrame, output_dir: str
) -> DataFrame:
    """Write the monthly panel, model fit metrics and coefficients, and return the coefficients."""
    panel = stage(monthly_panel(areas, revisions))
    model = once(lambda: panel_model(panel))
    coefficients = once(lambda: stage(panel_coefficients(model())))
    tables = {
        "panel": lambda: panel,
        "coefficients.csv": coefficients,
        "model_fit": lambda: regression.fit_metrics(model()),
    }
    write_bundle(areas.sparkSession, tables, output_dir)
    return coefficients()
