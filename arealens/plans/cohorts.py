"""Cohort definitions: income quintiles and demographic categories within each metro."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from arealens.functions.labels import majority_label
from arealens.functions.numeric import sum_shares
from arealens.functions.parsing import ordered_category
from arealens.operators.cleaning import existing_columns
from arealens.operators.scaling import combined_pressure, zscore
from arealens.operators.segmentation import bin_edges, quantile_bins
from arealens.operators.summaries import value_counts
from arealens.plans.columns import (
    BURDEN,
    BY_METRO,
    COMMUTE,
    INCOME,
    INCOME_SEGMENTS,
    LONG_COMMUTE_PARTS,
    METRO,
    TRANSIT,
)

# Demographic labels and their population share columns, in order of precedence.
LABEL_SHARES = {"White": "pct_white", "Black": "pct_black", "Hispanic": "pct_hispanic"}
QUINTILES = ("Q1_Lowest", "Q2_Low", "Q3_Middle", "Q4_High", "Q5_Highest")
LOW_INCOME_QUINTILES = 2

CATEGORY = "demographic_category"
GROUPINGS = (CATEGORY, "income_quintile")
BY_GROUP = (METRO, "split_by", "group_label")
LONG_COMMUTE = "pct_long_commute"

# The source encodes suppressed incomes as zero or negative values.
HAS_INCOME = f"({INCOME} > 0 AND {INCOME} < double('inf'))"


def income_edges(areas: DataFrame) -> DataFrame:
    """Compute each metro's income quintile ``edges``, flagging duplicates in ``repeated``."""
    return bin_edges(areas.where(HAS_INCOME), INCOME, len(QUINTILES), BY_METRO)


def income_thresholds(edges: DataFrame) -> DataFrame:
    """Explode :func:`income_edges` to one row per ``pct_level``, rounded to whole dollars."""
    return edges.selectExpr(
        METRO, "n", "posexplode(edges) AS (place, edge)"
    ).selectExpr(
        METRO,
        f"place * {100 // len(QUINTILES)} AS pct_level",
        "rint(edge) AS threshold",
        "n",
    )


def income_groups(areas: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Keep areas with valid income; add ``quintile_no``, ``income_quintile`` and ``low_income``."""
    edges = income_edges(areas) if edges is None else edges
    return quantile_bins(
        areas.where(HAS_INCOME), INCOME, QUINTILES, BY_METRO, edges
    ).selectExpr(
        "* EXCEPT (bin_no, bin_label)",
        "bin_no AS quintile_no",
        "bin_label AS income_quintile",
        f"int(bin_no <= {LOW_INCOME_QUINTILES}) AS low_income",
    )


def with_category(areas: DataFrame, category: Column | None = None) -> DataFrame:
    """Add ``demographic_category`` from ``category``, defaulting to the majority group."""
    return areas.withColumn(
        CATEGORY, majority_label(LABEL_SHARES) if category is None else category
    )


def with_long_commute(areas: DataFrame) -> DataFrame:
    """Add the share of 45+ minute commutes and a ``_filled`` variant that treats nulls as zero."""
    return areas.withColumns(
        {
            LONG_COMMUTE: sum_shares(LONG_COMMUTE_PARTS),
            f"{LONG_COMMUTE}_filled": sum_shares(LONG_COMMUTE_PARTS, null_as_zero=True),
        }
    )


def segment(
    areas: DataFrame, edges: DataFrame | None = None, category: Column | None = None
) -> DataFrame:
    """Build the equity study input: areas with valid income, labelled by both ``GROUPINGS``."""
    return with_long_commute(with_category(income_groups(areas, edges), category))


def explode_groupings(
    segmented: DataFrame, cols: Sequence[str], groupings: Sequence[str] = GROUPINGS
) -> DataFrame:
    """Unpivot ``groupings`` to ``split_by`` and ``group_label`` to analyse them in one pass."""
    return segmented.unpivot([METRO, *cols], list(groupings), "split_by", "group_label")


def standardized_features(areas: DataFrame) -> DataFrame:
    """Keep areas with valid income; add within-metro z-scores and the combined pressure score."""
    features = [COMMUTE, "pct_car", TRANSIT, "total_pop", LONG_COMMUTE]
    scored = zscore(with_long_commute(areas.where(HAS_INCOME)), features, BY_METRO)
    return combined_pressure(scored, BURDEN, f"{COMMUTE}_std")


def segment_shares(areas: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each metro's area counts and shares by category, quintile and income segment.

    Income segments are included only if the column exists. Only the quintiles are limited to
    areas with valid income.
    """
    binned = quantile_bins(with_category(areas), INCOME, QUINTILES, BY_METRO, edges)
    label_exprs = {"income_quintile": expr(f"IF({HAS_INCOME}, bin_label, NULL)")}
    for col in existing_columns(areas, ["income_segment"]):
        label_exprs[col] = coalesce(
            ordered_category(col, INCOME_SEGMENTS), lit("missing")
        )
    labelled = explode_groupings(
        binned.withColumns(label_exprs), [], [CATEGORY, *label_exprs]
    )
    return value_counts(labelled, "group_label", [METRO, "split_by"]).withColumnRenamed(
        "n_rows", "n_areas"
    )
