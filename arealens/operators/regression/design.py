"""Design specifications for the right-hand side of a linear model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arealens.functions.numeric import finite_sql
from arealens.functions.sql import quote

INTERCEPT = "Intercept"


@dataclass(frozen=True)
class Term:
    """A design column: ``variable``, or 1 if None. If ``category`` is set, 0 outside ``level``."""

    variable: str | None
    category: str | None = None
    level: object = None


@dataclass(frozen=True)
class Factor:
    """A categorical column with a ``<label>=<level>`` dummy per level except the first (baseline).

    ``slopes`` maps aliases to numeric columns whose slope may vary by level. These interaction
    terms are named ``<alias>:<label>=<level>``. Each group uses its observed levels, sorted or in
    the given ``order``, unless the array column ``levels_col`` lists them explicitly.
    """

    column: str
    label: str
    slopes: Mapping[str, str] = field(default_factory=dict)
    order: Sequence = ()
    levels_col: str | None = None

    def arrange(self, levels: Iterable) -> list:
        """Return the distinct ``levels`` with the baseline first."""
        levels = set(levels)
        return [level for level in self.order if level in levels] + sorted(
            levels - set(self.order)
        )


@dataclass(frozen=True)
class Absorbed:
    """A factor with too many levels to dummy-encode. Each level is a combination of ``columns``.

    The lowest level is the baseline. Every other level has an implicit dummy named ``<label>=``
    followed by its colon-separated values.
    """

    columns: Sequence[str]
    label: str

    @property
    def key_sql(self) -> str:
        """SQL for a row's level key, a struct with the same sort order as its columns."""
        fields = (f"{quote(name)} AS part{i}" for i, name in enumerate(self.columns))
        return f"struct({', '.join(fields)})"


@dataclass(frozen=True)
class Design:
    """A model design: an intercept, one term per ``numeric`` column and the ``factors`` terms."""

    numeric: Sequence[str]
    factors: Sequence[Factor] = ()

    @staticmethod
    def of(terms: Design | Sequence[str]) -> Design:
        """Convert a list of columns to a design, or return an existing design unchanged."""
        return terms if isinstance(terms, Design) else Design(tuple(terms))

    @staticmethod
    def covering(designs: Sequence[Design]) -> Design:
        """Return a design with the union of the terms in ``designs``."""
        numeric = dict.fromkeys(name for design in designs for name in design.numeric)
        factors = {
            factor.label: factor for design in designs for factor in design.factors
        }
        if any(
            factor != factors[factor.label]
            for design in designs
            for factor in design.factors
        ):
            raise ValueError("Factors that share a label must be the same.")
        return Design(tuple(numeric), tuple(factors.values()))

    @property
    def variables(self) -> list[str]:
        """The distinct numeric columns used by the terms."""
        slope_cols = [
            name for factor in self.factors for name in factor.slopes.values()
        ]
        return list(dict.fromkeys([*self.numeric, *slope_cols]))

    @property
    def categories(self) -> list[str]:
        """The distinct categorical columns used by the factors."""
        return list(dict.fromkeys(factor.column for factor in self.factors))

    def terms(self, levels: Sequence[Sequence]) -> dict[str, Term]:
        """Return the non-intercept terms keyed by name, given each factor's levels."""
        terms = {name: Term(name) for name in self.numeric}
        for factor, (_, *non_baseline_levels) in zip(self.factors, levels):
            for level in non_baseline_levels:
                dummy = f"{factor.label}={level}"
                terms[dummy] = Term(None, factor.column, level)
                for alias, variable in factor.slopes.items():
                    terms[f"{alias}:{dummy}"] = Term(variable, factor.column, level)
        return terms


def design_terms(df: DataFrame, products: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add squared and interaction terms, each the product of its columns in ``products``."""
    return df.withColumns(
        {
            name: expr(" * ".join(map(finite_sql, cols)))
            for name, cols in products.items()
        }
    )
