"""Tail probabilities and quantiles. Arguments are column names or SQL expressions.

Tail probabilities are evaluated once per result row and use the Commons Math library bundled with
Spark. The normal quantile is evaluated once per input row, so it uses native SQL arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Above this many residual degrees of freedom, the chi-squared approximation is more accurate.
_ASYMPTOTIC_DOF = 1e9

# Numerator and denominator coefficients, highest degree first, of the three rational
# approximations to the normal quantile in Wichura (1988), Algorithm AS 241.
_CENTRAL_COEFFS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_NEAR_TAIL_COEFFS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def f_upper_tail(f_stat: str, numerator_dof: str, denominator_dof: str) -> Column:
    """Return the upper-tail F probability; null if the statistic is null or either dof is <= 0."""
    return expr(
        _f_upper_tail_sql(f"({f_stat})", f"({numerator_dof})", f"({denominator_dof})")
    )


def t_two_sided_p_value(t_stat: str, dof: str) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    return f_upper_tail(f"pow({t_stat}, 2)", "1", dof)


def normal_two_sided_p_value(z_stat: str) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return expr(_special("Erf", "erfc", f"abs({z_stat}) / sqrt(2)"))


def t_critical(dof: str, alpha: float = 0.05) -> Column:
    """Return the two-sided critical t value at significance level ``alpha``.

    The tail is convex, so Newton's method converges monotonically from the normal quantile.
    """
    dof = f"({dof})"
    log_beta = _special("Beta", "logBeta", f"{dof} / 2", "0.5")
    density = f"exp(-({dof} + 1) / 2 * log1p(t * t / {dof}) - {log_beta}) / sqrt({dof})"
    step = (
        f"t + ({_f_upper_tail_sql('(t * t)', '1', dof)} - {alpha}D) / (2 * {density})"
    )
    initial = NormalDist().inv_cdf(1 - alpha / 2)
    return expr(
        f"IF({dof} > 0, aggregate(sequence(1, 30), {initial}D, (t, i) -> {step}), NULL)"
    )


def probit_sql(probability: str) -> str:
    """Build compact SQL for the probit, suitable for result rows and non-extreme probabilities."""
    return f"(sqrt(2) * {_special('Erf', 'erfInv', f'2 * ({probability}) - 1')})"


def normal_quantile(lower_mass: str, upper_mass: str) -> Column:
    """Return the standard normal quantile at ``lower_mass / (lower_mass + upper_mass)``.

    Passing both masses keeps the upper tail as precise as the lower tail.
    """
    lower_mass = f"double({lower_mass})"
    upper_mass = f"double({upper_mass})"
    centered_p = f"(({lower_mass} - {upper_mass}) / ({lower_mass} + {upper_mass}) / 2)"
    tail_arg = (
        f"sqrt(-ln(least({lower_mass}, {upper_mass}) / ({lower_mass} + {upper_mass})))"
    )
    return expr(f"""CASE
            WHEN abs({centered_p}) <= 0.425D
            THEN {centered_p} * {_polynomial_ratio_sql(_CENTRAL_COEFFS, f"0.180625D - {centered_p} * {centered_p}")}
            WHEN {tail_arg} <= 5 THEN signum({centered_p}) * {_polynomial_ratio_sql(_NEAR_TAIL_COEFFS, f"{tail_arg} - 1.6D")}
            ELSE signum({centered_p}) * {_polynomial_ratio_sql(_FAR_TAIL_COEFFS, f"{tail_arg} - 5")}
        END""")


def _f_upper_tail_sql(f_stat: str, d1: str, d2: str) -> str:
    scaled = f"({d1} * {f_stat})"
    lower = _special(
        "Beta", "regularizedBeta", f"{scaled}/({scaled}+{d2})", f"{d1}/2", f"{d2}/2"
    )
    upper = _special(
        "Beta", "regularizedBeta", f"{d2}/({scaled}+{d2})", f"{d2}/2", f"{d1}/2"
    )
    chi2_tail = _special("Gamma", "regularizedGammaQ", f"{d1}/2", f"{scaled}/2")
    return f"""CASE
        WHEN {f_stat} IS NULL OR {d1} <= 0 OR {d2} <= 0 THEN NULL
        WHEN {d2} > {_ASYMPTOTIC_DOF}D THEN {chi2_tail}
        WHEN {f_stat} < 1 THEN 1 - {lower}
        ELSE {upper}
    END"""


def _special(class_name: str, method: str, *args: str) -> str:
    doubles = ", ".join(f"double({arg})" for arg in args)
    return f"double(try_reflect('org.apache.commons.math3.special.{class_name}', '{method}', {doubles}))"


def _polynomial_ratio_sql(polynomials: Sequence[Sequence[float]], x: str) -> str:
    numerator, denominator = (
        reduce(
            lambda acc, coeff: f"({acc} * ({x}) + {coeff})",
            [f"{c!r}D" for c in coefficients],
        )
        for coefficients in polynomials
    )
    return f"{numerator} / {denominator}"
