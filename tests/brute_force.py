"""NumPy and pandas reference implementations of the statistics, based on their definitions."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

BURDEN = "rent_to_income"
COMMUTE = "commute_min_proxy"
TRANSIT = "stops_per_km2"
CORE_MEASURES = [
    BURDEN,
    "long45_share",
    "long60_share",
    COMMUTE,
    "ttw_total",
    "zori",
    TRANSIT,
]
CONTROLS = ["pct_car", TRANSIT, "total_pop"]
BASELINE_TERMS = [COMMUTE, "commute_sq", *CONTROLS]
BURDEN_TERMS = [COMMUTE, "commute_sq", "renter_share", "pct_car", "pop_density"]
SHARES = ["pct_white", "pct_black", "pct_asian", "pct_hispanic", "pct_other"]
NORMAL = NormalDist()


def without_infinities(rows: pd.DataFrame) -> pd.DataFrame:
    floats = rows.select_dtypes("float")
    return rows.assign(**floats.where(np.isfinite(floats)))


def safe_ratio(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else math.nan


def squares(values) -> float:
    """Return the sum of squared deviations from the mean, or exactly 0 for constant input."""
    values = np.asarray(values)
    return ((values - values.mean()) ** 2).sum() if len(set(values)) > 1 else 0.0


def zscores(values: pd.Series) -> pd.Series:
    std = values.std(ddof=0)
    return (
        (values - values.mean()) / std
        if std > 1e-12 * abs(values.mean())
        else values * 0
    )


def f_tail(f: float, d1: float, d2: float) -> float:
    """Return the F distribution's upper-tail probability via the incomplete beta power series."""
    if not (f >= 0 and d1 > 0 and d2 > 0):
        return math.nan
    x, a, b = d2 / (d2 + d1 * f), d2 / 2, d1 / 2
    if use_complement := f < 4:
        x, a, b = d1 * f / (d2 + d1 * f), b, a
    if x == 0:
        return float(use_complement)
    k = np.arange(2_000 + int(50 / (1 - x)))
    series = 1 + np.cumprod(x * (a + b + k) / (a + 1 + k)).sum()
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    incomplete_beta = (
        math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * series / a
    )
    return 1 - incomplete_beta if use_complement else incomplete_beta


def t_two_sided(t: float, dof: float) -> float:
    return f_tail(t * t, 1, dof)


def t_critical(dof: float) -> float:
    low, high = 1.9, 13.0
    for _ in range(45):
        mid = (low + high) / 2
        low, high = (mid, high) if t_two_sided(mid, dof) > 0.05 else (low, mid)
    return low


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def significance_stars(p: float) -> str:
    return "***" if p < 0.001 else "**" if p < 0.01 else "*" if p < 0.05 else "ns"


def complete_groups(
    rows: pd.DataFrame, cols: list[str], by="metro_key", min_n: int = 10
):
    return [
        (key, group)
        for key, group in rows.dropna(subset=cols).groupby(by)
        if len(group) >= min_n
    ]


class Ols:
    """Minimum-norm least squares fit using the SVD of the full design matrix."""

    def __init__(self, rows: pd.DataFrame, terms: list[str], y: str = BURDEN):
        self.terms = ["Intercept", *terms]
        self.y = rows[y].to_numpy()
        self.design = self.matrix(rows)
        self.n = len(rows)
        nonzero_cols = self.design.any(axis=0)
        col_norms = np.linalg.norm(self.design[:, nonzero_cols], axis=0)
        scaled = self.design[:, nonzero_cols] / col_norms
        self.rank = np.linalg.matrix_rank(scaled, rtol=1e-11)
        singular_vectors = np.linalg.svd(np.linalg.qr(scaled, mode="r")).Vh
        null_space = np.linalg.qr((singular_vectors[self.rank :] / col_norms).T).Q
        pseudoinverse = np.linalg.pinv(scaled, rtol=1e-11) / col_norms[:, None]
        self.inverse = np.zeros(self.design.T.shape)
        self.inverse[nonzero_cols] = pseudoinverse - null_space @ (
            null_space.T @ pseudoinverse
        )
        self.coef = self.inverse @ self.y
        self.fitted = self.predict(rows)
        self.residuals = self.y - self.fitted
        if np.abs(self.residuals).max() < 1e-11:
            self.residuals = np.zeros(self.n)
        self.dof = self.n - self.rank
        self.rss, self.tss = self.residuals @ self.residuals, squares(self.y)
        self.r2 = 1 - safe_ratio(self.rss, self.tss)
        self.adj_r2 = 1 - safe_ratio(self.rss * (self.n - 1), self.tss * self.dof)
        self.f_stat = safe_ratio(
            (self.tss - self.rss) * self.dof, self.rss * (self.rank - 1)
        )
        self.std_err = np.sqrt(
            (self.inverse**2).sum(axis=1) * safe_ratio(self.rss, self.dof)
        )
        self.log_likelihood = (
            -self.n / 2 * (math.log(2 * math.pi * self.rss / self.n or math.nan) + 1)
        )
        self.aic = -2 * self.log_likelihood + 2 * self.rank

    def matrix(self, rows: pd.DataFrame) -> np.ndarray:
        return rows.assign(Intercept=1.0)[self.terms].to_numpy(float)

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return sum(
            column * coef for column, coef in zip(self.matrix(rows).T, self.coef)
        )

    def of(self, term: str) -> float:
        return self.coef[self.terms.index(term)]

    def p_value(self, term: str) -> float:
        return t_two_sided(
            safe_ratio(self.of(term), self.std_err[self.terms.index(term)]), self.dof
        )

    def f_pvalue(self) -> float:
        return f_tail(self.f_stat, self.rank - 1, self.dof)

    def coef_rows(self) -> list[dict]:
        critical_value = t_critical(self.dof)
        return [
            {
                "term": term,
                "coef": coef,
                "std_err": std_err,
                "t_stat": safe_ratio(coef, std_err),
                "p_value": self.p_value(term),
                "ci_lower": coef - critical_value * std_err,
                "ci_upper": coef + critical_value * std_err,
            }
            for term, coef, std_err in zip(self.terms, self.coef, self.std_err)
        ]

    def hc3(self) -> np.ndarray:
        leverage = (self.design * self.inverse.T).sum(axis=1)
        if leverage.max() > 1 - 1e-9:
            return np.full(len(self.coef), np.nan)
        return np.sqrt(self.inverse**2 @ (self.residuals / (1 - leverage)) ** 2)


def omnibus(n: int, skewness: float, kurtosis: float) -> float:
    y = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2 = math.sqrt(2 * (beta2 - 1)) - 1
    skew_z = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(math.log(w2) / 2)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    cube_root = math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    return skew_z**2 + (1 - 2 / (9 * a) - cube_root) ** 2 / (2 / (9 * a))


def residual_tests(fit: Ols) -> dict:
    residuals = fit.residuals
    variance = fit.rss / fit.n
    skewness = safe_ratio((residuals**3).mean(), variance**1.5)
    kurtosis = safe_ratio((residuals**4).mean(), variance**2)
    jarque_bera = fit.n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
    return {
        "n": fit.n,
        "skewness": skewness,
        "kurtosis": kurtosis,
        "jarque_bera": jarque_bera,
        "jb_pvalue": math.exp(-jarque_bera / 2),
        "omnibus": omnibus(fit.n, skewness, kurtosis),
        "omnibus_pvalue": math.exp(-omnibus(fit.n, skewness, kurtosis) / 2),
        "durbin_watson": safe_ratio((np.diff(residuals) ** 2).sum(), fit.rss),
        "condition_number": (
            np.linalg.cond(fit.design) if fit.rank == len(fit.terms) else None
        ),
    }


def pressure_index(areas_df: pd.DataFrame) -> pd.DataFrame:
    """Return the modelled rows with their predicted burden, pressure index and tier."""
    scored_groups = []
    for _, rows in complete_groups(areas_df, [BURDEN, *BURDEN_TERMS]):
        rows = rows.assign(rent_to_income_pred=Ols(rows, BURDEN_TERMS).fitted)
        rows = rows.assign(
            rent_pred_z=zscores(rows.rent_to_income_pred),
            commute_z=zscores(rows[COMMUTE]),
        )
        rows = rows.assign(aci=rows.rent_pred_z + rows.commute_z).sort_values(
            ["aci", "row_id"]
        )
        scaled_rank = 3 * np.arange(len(rows))
        max_rank = len(rows) - 1
        tiers = np.select(
            [scaled_rank <= max_rank, scaled_rank <= 2 * max_rank],
            ["Low", "Medium"],
            "High",
        )
        scored_groups.append(rows.assign(pressure_cat=tiers))
    return pd.concat(scored_groups)


def prediction_errors(observed: np.ndarray, predicted: np.ndarray) -> dict:
    errors = np.asarray(observed) - predicted
    return {
        "rmse": math.sqrt((errors**2).mean()),
        "mae": np.abs(errors).mean(),
        "r2": 1 - safe_ratio(errors @ errors, squares(observed)),
    }


def boxplot_stats(values: pd.Series) -> dict:
    values = values.dropna()
    q25, q50, q75 = values.quantile([0.25, 0.5, 0.75])
    fence_offset = 1.5 * (q75 - q25) + 1e-9
    inliers = values[values.between(q25 - fence_offset, q75 + fence_offset)]
    return {
        "n": len(values),
        "mean": values.mean(),
        "q25": q25,
        "q50": q50,
        "q75": q75,
        "whisker_low": min(inliers.min(), q25),
        "whisker_high": max(inliers.max(), q75),
        "n_outliers": len(values) - len(inliers),
    }


def pinball_loss(residuals: np.ndarray, tau: float) -> float:
    return residuals @ (tau - (residuals < 0))


def min_pinball_loss(x: np.ndarray, y: np.ndarray, tau: float) -> float:
    """Return the minimum pinball loss over all linear fits.

    Uses ternary search, since the loss is convex in the slope given the optimal intercept.
    """

    def loss(slope: float) -> float:
        residuals = y - slope * x
        return pinball_loss(
            residuals - np.quantile(residuals, tau, method="inverted_cdf"), tau
        )

    high = np.ptp(y) / np.diff(np.unique(x)).min() + 1
    low = -high
    for _ in range(150):
        step = (high - low) / 3
        if loss(low + step) < loss(high - step):
            high -= step
        else:
            low += step
    return loss(low)


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(points.T, other_points.T)))


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    if len(sizes) == 1:
        return math.nan
    one_hot = np.eye(len(sizes))[labels]
    blocks = np.array_split(points, len(points) // 200 + 1)
    dist_sums = np.vstack([distances(block, points) @ one_hot for block in blocks])
    intra_dist = dist_sums[one_hot == 1] / (sizes[labels] - 1).clip(1)
    inter_dist = np.where(one_hot == 1, np.inf, dist_sums / sizes).min(axis=1)
    scores = (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist).clip(1e-300)
    return np.where(sizes[labels] > 1, scores, 0).mean()


def best_inertia(points: np.ndarray, k: int, runs: int = 10) -> float:
    """Return the lowest inertia across several converged k-means++ runs."""
    rng = np.random.default_rng(0)
    min_inertia = math.inf
    for _ in range(runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        labels = None
        while not np.array_equal(
            labels, labels := distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        min_inertia = min(
            min_inertia, (distances(points, centroids).min(axis=1) ** 2).sum()
        )
    return min_inertia
