"""Reference statistics computed from their textbook definitions on full in-memory samples."""

import math

import numpy as np
import pandas as pd


def _integrate_upper_tail(log_density, start: float) -> float:
    """Integrate a density from ``start`` to infinity using the trapezoid rule on a logarithmic grid."""
    log_grid = np.linspace(-40, 40, 40_001)
    return float(
        np.trapezoid(np.exp(log_density(start + np.exp(log_grid)) + log_grid), log_grid)
    )


def t_tail(t: float, dof: float) -> float:
    if t < 0:
        return 1 - t_tail(-t, dof)
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return _integrate_upper_tail(
        lambda x: log_norm - (dof + 1) / 2 * np.log1p(x * x / dof), t
    )


def f_tail(f: float, dof1: float, dof2: float) -> float:
    a, b = dof1 / 2, dof2 / 2
    log_norm = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(a / b)
    )
    return _integrate_upper_tail(
        lambda x: log_norm + (a - 1) * np.log(x) - (a + b) * np.log1p(x * a / b), f
    )


def chi_square_tail(statistic: float, dof: float) -> float:
    log_norm = -dof / 2 * math.log(2) - math.lgamma(dof / 2)
    return _integrate_upper_tail(
        lambda x: log_norm + (dof / 2 - 1) * np.log(x) - x / 2, statistic
    )


def welch(first: pd.Series, second: pd.Series) -> dict:
    se_squared = [sample.var() / len(sample) for sample in (first, second)]
    t = (first.mean() - second.mean()) / math.sqrt(sum(se_squared))
    dof = sum(se_squared) ** 2 / (
        se_squared[0] ** 2 / (len(first) - 1) + se_squared[1] ** 2 / (len(second) - 1)
    )
    cohens_d = (first.mean() - second.mean()) / math.sqrt(
        (first.var() + second.var()) / 2
    )
    return {"t": t, "dof": dof, "p": t_tail(t, dof), "cohens_d": cohens_d}


def anova(values: pd.Series, groups: pd.Series) -> dict:
    fitted = values.groupby(groups).transform("mean")
    n = len(values)
    k = groups.nunique()
    f = (
        ((fitted - values.mean()) ** 2).sum()
        / (k - 1)
        / (((values - fitted) ** 2).sum() / (n - k))
    )
    return {
        "group_count": k,
        "n": n,
        "dof_between": k - 1,
        "dof_within": n - k,
        "f": f,
        "p": f_tail(f, k - 1, n - k),
    }


def kruskal(values: pd.Series, groups: pd.Series) -> dict:
    n = len(values)
    k = groups.nunique()
    ties = values.value_counts()
    ranks = values.rank().groupby(groups)
    uncorrected = 12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.size()).sum() - 3 * (
        n + 1
    )
    h = uncorrected / (1 - (ties**3 - ties).sum() / (n**3 - n))
    return {
        "group_count": k,
        "n": n,
        "h": h,
        "dof": k - 1,
        "p": chi_square_tail(h, k - 1),
    }


def omnibus(skew: float, kurtosis: float, n: int) -> float:
    y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w = math.sqrt(math.sqrt(2 * beta - 2) - 1)
    z1 = math.asinh(y / math.sqrt(2 / (w * w - 1))) / math.sqrt(math.log(w))

    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    z2 = (
        1 - 2 / (9 * a) - np.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    ) / math.sqrt(2 / (9 * a))
    return z1**2 + z2**2


class LeastSquares:
    """OLS regression with an intercept, fitted on rows with no missing response or predictor values."""

    def __init__(self, df: pd.DataFrame, response: str, predictors: tuple[str, ...]):
        complete_df = df.dropna(subset=[response, *predictors])
        self.design = np.column_stack(
            [np.ones(len(complete_df)), complete_df[list(predictors)].to_numpy(float)]
        )
        self.observed = complete_df[response].to_numpy(float)
        self.n, self.terms = self.design.shape
        self.coef = np.linalg.lstsq(self.design, self.observed)[0]
        self.residuals = self.observed - self.design @ self.coef
        self.sse = self.residuals @ self.residuals
        self.r2 = 1 - self.sse / (self.n * self.observed.var())

    def std_err(self) -> np.ndarray:
        return np.sqrt(
            np.diag(np.linalg.inv(self.design.T @ self.design))
            * self.sse
            / (self.n - self.terms)
        )

    def goodness(self) -> dict:
        n = self.n
        dof_model = self.terms - 1
        dof_resid = self.n - self.terms
        f = self.r2 / dof_model / ((1 - self.r2) / dof_resid)
        variance = self.sse / n
        log_likelihood = np.sum(
            -np.log(2 * np.pi * variance) / 2 - self.residuals**2 / (2 * variance)
        )
        return {
            "n": n,
            "dof_model": dof_model,
            "dof_resid": dof_resid,
            "r2": self.r2,
            "adj_r2": 1 - self.sse / dof_resid / self.observed.var(ddof=1),
            "f": f,
            "f_p": f_tail(f, dof_model, dof_resid),
            "log_likelihood": log_likelihood,
            "aic": 2 * self.terms - 2 * log_likelihood,
            "bic": self.terms * math.log(n) - 2 * log_likelihood,
        }

    def diagnostics(self) -> dict:
        z_scores = (self.residuals - self.residuals.mean()) / self.residuals.std()
        skew = np.mean(z_scores**3)
        kurtosis = np.mean(z_scores**4)
        jarque_bera = self.n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        return {
            "n": self.n,
            "skew": skew,
            "kurtosis": kurtosis,
            "jarque_bera": jarque_bera,
            "jarque_bera_p": math.exp(-jarque_bera / 2),
            "omnibus": omnibus(skew, kurtosis, self.n),
            "omnibus_p": math.exp(-omnibus(skew, kurtosis, self.n) / 2),
            "durbin_watson": np.sum(np.diff(self.residuals) ** 2) / self.sse,
            "condition_number": np.linalg.cond(self.design),
        }

    def huber_loss(self, coef: np.ndarray, threshold: float) -> float:
        abs_resid = np.abs(self.observed - self.design @ coef)
        return np.where(
            abs_resid <= threshold,
            abs_resid**2 / 2,
            threshold * (abs_resid - threshold / 2),
        ).mean()

    def least_huber_loss(self, threshold: float) -> float:
        coef = self.coef
        for _ in range(3000):
            sqrt_weights = np.sqrt(
                threshold
                / np.maximum(np.abs(self.observed - self.design @ coef), threshold)
            )
            coef = np.linalg.lstsq(
                self.design * sqrt_weights[:, None], self.observed * sqrt_weights
            )[0]
        return self.huber_loss(coef, threshold)


def min_mean_distance(points: np.ndarray) -> float:
    """Return the minimum mean distance to ``points``, given as complex numbers.

    Uses the better of the Weiszfeld geometric median estimate and the input point nearest to it.
    """
    centre = points.mean()
    for _ in range(1000):
        weights = 1 / np.maximum(np.abs(points - centre), 1e-12)
        centre = weights @ points / weights.sum()
    nearest = points[np.abs(points - centre).argmin()]
    return min(np.abs(points - candidate).mean() for candidate in (centre, nearest))
