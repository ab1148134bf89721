"""Linear regression with Huber loss, which is quadratic up to a threshold and linear beyond it.

Spark ML's Huber regression estimates a scale along with the coefficients. Here the threshold is fixed, in the
units of the response. Each iteration runs one aggregation over the data and collects only matrices sized by
the number of model terms to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import quoted
from orderloom.operators.errors import NotConvergedError
from orderloom.operators.regression import LinearModel
from orderloom.runtime import materialize, create_small_dataframe

_TOLERANCE = 1e-10
_MIN_DAMPING = 1e-9


@dataclass(frozen=True)
class _Loss:
    """Total loss, negative gradient (``downhill``) and curvature matrices at the given coefficients."""

    coefficients: np.ndarray
    total: float
    downhill: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the update: a Newton step at damping 0, or an IRLS step, which never increases the loss, at 1."""
        return np.linalg.solve(
            self.inlier_curvature + damping * self.outlier_curvature, self.downhill
        )

    def is_minimal(self) -> bool:
        return self.downhill @ self.step(_MIN_DAMPING) <= _TOLERANCE * self.total


def fit_huber(
    model: LinearModel, df: DataFrame, threshold: float, max_passes: int = 200
) -> DataFrame:
    """Fit a Huber regression and return one row per term with ``coef``, the row count ``n`` and ``mean_loss``.

    Fails on the same inputs as OLS, and raises :class:`NotConvergedError` if ``max_passes`` is exhausted.
    """
    training_df = materialize(model.complete_cases(df).select(*model.columns))
    ols_fit = model.fit(training_df).first()
    best = _evaluate_loss(model, training_df, np.array(ols_fit.coef), threshold)
    # If no OLS residual exceeds the threshold, the OLS solution also minimises the Huber loss.
    if best.outlier_curvature.any():
        best = _minimize_loss(model, training_df, best, threshold, max_passes)
    term_coefficients = zip(model.terms, best.coefficients.tolist(), strict=True)
    return create_small_dataframe(
        df.sparkSession,
        [
            (term, coef, ols_fit.n, best.total / ols_fit.n)
            for term, coef in term_coefficients
        ],
        "term string, coef double, n bigint, mean_loss double",
    )


def _minimize_loss(
    model: LinearModel, df: DataFrame, best: _Loss, threshold: float, max_passes: int
) -> _Loss:
    damping, passes = 1e-3, 0
    while not best.is_minimal():
        if passes == max_passes:
            raise NotConvergedError(
                f"The Huber fit of {model.response} did not converge in {passes} passes"
            )
        candidate = _evaluate_loss(
            model, df, best.coefficients + best.step(damping), threshold
        )
        if candidate.total <= best.total:
            best = candidate
            damping = max(damping / 10, _MIN_DAMPING)
        else:
            damping = min(damping * 10, 1.0)
        passes += 1
    return best


def _evaluate_loss(
    model: LinearModel, df: DataFrame, coefficients: np.ndarray, threshold: float
) -> _Loss:
    abs_error = F.abs("_residual")
    weighted_df = df.withColumn("_residual", model.residual(coefficients)).withColumn(
        "_weight", threshold / F.greatest(abs_error, F.lit(threshold))
    )
    factors = ["1", *map(quoted, model.predictors), "_residual"]
    upper_indices = np.triu_indices(len(factors))
    products_sql = ", ".join(
        f"sum(_weight * {factors[i]} * {factors[j]})"
        for i, j in zip(*upper_indices, strict=True)
    )
    loss = F.when(abs_error <= threshold, abs_error * abs_error / 2).otherwise(
        threshold * (abs_error - threshold / 2)
    )
    subtotals_df = weighted_df.groupBy((abs_error > threshold).alias("outlying")).agg(
        F.sum(loss).alias("loss"), F.expr(f"array({products_sql})").alias("products")
    )

    total_loss = 0.0
    cross_products = np.zeros((2, len(factors), len(factors)))
    for row in subtotals_df.collect():
        total_loss += row.loss
        matrix = cross_products[int(row.outlying)]
        matrix[upper_indices] = matrix.T[upper_indices] = row.products
    inliers, outliers = cross_products
    return _Loss(
        coefficients,
        total_loss,
        (inliers + outliers)[-1, :-1],
        inliers[:-1, :-1],
        outliers[:-1, :-1],
    )
