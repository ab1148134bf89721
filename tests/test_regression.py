import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from orderloom.operators.errors import NotConvergedError
from orderloom.operators.huber import fit_huber
from orderloom.operators.regression import LinearModel
from orderloom.operators.residuals import compute_residual_diagnostics
from tests.support import textbook
from tests.support.comparing import (
    assert_row_values,
    assert_same_rows,
    run_reference_sql,
)

ONE_PREDICTOR_MODEL = LinearModel("y", ("x",))
TWO_PREDICTOR_MODEL = LinearModel("y", ("x", "z"))


def fit_reference_ols(model: LinearModel, pdf: pd.DataFrame) -> textbook.LeastSquares:
    return textbook.LeastSquares(pdf, model.response, model.predictors)


@pytest.fixture
def delivered(raw_dir) -> pd.DataFrame:
    return (
        run_reference_sql(raw_dir, "delivered_orders")
        .to_pandas()
        .sort_values("order_id")
    )


def test_simple_regression_matches_hand_computed_values(table):
    df = table(
        "x int, y int", [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5), (6, None), (None, 1)]
    )
    coefficients_df = ONE_PREDICTOR_MODEL.coefficients(
        ONE_PREDICTOR_MODEL.fit(df)
    ).select("term", "coef", "std_err")
    assert_same_rows(
        coefficients_df, [("const", 2.2, 0.88**0.5), ("x", 0.6, 0.08**0.5)]
    )
    assert_row_values(
        ONE_PREDICTOR_MODEL.goodness_of_fit(ONE_PREDICTOR_MODEL.fit(df)),
        {"n": 5, "r2": 0.6, "f": 4.5, "aic": 14.5195395},
    )
    expected_diagnostics = {
        "durbin_watson": 4.84 / 2.4,
        "condition_number": 8.3657463,
        "omnibus": None,
        "omnibus_p": None,
    }
    assert_row_values(
        compute_residual_diagnostics(ONE_PREDICTOR_MODEL, df, "x"), expected_diagnostics
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(x, 0.1 * x + 0.3, x % 3) for x in range(50)],
        [(x, 0.1, x % 3) for x in range(50)],
        [(0, 0.0, 1), (1, 0.0, 2), (0, 1.0, 4)],
    ],
    ids=["collinear", "constant", "too few"],
)
def test_degenerate_fit_raises_if_strict_and_returns_nulls_otherwise(table, rows):
    df = table("x int, z double, y int", rows).repartition(3)
    with pytest.raises(SparkRuntimeException, match="Cannot fit y on x, z"):
        TWO_PREDICTOR_MODEL.coefficients(TWO_PREDICTOR_MODEL.fit(df)).count()
    assert_row_values(
        TWO_PREDICTOR_MODEL.fit(df, strict=False),
        {"n": len(rows), "coef": None, "r2": None},
    )
    assert_same_rows(
        compute_residual_diagnostics(TWO_PREDICTOR_MODEL, df, "x", strict=False),
        [(len(rows), *[None] * 8)],
    )


def test_perfect_fit_has_null_residual_statistics(table):
    df = table(
        "x double, y double", [(x / 7, 0.3 * x + 0.1) for x in range(40)]
    ).repartition(3)
    assert_row_values(
        ONE_PREDICTOR_MODEL.goodness_of_fit(ONE_PREDICTOR_MODEL.fit(df)),
        {"r2": 1, "f": None, "f_p": None, "aic": None},
    )
    assert_same_rows(
        compute_residual_diagnostics(ONE_PREDICTOR_MODEL, df, "x").drop(
            "condition_number"
        ),
        [(40, *[None] * 7)],
    )
    assert_same_rows(
        fit_huber(ONE_PREDICTOR_MODEL, df, 1.0),
        [("const", 0.1, 40, 0.0), ("x", 2.1, 40, 0.0)],
    )


def test_constant_response_has_null_r2(table):
    df = table("x int, y double", [(x, 0.1) for x in range(50)]).repartition(3)
    assert_row_values(
        ONE_PREDICTOR_MODEL.goodness_of_fit(ONE_PREDICTOR_MODEL.fit(df)),
        {"r2": None, "adj_r2": None, "f": None},
    )


def test_fit_is_numerically_stable_with_large_offsets(table):
    df = table(
        "x double, y double",
        [(1e9 + x, 2.0 * x + (-1) ** (x // 2 + x)) for x in range(400)],
    )
    assert ONE_PREDICTOR_MODEL.fit(df.repartition(4)).first().coef[1] == pytest.approx(
        2.0, rel=1e-7
    )


def assert_minimal_huber_loss(
    coefficients: pd.DataFrame, reference_fit: textbook.LeastSquares, threshold: float
):
    assert set(coefficients.n) == {reference_fit.n}
    np.testing.assert_allclose(
        coefficients.mean_loss,
        reference_fit.huber_loss(coefficients.coef.to_numpy(), threshold),
    )
    assert coefficients.mean_loss[0] <= reference_fit.least_huber_loss(threshold) * (
        1 + 1e-8
    )


def test_huber_fit_converges_without_initial_inliers_and_raises_at_max_passes(table):
    noise = np.random.default_rng(5).normal(0, 3, 60)
    rows = [(x, x + noise[x] + (1e4 if x % 9 == 0 else 0)) for x in range(60)]
    df = table("x int, y double", rows)
    reference_fit = fit_reference_ols(
        ONE_PREDICTOR_MODEL, pd.DataFrame(rows, columns=["x", "y"])
    )
    assert np.abs(reference_fit.residuals).min() > 1
    assert_minimal_huber_loss(
        fit_huber(ONE_PREDICTOR_MODEL, df, 1.0).toPandas(), reference_fit, 1.0
    )
    with pytest.raises(NotConvergedError):
        fit_huber(ONE_PREDICTOR_MODEL, df, 1.0, max_passes=1)
