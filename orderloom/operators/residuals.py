"""OLS regression diagnostics: residual normality, residual autocorrelation and the condition number."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numeric import null_to_zero
from orderloom.functions.tails import chi_square_tail
from orderloom.operators.regression import LinearModel
from orderloom.runtime import materialize

_MIN_OMNIBUS_SAMPLES = 8
_RANGES_PER_TASK = 8

# Z-scores for the skewness and kurtosis of m values (D'Agostino, Belanger and D'Agostino, 1990).
_Z_SCORE_EXPRS = (
    "3 * (m * m + 27 * m - 70) * (m + 1) * (m + 3) / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) AS beta2",
    "sqrt(2 * (beta2 - 1)) - 1 AS w2",
    "asinh(skew * sqrt((m + 1) * (m + 3) * (w2 - 1) / (12 * (m - 2)))) / sqrt(ln(w2) / 2) AS skew_score",
    "24 * m * (m - 2) * (m - 3) / ((m + 1) * (m + 1) * (m + 3) * (m + 5)) AS kurtosis_variance",
    "(kurtosis - 3 * (m - 1) / (m + 1)) / sqrt(kurtosis_variance) AS x",
    "216 * pow((m * m - 5 * m + 2) / ((m + 7) * (m + 9)), 2)"
    " * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3)) AS beta1",
    "6 + 8 * (2 + sqrt(beta1 + 4)) / beta1 AS a",
    "cbrt(try_divide(1 - 2 / a, 1 + x * sqrt(2 / (a - 4)))) AS root",
    "(1 - 2 / (9 * a) - root) / sqrt(2 / (9 * a)) AS kurtosis_score",
)


def compute_residual_diagnostics(
    model: LinearModel, df: DataFrame, order_by: str, strict: bool = True
) -> DataFrame:
    """Fit the model and return one row of residual diagnostics; see :meth:`LinearModel.fit` for ``strict``.

    ``order_by`` must be a unique column; it orders the residuals for the Durbin-Watson statistic.
    A normal distribution has ``kurtosis`` 3. For a perfect fit, only ``n`` and ``condition_number`` are non-null.
    """
    training_df = materialize(
        model.complete_cases(df).select(*dict.fromkeys([order_by, *model.columns]))
    )
    fit = model.fit(training_df, strict).first()
    residual = model.residual(fit.coef) if fit.sse else F.lit(0.0)
    condition_number = _condition_number(np.array(fit.moments)) if fit.coef else None
    sums_df = _aggregate_residuals(
        training_df.select(F.col(order_by).alias("key"), residual.alias("e"))
    )

    # With an intercept the residuals have zero mean, so their power sums give the central moments.
    stats_df = sums_df.selectExpr(
        "n",
        f"CASE WHEN n >= {_MIN_OMNIBUS_SAMPLES} THEN CAST(n AS DOUBLE) END AS m",
        "try_divide(cubes * sqrt(n), pow(squares, 1.5)) AS skew",
        "try_divide(fourths * n, pow(squares, 2)) AS kurtosis",
        "try_divide(steps, squares) AS durbin_watson",
    )
    tests_df = stats_df.selectExpr("*", *_Z_SCORE_EXPRS).selectExpr(
        *stats_df.columns,
        "n / 6 * (pow(skew, 2) + pow(kurtosis - 3, 2) / 4) AS jarque_bera",
        "pow(skew_score, 2) + pow(kurtosis_score, 2) AS omnibus",
    )
    return tests_df.select(
        *["n", "skew", "kurtosis", "jarque_bera"],
        chi_square_tail(F.col("jarque_bera"), F.lit(2)).alias("jarque_bera_p"),
        "omnibus",
        chi_square_tail(F.col("omnibus"), F.lit(2)).alias("omnibus_p"),
        "durbin_watson",
        F.lit(condition_number).cast("double").alias("condition_number"),
    )


def _with_key_ranges(df: DataFrame) -> DataFrame:
    """Add ``range``, the index of the range containing each row's ``key``, using binary search.

    The boundaries are the keys with the smallest hashes, a few per task. Unlike with range partitioning, they are
    known before any shuffle, so a window over the ranges needs only one shuffle.
    """
    n_boundaries = _RANGES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = df.select("key").orderBy(F.xxhash64("key"), "key").limit(n_boundaries)
    with_boundaries_df = df.withColumn(
        "borders", sample_df.agg(F.sort_array(F.collect_list("key"))).scalar()
    )
    strides = F.lit([1 << bit for bit in reversed(range(n_boundaries.bit_length()))])

    def advance_index(index: Column, stride: Column) -> Column:
        return index + F.when(
            F.try_element_at("borders", index + stride) <= F.col("key"), stride
        ).otherwise(0)

    return with_boundaries_df.withColumn(
        "range", F.aggregate(strides, F.lit(0), advance_index)
    ).drop("borders")


def _aggregate_residuals(residuals_df: DataFrame) -> DataFrame:
    """Return one row with the power sums of ``e`` and its sum of squared successive differences (``steps``).

    Each range is sorted by ``key`` independently. Differences across range boundaries are then added using the
    first and last residual of each range.
    """
    e = F.col("e")
    with_ranges_df = _with_key_ranges(residuals_df)
    diff = e - F.lag(e).over(Window.partitionBy("range").orderBy("key"))
    is_last = F.lead(e).over(Window.partitionBy("range").orderBy("key")).isNull()
    range_stats_df = (
        with_ranges_df.withColumns({"step": diff, "is_last": is_last})
        .groupBy("range")
        .agg(
            F.count("*").alias("n"),
            F.sum(e * e).alias("squares"),
            F.sum(e * e * e).alias("cubes"),
            F.sum(e * e * e * e).alias("fourths"),
            F.sum(F.col("step") * F.col("step")).alias("inner_steps"),
            F.max(F.when(F.col("step").isNull(), e)).alias("first"),
            F.max(F.when(F.col("is_last"), e)).alias("last"),
        )
    )
    boundary_diff = F.col("first") - F.lag("last").over(Window.orderBy("range"))
    squared_diffs = null_to_zero("inner_steps") + null_to_zero(boundary_diff**2)
    totals = [
        null_to_zero(F.sum(name)).alias(name)
        for name in ("n", "squares", "cubes", "fourths", "steps")
    ]
    return range_stats_df.withColumn("steps", squared_diffs).agg(*totals)


def _condition_number(moments: np.ndarray) -> float:
    """Compute the ratio of the design matrix's largest to smallest singular value from the moments of a fit."""
    means = moments[0, 1:-1]
    covariance = moments[1:-1, 1:-1]
    # This triangular factor has the design matrix's singular values up to scale, without squaring their ratio.
    r_factor = np.block(
        [[1.0, means], [np.zeros((len(means), 1)), np.linalg.cholesky(covariance).T]]
    )
    return float(np.linalg.cond(r_factor))
