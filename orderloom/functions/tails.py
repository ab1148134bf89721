"""Upper-tail probabilities of test statistics, intended for small aggregated results.

The incomplete beta and gamma functions come from Apache Commons Math, which ships with Spark, and are called via
``reflect``. Tails are computed directly because ``1 - cdf`` loses precision for small probabilities.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-300

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"
_MAX_CRITICAL_VALUE = 2.0**30
_BISECTION_ITERATIONS = 85


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), F.lit(method), *double_args
    ).cast("double")
    probability = F.when(sum(double_args).isNotNull(), result)
    return F.when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)


def f_tail(f: Column, dof1: Column, dof2: Column) -> Column:
    """Return P(F > f) under the F-distribution."""
    return _call_special_function(
        "Beta",
        "regularizedBeta",
        F.try_divide(dof2, dof2 + dof1 * f),
        dof2 / 2,
        dof1 / 2,
    )


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return P(X > statistic) under the chi-square distribution."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return P(|T| > |t|) under Student's t-distribution."""
    return f_tail(t * t, F.lit(1), dof)


def t_tail(t: Column, dof: Column) -> Column:
    """Return P(T > t) under Student's t-distribution."""
    one_sided_p = t_two_sided_p_value(t, dof) / 2
    return (
        F.when(t < 0, 1 - one_sided_p)
        .when(one_sided_p < MIN_PROBABILITY, 0.0)
        .otherwise(one_sided_p)
    )


def t_critical(dof: Column, confidence: float) -> Column:
    """Find the two-sided critical t-value for the given confidence level by bisection."""

    def bisect_step(bounds: Column, _: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        is_too_low = t_two_sided_p_value(midpoint, dof) > 1 - confidence
        return F.when(is_too_low, F.array(midpoint, bounds[1])).otherwise(
            F.array(bounds[0], midpoint)
        )

    iterations = F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS))
    return F.when(
        dof > 0,
        F.aggregate(iterations, F.lit([0.0, _MAX_CRITICAL_VALUE]), bisect_step)[1],
    )
