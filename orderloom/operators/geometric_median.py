"""The geometric median of each group of points: the position that minimizes the mean distance to them.

Iterating over all points would take dozens of passes. Instead, each group's points are binned into the cells
of a polar grid around an initial estimate, fine near the estimate and coarse far from it. This bounds the
number of weighted points per group, regardless of its size, so a single task can solve it.

Replacing points with their centroid never increases their mean distance to any position. The minimum for the
cells is therefore a lower bound for the true minimum, and one more pass over all points bounds the error.
Groups that have not converged are solved again on a grid around their updated centre.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import is_finite
from orderloom.operators.errors import NotConvergedError
from orderloom.operators.joins import lookup_join
from orderloom.operators.reshaping import union_all
from orderloom.runtime import materialize

RELATIVE_TOLERANCE = 1e-3
ABSOLUTE_TOLERANCE = 1e-6

# At most 129 sectors by 185 rings, whose radius grows from 1e-7 to 1e3.
_NUM_SECTORS = 128
_RINGS_PER_LOG_UNIT = 8
_INNERMOST_RADIUS = 1e-7
_OUTERMOST_RADIUS = 1e3

_CELL_TOLERANCE = 1e-5
_MAX_CELL_STEPS = 10_000

# Pickle the solver by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def geometric_medians(
    df: DataFrame, key: str, x: str, y: str, max_iterations: int = 5
) -> DataFrame:
    """Return each non-null key's geometric median: ``point_count``, ``centre_x``, ``centre_y`` and ``mean_distance``.

    Rows without two finite coordinates are skipped. Distances are Euclidean, and
    ``mean_distance`` is guaranteed to be within the module's tolerances of the minimum.
    """
    is_valid = F.col(key).isNotNull() & is_finite(F.col(x)) & is_finite(F.col(y))
    points = materialize(
        df.where(is_valid).select(key, F.col(x).alias("x"), F.col(y).alias("y"))
    )
    medians = [
        F.percentile_approx(axis, 0.5, 100).alias(f"centre_{axis}") for axis in "xy"
    ]
    estimates = materialize(points.groupBy(key).agg(*medians))
    has_converged = (
        F.col("mean_distance")
        <= F.col("lower_bound") * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE
    )
    converged_dfs = []
    for _ in range(max_iterations):
        centres = materialize(
            _solve_on_grid(lookup_join(points, estimates, key, "inner"), key)
        )
        centre_stats = materialize(
            lookup_join(points, centres, key, "inner")
            .groupBy(*centres.columns)
            .agg(
                F.count("*").alias("point_count"),
                F.avg(F.hypot(*_offsets_from_centre())).alias("mean_distance"),
            )
        )
        converged_dfs.append(centre_stats.where(has_converged))
        estimates = centre_stats.where(~has_converged).select(
            key, "centre_x", "centre_y"
        )
        if estimates.isEmpty():
            return union_all(converged_dfs).select(
                key, "point_count", "centre_x", "centre_y", "mean_distance"
            )
    raise NotConvergedError(
        f"No geometric median within tolerance for {key} {estimates.first()[key]}"
    )


def _offsets_from_centre() -> list[Column]:
    return [F.col(axis) - F.col(f"centre_{axis}") for axis in "xy"]


def _solve_on_grid(points: DataFrame, key: str) -> DataFrame:
    radius = F.least(
        F.greatest(F.hypot(*_offsets_from_centre()), F.lit(_INNERMOST_RADIUS)),
        F.lit(_OUTERMOST_RADIUS),
    )
    ring = F.floor(F.ln(radius) * _RINGS_PER_LOG_UNIT)
    sector = F.floor(F.atan2(*_offsets_from_centre()) * (_NUM_SECTORS / math.tau))
    # Use the minimum when all values are equal, since averaging them can introduce rounding error.
    centroid = [
        F.when(F.min(axis) == F.max(axis), F.min(axis))
        .otherwise(F.avg(axis))
        .alias(axis)
        for axis in "xy"
    ]
    cells = points.groupBy(key, ring, sector).agg(
        *centroid, F.count("*").alias("weight")
    )
    groups = cells.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("x", "y", "weight"))).alias("cells")
    )
    solve_udf = F.pandas_udf(
        _solve_groups, "centre_x double, centre_y double, lower_bound double"
    )
    return groups.select(
        key, solve_udf("cells.x", "cells.y", "cells.weight").alias("best")
    ).select(key, "best.*")


def _solve_groups(xs: pd.Series, ys: pd.Series, weights: pd.Series) -> pd.DataFrame:
    solutions = [
        _solve_weighted_median(x + 1j * y, w / w.sum())
        for x, y, w in zip(xs, ys, weights, strict=True)
    ]
    return pd.DataFrame(solutions, columns=["centre_x", "centre_y", "lower_bound"])


def _solve_weighted_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Return the geometric median of weighted points in the complex plane and a lower bound on the mean distance.

    Uses Weiszfeld's algorithm, modified to treat the nearest point exactly. This reaches a median that coincides
    with an input point, where the standard iteration would converge slowly and divide by zero.
    ``weights`` must sum to 1.
    """
    mean = centre = weights @ points
    for _ in range(_MAX_CELL_STEPS):
        offsets = points - centre
        distances = np.abs(offsets)
        nearest = distances.argmin()
        inv_dist_weights = weights / np.maximum(distances, 1e-100)
        inv_dist_weights[nearest] = 0.0
        neg_gradient = inv_dist_weights @ offsets

        # The nearest point's dual variable, bounded by its weight, offsets the gradient of the other points.
        # By duality, the residual bounds any further improvement.
        nearest_dual = (
            -neg_gradient * weights[nearest] / max(abs(neg_gradient), weights[nearest])
        )
        residual = neg_gradient + nearest_dual
        correction = (
            nearest_dual * offsets[nearest].conjugate()
            - residual * (mean - centre).conjugate()
        ).real
        lower_bound = (inv_dist_weights @ distances**2 + correction) / (
            1 + abs(residual)
        )
        if (
            weights @ distances
            <= lower_bound * (1 + _CELL_TOLERANCE) + _INNERMOST_RADIUS
        ):
            break

        direction = neg_gradient - offsets[nearest] * inv_dist_weights.sum()
        shrinkage = 1 - weights[nearest] / max(abs(direction), weights[nearest])
        centre = points[nearest] + direction * shrinkage / inv_dist_weights.sum()
    return centre.real, centre.imag, lower_bound
