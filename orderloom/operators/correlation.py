"""Pearson correlations of several columns in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import quoted
from orderloom.runtime import create_small_dataframe


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``column_x``, ``column_y`` and Pearson's ``r`` for each column pair, over rows where both are non-null.

    ``r`` is null if either column is constant on those rows. Grouping by pair gives one small aggregation with a
    map-side combine; five aggregates per pair in a single row would be too wide for code generation.
    """
    stack_args = ", ".join(
        f"{index}, CAST({quoted(x)} AS DOUBLE), CAST({quoted(y)} AS DOUBLE)"
        for index, (x, y) in enumerate(pairs)
    )
    stacked = df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)"
    ).dropna()
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    unclipped_r = F.try_divide(
        F.covar_pop("x", "y"), F.sqrt(F.covar_pop("x", "x") * F.covar_pop("y", "y"))
    )
    r = F.when(F.abs(unclipped_r) > 1, F.signum(unclipped_r)).otherwise(unclipped_r)
    correlations = stacked.groupBy("pair").agg(F.when(both_vary, r).alias("r"))
    indexed_pairs = [(index, x, y) for index, (x, y) in enumerate(pairs)]
    pair_names = create_small_dataframe(
        df.sparkSession, indexed_pairs, "pair int, column_x string, column_y string"
    )
    return pair_names.join(correlations, "pair", "left").drop("pair")


def lower_triangle_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Return the column pairs on and below the diagonal of a correlation matrix."""
    return [(x, y) for row, x in enumerate(columns) for y in columns[: row + 1]]
