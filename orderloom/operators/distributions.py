"""Exact summary statistics, outliers, histograms and box plots.

Most of these functions take a frequency table (see :mod:`orderloom.operators.quantiles`) and read it more than once.
Groups with a null in their key are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import clip_upper, null_to_zero, percent
from orderloom.operators.joins import lookup_join
from orderloom.operators.quantiles import (
    build_frequency_table,
    get_group_columns,
    compute_quantiles,
)
from orderloom.runtime import materialize, create_small_dataframe

# The outlier bounds (Tukey's fences) lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles of each column, ignoring nulls."""
    counts = materialize(build_frequency_table(df, columns))
    quartiles = compute_quantiles(counts, p25=0.25, p50=0.5, p75=0.75)
    sum_of_squares = F.sum(
        F.pow(F.col("value") - F.col("mean"), 2) * F.col("frequency")
    )
    summary = (
        lookup_join(counts, quartiles, "column_name", "inner")
        .groupBy("column_name")
        .agg(
            *[F.max(name).alias(name) for name in ("value_count", "mean")],
            F.sqrt(F.try_divide(sum_of_squares, F.max("value_count") - 1)).alias("std"),
            F.min("value").alias("min"),
            *[F.max(name).alias(name) for name in ("p25", "p50", "p75")],
            F.max("value").alias("max"),
        )
    )
    return _include_all_columns(summary, columns).fillna({"value_count": 0})


def compute_iqr_bounds(counts: DataFrame) -> DataFrame:
    """Compute ``q1``, ``median``, ``q3`` and the outlier bounds ``iqr_lower`` and ``iqr_upper`` per group."""
    margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    return compute_quantiles(counts, q1=0.25, median=0.5, q3=0.75).withColumns(
        {"iqr_lower": F.col("q1") - margin, "iqr_upper": F.col("q3") + margin}
    )


def count_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's IQR bounds and outlier count, also as a percentage of all rows."""
    counts = materialize(build_frequency_table(df, columns))
    summary = (
        lookup_join(counts, compute_iqr_bounds(counts), "column_name")
        .groupBy("column_name", "iqr_lower", "iqr_upper")
        .agg(
            _outlier_count().alias("outlier_count"),
            percent(_outlier_count(), F.sum("frequency")).alias("outlier_pct"),
        )
    )
    return _include_all_columns(summary, columns).fillna({"outlier_count": 0})


def find_outlier_rows(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's IQR bounds, with those bounds and a low or high ``side``."""
    non_null = materialize(df.dropna(subset=[column, *by]))
    bounds = materialize(
        compute_iqr_bounds(build_frequency_table(non_null, [column], by)).select(
            *by, "iqr_lower", "iqr_upper"
        )
    )
    side = F.when(F.col(column) < F.col("iqr_lower"), "low").otherwise("high")
    return (
        lookup_join(non_null, bounds, by, "inner")
        .filter(_is_outlier(column))
        .withColumn("side", side)
    )


def cap_at_quantile(counts: DataFrame, probability: float) -> DataFrame:
    """Return the frequency table with values capped at their group's quantile."""
    group_cols = get_group_columns(counts)
    with_cap = lookup_join(
        counts, compute_quantiles(counts, cap=probability), group_cols, "inner"
    )
    capped = clip_upper(F.col("value"), F.col("cap")).alias("value")
    return with_cap.groupBy(*group_cols, capped).agg(
        F.sum("frequency").alias("frequency")
    )


def compute_histogram(counts: DataFrame, num_bins: int) -> DataFrame:
    """Compute an equal-width histogram per group: the 1-based ``bin``, its edges and its ``frequency``.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are kept. The range
    of a group with a single value is widened by 0.5 on each side.
    """
    group_cols = get_group_columns(counts)
    value = F.col("value")
    low = F.col("_low")
    high = F.col("_high")
    non_null = counts.filter(value.isNotNull())
    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = non_null.groupBy(*group_cols).agg(
        (F.min(value) - margin).alias("_low"), (F.max(value) + margin).alias("_high")
    )
    width = (high - low) / num_bins

    def upper_edge(bin_number: Column) -> Column:
        return F.when(bin_number == num_bins, high).otherwise(low + bin_number * width)

    # Floating-point division can assign a value to an adjacent bin, so check the estimate against the edges.
    estimated_bin = F.floor((value - low) / width) + 1
    bin_number = (
        F.when(value < upper_edge(estimated_bin - 1), estimated_bin - 1)
        .when(value >= upper_edge(estimated_bin), estimated_bin + 1)
        .otherwise(estimated_bin)
    )
    binned = lookup_join(non_null, ranges, group_cols, "inner").select(
        *ranges.columns,
        F.least(bin_number, F.lit(num_bins)).cast("int").alias("bin"),
        "frequency",
    )
    empty_bins = ranges.dropna(subset=group_cols).select(
        "*",
        F.explode(F.sequence(F.lit(1), F.lit(num_bins))).alias("bin"),
        F.lit(0).alias("frequency"),
    )
    edges = [
        upper_edge(F.col("bin") - 1).alias("bin_lower"),
        upper_edge(F.col("bin")).alias("bin_upper"),
    ]
    all_bins = binned.unionByName(empty_bins).groupBy(*group_cols, "bin", *edges)
    return all_bins.agg(F.sum("frequency").alias("frequency"))


def compute_box_plot_stats(counts: DataFrame) -> DataFrame:
    """Return one row of quartiles, whiskers, ``flier_count`` and ``maximum`` for a single-group frequency table.

    A whisker ends at the most extreme value within the IQR bounds, but never inside the box.
    """
    inlier = F.when(~_is_outlier("value"), F.col("value"))
    return lookup_join(
        counts, compute_iqr_bounds(counts), get_group_columns(counts), "inner"
    ).agg(
        *[F.max(name).alias(name) for name in ("q1", "median", "q3")],
        F.min(F.least(inlier, "q1")).alias("whisker_low"),
        F.max(F.greatest(inlier, "q3")).alias("whisker_high"),
        _outlier_count().alias("flier_count"),
        F.max("value").alias("maximum"),
    )


def _is_outlier(column: str) -> Column:
    return (F.col(column) < F.col("iqr_lower")) | (F.col(column) > F.col("iqr_upper"))


def _outlier_count() -> Column:
    return null_to_zero(F.sum(F.when(_is_outlier("value"), F.col("frequency"))))


def _include_all_columns(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ensure the summary has a row for every column, including columns with no values."""
    names = create_small_dataframe(
        summary.sparkSession, zip(columns), "column_name string"
    )
    return names.join(summary, "column_name", "left")
