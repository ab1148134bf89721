"""Single-pass estimates for inputs too large to profile exactly. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import quoted
from orderloom.operators.reshaping import unpivot_columns

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    rank_error: float,
    **probabilities: float,
) -> DataFrame:
    """Return the exact ``value_count`` and named approximate quantiles per group and column with non-null values."""
    long_df = unpivot_columns(
        df, {name: F.col(name).cast("double") for name in columns}, keep=by
    )
    estimates = F.percentile_approx(
        "value", list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return (
        long_df.filter(F.col("value").isNotNull())
        .groupBy(*by, "column_name")
        .agg(
            F.count("*").alias("value_count"),
            *[estimates[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact non-null ``value_count`` and its ``approx_distinct`` count."""

    def build_stats_sql(name: str) -> str:
        sketch = (
            f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {_REGISTER_BITS})"
        )
        return f"struct(count({name}) AS value_count, hll_sketch_estimate({sketch}) AS approx_distinct) AS {name}"

    stats_df = df.selectExpr(*[build_stats_sql(quoted(name)) for name in df.columns])
    return unpivot_columns(stats_df, df.columns).select("column_name", "value.*")


def estimate_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values in at least ``min_share`` of a column's non-null rows, as strings, with ``approx_rows``.

    There are no false negatives, and no value below half of ``min_share`` is reported.
    """
    report_threshold = 0.75 * min_share
    max_hot_keys = math.ceil(2 / min_share)
    # Tracking this many items keeps the sketch's count error below a tenth of min_share.
    max_items_tracked = 20 * max_hot_keys
    long_df = unpivot_columns(
        df, {name: F.col(name).cast("string") for name in columns}
    )
    top_k_df = (
        long_df.filter(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k(value, {max_hot_keys}, {max_items_tracked})").alias(
                "leaders"
            ),
            F.count("*").alias("total_rows"),
        )
    )
    candidates_df = top_k_df.select(
        "column_name",
        F.inline("leaders").alias("key_value", "approx_rows"),
        "total_rows",
    )
    return candidates_df.filter(
        F.col("approx_rows") >= F.col("total_rows") * report_threshold
    )
