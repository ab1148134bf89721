"""Exact quantiles and ranks that never sort or buffer a whole group in one task.

All computations start from a *frequency table* with the columns ``value`` and ``frequency``; its other columns
are the grouping keys. Equal values are pre-aggregated before the first shuffle, however many rows share them.

Values are ranked using logarithmic buckets about 0.4% wide. One window computes a running total over a group's
buckets, a few thousand rows, and a second sorts the distinct values within each bucket. For amounts in cents
or durations in seconds, neither window grows with the row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import quoted
from orderloom.operators.joins import lookup_join
from orderloom.operators.reshaping import unpivot_columns
from orderloom.runtime import materialize

_BUCKETS_PER_LOG_UNIT = 256


def build_frequency_table(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build the frequency table ``(*by, column_name, value, frequency)``, including counts of nulls."""
    long_df = unpivot_columns(
        df, {name: F.col(name).cast("double") for name in columns}, keep=by
    )
    return long_df.groupBy(*by, "column_name", "value").agg(
        F.count("*").alias("frequency")
    )


def get_group_columns(counts: DataFrame) -> list[str]:
    """Return the grouping columns of a frequency table."""
    return [name for name in counts.columns if name not in ("value", "frequency")]


def compute_quantiles(
    counts: DataFrame,
    covering: Mapping[str, float] | None = None,
    **probabilities: float,
) -> DataFrame:
    """Return ``value_count``, ``mean`` and the named quantiles (e.g. ``median=0.5``) per group with non-null values.

    The q-quantile of n sorted values is linearly interpolated at the zero-based position q * (n - 1). Quantiles
    named in ``covering`` are discrete instead: the smallest value whose cumulative distribution is at least q.
    """
    group_cols = get_group_columns(counts)
    positions = {
        name: f"((value_count - 1) * {float(q)}D)" for name, q in probabilities.items()
    }
    for name, q in (covering or {}).items():
        positions[name] = f"double(greatest(ceil(value_count * {float(q)}BD), 1) - 1)"
    values_df = _with_value_buckets(counts)
    predicate = " OR ".join(
        _covers_position_sql(pos, "_before_band", "_in_band")
        for pos in positions.values()
    )
    cumulative_df = _with_cumulative_counts(
        values_df,
        _compute_bucket_totals(values_df, group_cols).filter(predicate),
        group_cols,
    )
    return cumulative_df.groupBy(*group_cols, "value_count").agg(
        F.max("mean").alias("mean"),
        *[_interpolate(pos).alias(name) for name, pos in positions.items()],
    )


def compute_mean_ranks(counts: DataFrame) -> DataFrame:
    """Return the non-null values with their ascending ``rank`` among their group's ``value_count`` rows.

    Ranks start at 1, and ties receive their average rank.
    """
    group_cols = get_group_columns(counts)
    values_df = _with_value_buckets(counts)
    rank = F.col("smaller") + (F.col("frequency") + 1) / 2
    cumulative_df = _with_cumulative_counts(
        values_df, _compute_bucket_totals(values_df, group_cols), group_cols
    )
    return cumulative_df.select(*counts.columns, rank.alias("rank"), "value_count")


def with_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_rank``, each row's mean rank among all non-null values of the column."""
    result_df = materialize(df)
    ranks_df = materialize(
        compute_mean_ranks(build_frequency_table(result_df, columns))
    )
    for name in columns:
        # Materialize each lookup separately so Spark can broadcast low-cardinality ones and avoid a skewed shuffle.
        lookup_df = materialize(
            ranks_df.filter(F.col("column_name") == name).select("value", "rank")
        )
        keyed_df = result_df.withColumn("_value", F.col(name).cast("double"))
        result_df = lookup_join(
            keyed_df, lookup_df.toDF("_value", f"{name}_rank"), "_value"
        )
    return result_df.drop("_value")


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with the exact median of their column. All-null columns stay null."""
    medians_df = compute_quantiles(build_frequency_table(df, columns), median=0.5)
    median_exprs = [
        F.max(F.when(F.col("column_name") == name, F.col("median"))) for name in columns
    ]
    with_medians_df = df.withColumn(
        "_medians", medians_df.agg(F.array(*median_exprs)).scalar()
    )
    imputed_cols = {
        name: F.coalesce(name, F.col("_medians")[index])
        for index, name in enumerate(columns)
    }
    return with_medians_df.withColumns(imputed_cols).drop("_medians")


def _with_value_buckets(counts: DataFrame) -> DataFrame:
    bucket = F.expr(
        f"floor(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT})"
    )
    return counts.filter("value IS NOT NULL").withColumn("_band", bucket)


def _compute_bucket_totals(
    values_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the row counts in and before each bucket, along with the count and mean of its group."""
    buckets_df = values_df.groupBy(*group_cols, "_band").agg(
        F.expr("sum(frequency) AS _in_band"), F.expr("sum(value * frequency) AS _sum")
    )
    partition_clause = f"PARTITION BY {', '.join(map(quoted, group_cols))}"
    return buckets_df.withColumn("_address", F.struct(*group_cols, "_band")).selectExpr(
        "_address",
        "_in_band",
        f"sum(_in_band) OVER ({partition_clause} ORDER BY _band) - _in_band AS _before_band",
        f"sum(_in_band) OVER ({partition_clause}) AS value_count",
        f"sum(_sum) OVER ({partition_clause}) / sum(_in_band) OVER ({partition_clause}) AS mean",
    )


def _with_cumulative_counts(
    values_df: DataFrame, buckets_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the values in the given buckets with ``smaller``, the group's count of rows with a lower value."""
    # A struct join key matches even when a grouping column is null. It also stops Spark from pushing null
    # filters down to only one side, so both sides reuse the same shuffle of the frequency table.
    joined_df = values_df.withColumn("_address", F.struct(*group_cols, "_band")).join(
        buckets_df, "_address"
    )
    smaller_count_sql = "_before_band + sum(frequency) OVER (PARTITION BY _address ORDER BY value) - frequency"
    return joined_df.withColumn("smaller", F.expr(smaller_count_sql))


def _covers_position_sql(position: str, start: str, length: str) -> str:
    """Build a SQL predicate for whether a range of sorted rows contains the floor or ceiling of ``position``."""
    return f"({position} > {start} - 1 AND {position} < {start} + {length})"


def _interpolate(position: str) -> Column:
    """Build an aggregate that interpolates at ``position``, starting from the nearer bound to stay within both."""
    neighbour = (
        f"IF({_covers_position_sql(position, 'smaller', 'frequency')}, value, NULL)"
    )
    low = f"min({neighbour})"
    high = f"max({neighbour})"
    fraction = f"({position} % 1)"
    return F.expr(f"""
        CASE
            WHEN {low} = {high} THEN {low}
            WHEN {fraction} < 0.5 THEN {low} + ({high} - {low}) * {fraction}
            ELSE {high} - ({high} - {low}) * (1 - {fraction})
        END
    """)
