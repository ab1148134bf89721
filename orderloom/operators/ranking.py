"""Counts, percentages and top-k rankings. Ties are broken by the smaller key, so results are deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numeric import percent


def aggregate_by_key(df: DataFrame, key: str, **measures: Column) -> DataFrame:
    """Compute the named aggregates for each non-null value of ``key``."""
    grouped = df.filter(F.col(key).isNotNull()).groupBy(key)
    return grouped.agg(*[measure.alias(name) for name, measure in measures.items()])


def percent_of_total(measure: Column | str) -> Column:
    """Return each row's percentage of the column total. Runs in a single partition, so use it on aggregated data."""
    return percent(measure, F.sum(measure).over(Window.partitionBy()))


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in sort order with their ``position``. Each task emits at most ``n`` rows."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_k_groups(
    df: DataFrame, key: str, k: int, by: str, **measures: Column
) -> DataFrame:
    """Return the top ``k`` non-null values of ``key``, ranked by the measure ``by``, with their ``position``.

    Each measure also gets an ``overall_<name>`` column computed over all rows, including those with a null key.
    """
    rollup_df = df.rollup(key).agg(
        (F.grouping(key) == 1).alias("_overall"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    candidates_df = rollup_df.filter(F.col("_overall") | F.col(key).isNotNull())
    top_groups_df = top_n_rows(
        candidates_df, k + 1, F.desc("_overall"), F.desc(by), key
    )
    overall_cols = {
        f"overall_{name}": F.first(name).over(Window.orderBy("position"))
        for name in measures
    }
    return (
        top_groups_df.withColumns(overall_cols)
        .filter(~F.col("_overall"))
        .select(
            (F.col("position") - 1).alias("position"), key, *measures, *overall_cols
        )
    )


def filter_to_top_groups(
    df: DataFrame, key: str, k: int, weight: str | None = None
) -> DataFrame:
    """Filter to the ``k`` most frequent non-null values of ``key``, optionally weighted by the column ``weight``."""
    group_sizes_df = aggregate_by_key(
        df, key, _size=F.sum(weight) if weight else F.count("*")
    )
    top_groups_df = group_sizes_df.orderBy(F.desc("_size"), key).limit(k)
    return df.join(F.broadcast(top_groups_df), key, "left_semi").select(*df.columns)
