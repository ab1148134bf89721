"""Most frequent values and distinct counts per key, without holding a key's values in memory.

Spark's ``mode`` and ``collect_set`` buffer all distinct values of a group in one task. Here the values are counted
first, which distributes a hot key across the cluster, and then reduced with constant-memory aggregates::

    count_values_by_key(payments, "order_id", ["payment_type"]).groupBy("order_id").agg(
        most_frequent("payment_type"), distinct_count("payment_type")
    )
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COUNT_COLUMN = "_occurrences"


def count_values_by_key(
    df: DataFrame, key: str, columns: Sequence[str], **measures: Column
) -> DataFrame:
    """Count each column's values per non-null key. Each output row holds one column's value; the rest are null.

    ``measures`` are additional aggregates computed in the same pass. They are populated only on the first
    column's rows, so summing them per key does not double-count input rows.
    """
    column_index = F.col("_turn")
    exploded_df = (
        df.filter(F.col(key).isNotNull())
        .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(len(columns) - 1))))
        .withColumns(
            {
                name: F.when(column_index == index, F.col(name))
                for index, name in enumerate(columns)
            }
        )
    )
    return exploded_df.groupBy(key, "_turn", *columns).agg(
        F.count("*").alias(_COUNT_COLUMN),
        *[
            F.when(column_index == 0, measure).alias(name)
            for name, measure in measures.items()
        ],
    )


def most_frequent(column: str) -> Column:
    """Aggregate :func:`count_values_by_key` output to the non-null mode (smallest on ties), or null if none."""
    value = F.col(column)
    return F.min(F.when(value.isNotNull(), F.struct(-F.col(_COUNT_COLUMN), value)))[
        column
    ]


def distinct_count(column: str) -> Column:
    """Aggregate :func:`count_values_by_key` output to the number of distinct non-null values."""
    return F.count(column)
