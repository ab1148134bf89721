"""Distributed prefix sums over a table of any size, using only DataFrame operations.

Rows are grouped into *cells*, contiguous ranges of the sort order. Prefix sums of the cell totals are computed first;
each row then adds the preceding rows in its own cell. No window is larger than a cell, and wide rows are shuffled once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import get_shuffle_partitions
from orderloom.runtime import materialize


def hash_slice(df: DataFrame, hash_col: str) -> Column:
    """Return the leading bits of a 64-bit hash, to spread a skewed cell across all tasks while preserving hash order."""
    return F.shiftright(hash_col, 64 - get_shuffle_partitions(df).bit_length())


def _exclusive_prefix_sum(
    measure: str, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(measure).over(window) - F.col(measure)


def cell_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    cell_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum each measure per cell and add ``<measure>_before``, the total of the preceding cells in the same group."""
    sums = [F.sum(name).alias(name) for name in measures]
    cells = (
        df.groupBy(*group_cols, *cell_cols)
        .agg(*sums)
        .repartitionByRange(*group_cols, *cell_cols)
    )
    # Range partition boundaries are sampled, so materialize to keep both downstream reads consistent.
    cells = materialize(cells.withColumn("range", F.spark_partition_id()))
    offset_exprs = [
        _exclusive_prefix_sum(name, group_cols, ["range"]).alias(f"{name}_before")
        for name in measures
    ]
    range_offsets = (
        cells.groupBy(*group_cols, "range")
        .agg(*sums)
        .select(*group_cols, "range", *offset_exprs)
    )
    return materialize(
        add_offsets(
            cells, range_offsets, [*group_cols, "range"], cell_cols, measures
        ).drop("range")
    )


def add_offsets(
    df: DataFrame,
    offsets: DataFrame,
    cell_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_before`` to each row: its cell's offset plus the sum of the preceding rows in that cell.

    Additional columns in ``offsets`` are carried through the join, and may include a measure shared by all rows in
    a cell. Cell keys must not be null.
    """
    # Use a left join: an inner join adds a null filter that makes Spark compute the join keys twice.
    joined = df.join(
        offsets.drop(*set(measures).intersection(df.columns)), list(cell_cols), "left"
    )
    totals = {
        f"{name}_before": F.col(f"{name}_before")
        + _exclusive_prefix_sum(name, cell_cols, order_cols)
        for name in measures
    }
    return joined.withColumns(totals)
