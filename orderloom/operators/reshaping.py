"""Helpers for unpivoting columns and unioning tables into long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_columns(
    df: DataFrame,
    columns: Mapping[str, Column] | Sequence[str],
    keep: Sequence[str] = (),
    into: tuple[str, str] = ("column_name", "value"),
) -> DataFrame:
    """Unpivot to one name/value row per input row and column. Columns may be given as expressions.

    Unlike with ``DataFrame.unpivot``, Spark recognises two uses of the result as the same subplan and reuses it.
    """
    col_exprs = (
        columns
        if isinstance(columns, Mapping)
        else {name: F.col(name) for name in columns}
    )
    stack_args = [
        arg for name, expr in col_exprs.items() for arg in (F.lit(name), expr)
    ]
    return df.select(*keep, F.stack(F.lit(len(col_exprs)), *stack_args).alias(*into))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Combine tables with :func:`union_all`, prepending a column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
