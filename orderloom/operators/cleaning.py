"""Cleaning steps shared by all tables, for both batch and streaming DataFrames."""

from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import parse_number, round_half_even
from orderloom.functions.text import normalize_name, null_if_marker, strip
from orderloom.functions.times import parse_time

_PADDED_KEY = "_padded_key"


def _columns_of_type(df: DataFrame, *data_types: str) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in data_types]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case. Raise ``ValueError`` if the normalized names collide."""
    names = [normalize_name(name) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"Several of the columns {df.columns} normalise to {collisions}"
        )
    return df.toDF(*names)


def normalize_missing_values(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Replace NaN and null markers such as ``N/A`` with null."""
    string_exprs = {
        name: null_if_marker(name) for name in _columns_of_type(df, "string")
    }
    float_exprs = {
        name: F.nanvl(name, F.lit(None))
        for name in _columns_of_type(df, "double", "float")
    }
    return df.withColumns(
        {
            name: expr
            for name, expr in (string_exprs | float_exprs).items()
            if name not in skip
        }
    )


def trim_string_columns(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Trim leading and trailing whitespace from every string column not in ``skip``."""
    return df.withColumns(
        {
            name: strip(name)
            for name in _columns_of_type(df, "string")
            if name not in skip
        }
    )


def trim_partition_key(raw_df: DataFrame, key: str) -> DataFrame:
    """Trim the partition key before :func:`clean_table`, keeping padded values in a helper column for deduplication."""
    if key not in _columns_of_type(raw_df, "string"):
        return raw_df
    return raw_df.withColumns(
        {key: strip(key), _PADDED_KEY: F.when(F.col(key) != strip(key), F.col(key))}
    )


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the given columns as timestamps, skipping missing or non-string ones; invalid values become null."""
    string_cols = _columns_of_type(df, "string")
    return df.withColumns(
        {name: parse_time(name) for name in columns if name in string_cols}
    )


def parse_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the given string columns as doubles; invalid values become null."""
    return df.withColumns({name: parse_number(F.col(name)) for name in columns})


def round_doubles(df: DataFrame, digits: int) -> DataFrame:
    """Round every double column of a report, half to even."""
    return df.withColumns(
        {
            name: round_half_even(F.col(name), digits)
            for name in _columns_of_type(df, "double")
        }
    )


def clean_table(
    raw_df: DataFrame,
    times: Iterable[str] = (),
    key: str | None = None,
    trimmed_cols: Collection[str] = (),
) -> DataFrame:
    """Clean a raw table: drop exact duplicates, then trim strings, then parse ``times`` as timestamps.

    The order matters: rows that differ only in whitespace padding are distinct records and are all kept.

    Pass ``key`` when rows that share it are known to be duplicates. The result is the same, but Spark then
    reads and shuffles only the columns that a query uses, and reuses that shuffle for joins on the key.
    List a column trimmed by :func:`trim_partition_key` in ``trimmed_cols`` to preserve the partitioning on it.
    """
    if key is None:
        return parse_timestamps(
            trim_string_columns(
                raw_df.dropDuplicates().drop(_PADDED_KEY), trimmed_cols
            ),
            times,
        )
    return parse_timestamps(
        trim_string_columns(raw_df.drop(_PADDED_KEY), trimmed_cols), times
    ).dropDuplicates([key])
