"""Exact data quality metrics. Each is an aggregation, so hot keys and duplicate rows do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import null_to_zero, percent
from orderloom.functions.text import quoted
from orderloom.operators.reshaping import unpivot_columns

# Types whose distinct values remain distinct when cast to string.
_STRING_CASTABLE_TYPES = (
    "string",
    "int",
    "bigint",
    "decimal",
    "double",
    "boolean",
    "date",
    "timestamp_ntz",
)


def row_null_count(df: DataFrame) -> Column:
    """Return an expression that counts the nulls in each row of ``df``."""
    return F.expr(
        " + ".join(f"CAST({quoted(name)} IS NULL AS INT)" for name in df.columns)
    )


def compute_table_size(df: DataFrame, **measures: Column) -> DataFrame:
    """Return one row with ``row_count``, ``column_count`` and any additional named aggregates."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        *[measure.alias(name) for name, measure in measures.items()],
    )


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Return grouping keys that identify distinct rows and are much cheaper to shuffle than full rows.

    The keys are a SHA-256 of the values truncated to 128 bits, plus any columns that cannot be cast to string
    unambiguously. The probability of any hash collision among a trillion distinct rows is below 1e-14.
    """
    hashed_types = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype.partition("(")[0] in _STRING_CASTABLE_TYPES
    }

    def encode_field(name: str) -> Column:
        value = F.col(quoted(name))
        text = (
            F.when(value == 0, 0.0).otherwise(value)
            if hashed_types[name] == "double"
            else value
        ).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )

    digest = F.substring(
        F.unhex(F.sha2(F.concat(F.lit(""), *map(encode_field, hashed_types)), 256)),
        1,
        16,
    )
    return [
        digest.alias("_digest"),
        *[F.col(quoted(name)) for name in df.columns if name not in hashed_types],
    ]


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the table's size, column names, null count and duplicate row count."""
    frequency = F.col("_copies")
    distinct_df = df.groupBy(
        *row_fingerprint(df), row_null_count(df).alias("_nulls")
    ).agg(F.count("*").alias("_copies"))
    return distinct_df.agg(
        null_to_zero(F.sum(frequency)).alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(",".join(df.columns)).alias("column_names"),
        null_to_zero(F.sum(frequency * F.col("_nulls"))).alias("missing_cells"),
        null_to_zero(F.sum(frequency - 1)).alias("duplicate_rows"),
    )


def count_missing_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per column with its null count (``missing_count``) and percentage (``missing_pct``)."""
    names = list(columns or df.columns)
    totals_df = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.isnull(name)).alias(name) for name in names],
    )
    null_counts_df = unpivot_columns(
        totals_df, names, keep=["_rows"], into=("column_name", "missing_count")
    )
    return null_counts_df.withColumn(
        "missing_pct", percent("missing_count", "_rows")
    ).drop("_rows")


def check_key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return one row of uniqueness metrics for ``key``.

    ``duplicate_keys`` counts the rows after the first for each key, treating all nulls as a single key.
    """
    row_count = F.col("_rows")
    has_key = F.col(key).isNotNull()
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .agg(
            null_to_zero(F.sum(row_count)).alias("row_count"),
            null_to_zero(F.sum(F.when(~has_key, row_count))).alias("null_keys"),
            F.count(key).alias("unique_keys"),
            null_to_zero(F.sum(row_count - 1)).alias("duplicate_keys"),
            null_to_zero(F.max(F.when(has_key, row_count))).alias("max_rows_per_key"),
        )
    )


def compute_key_coverage(
    left_df: DataFrame, left_key: str, right_df: DataFrame, right_key: str
) -> DataFrame:
    """Return one row counting matched, unmatched and null-key left rows, and unreferenced right keys.

    The key columns are unioned and aggregated instead of joined, so duplicate keys cannot cause fan-out.
    """
    left_keys_df = left_df.select(
        F.col(left_key).alias("key"), F.lit(True).alias("is_left")
    )
    right_keys_df = right_df.select(
        F.col(right_key).alias("key"), F.lit(False).alias("is_left")
    )
    key_stats_df = (
        left_keys_df.unionByName(right_keys_df)
        .groupBy("key")
        .agg(
            F.count_if("is_left").alias("uses"),
            F.bool_or(~F.col("is_left")).alias("is_known"),
        )
    )
    return key_stats_df.selectExpr(
        "coalesce(sum(uses), 0) AS left_rows",
        "coalesce(sum(uses) FILTER (WHERE key IS NULL), 0) AS null_key_rows",
        "coalesce(sum(uses) FILTER (WHERE key IS NOT NULL AND is_known), 0) AS matched_rows",
        "coalesce(sum(uses) FILTER (WHERE key IS NOT NULL AND NOT is_known), 0) AS unmatched_rows",
        "count_if(key IS NOT NULL AND uses = 0) AS unused_right_keys",
    )
