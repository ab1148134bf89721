"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import quoted


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    in_place: bool = False,
) -> DataFrame:
    """Join a fact table to a lookup table with one row per key, appending the lookup's non-key columns.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits skewed
    partitions, but only when both sides come directly from a shuffle, which is not true of a lookup just
    grouped by its key. Adding the key's hash to the join condition forces that shuffle.

    Set ``in_place`` to avoid shuffling a fact table that is already evenly partitioned by the join key.
    """
    key_aliases = {
        key: f"_lookup_key_{index}"
        for index, key in enumerate([on] if isinstance(on, str) else on)
    }
    fact_types = dict(fact_df.dtypes)
    conditions = [
        f"{quoted(key)} = {alias}"
        + (
            ""
            if in_place
            else f" AND hash({quoted(key)}) = hash(try_cast({alias} AS {fact_types[key]}))"
        )
        for key, alias in key_aliases.items()
    ]
    joined_df = fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*key_aliases.values())
