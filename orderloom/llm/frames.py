"""DataFrame helpers shared by the operators: text annotation, joins by id and pass-through columns."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderloom.functions.text import quoted
from orderloom.runtime import materialize

MAX_BATCH_BYTES = 1 << 20
BROADCAST_ROWS = 1_000_000


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, stop)`` ranges, each with total weight at most ``limit`` or a single element."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings; invalid UTF-8 becomes replacement characters."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def annotate(
    docs: DataFrame,
    schema: str,
    compute: Callable[..., Mapping[str, Sequence]],
    *extra_cols: Column,
    piece_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of the texts and any ``extra_cols``.

    No shuffle is needed, and other columns stay in the JVM. ``compute`` receives whole texts in batches of about
    ``piece_bytes``, which bounds its memory use regardless of the session's Arrow batch size.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy() + 64
        chunks = [pa.array([], pa.struct(fields))]
        for start, stop in split_by_weight(sizes, piece_bytes):
            outputs = compute(*(column[start:stop] for column in columns))
            values = [pa.array(outputs[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(values, fields=fields))
        return pa.concat_arrays(chunks)

    result = F.arrow_udf(annotate_batch, struct)(
        F.col("text").cast("string"), *extra_cols
    )
    return docs.withColumns({name: result[name] for name in struct.names})


def join_by_id(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Join wide rows to a narrow, materialized table keyed by id.

    Broadcast up to ``BROADCAST_ROWS`` ids to avoid shuffling the wide rows. Larger tables use a shuffle join.
    """
    return rows.join(
        F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, key, how
    )


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Keep the row with the longest JSON representation for each id. All rows with a null id are kept."""
    counts = rows.select(key).dropna().groupBy(key).count()
    dup_ids = materialize(counts.where("count > 1").select(key))
    if dup_ids.isEmpty():
        return rows
    row = F.struct(*map(quoted, rows.columns))
    longest_row = F.max_by(row, F.struct(F.length(F.to_json(row)), F.to_json(row)))
    deduped = (
        join_by_id(rows, dup_ids, key, "left_semi")
        .groupBy(key)
        .agg(longest_row.alias("row"))
        .select("row.*")
    )
    return deduped.unionByName(join_by_id(rows, dup_ids, key, "left_anti"))


def stash_columns(rows: DataFrame, /, **inputs: Column) -> DataFrame:
    """Add ``inputs`` and give the original columns temporary names to avoid collisions with working columns."""
    stashed = [
        F.col(quoted(name)).alias(f"_carried_{index}")
        for index, name in enumerate(rows.columns)
    ]
    return rows.select(
        *stashed, *(column.alias(name) for name, column in inputs.items())
    )


def restore_columns(
    working_df: DataFrame, rows: DataFrame, outputs: Sequence[str]
) -> DataFrame:
    """Undo :func:`stash_columns`: select the columns of ``rows`` under their original names, then ``outputs``."""
    stashed = [
        F.col(f"_carried_{i}").alias(name)
        for i, name in enumerate(rows.columns)
        if name.lower() not in outputs
    ]
    return working_df.select(*stashed, *outputs)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, which serves as a proxy for workload size."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
