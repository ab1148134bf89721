"""Shard a corpus along a Hilbert curve over its metadata columns, using only DataFrame operations.

Points that are close on the curve are close in every dimension. Each shard thus covers a narrow range of all the
chosen columns at once, and a reader that filters on any of them can skip most files.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import quoted
from orderloom.llm.frames import restore_columns, stash_columns
from orderloom.llm.prefix_sums import add_offsets, cell_offsets, hash_slice
from orderloom.runtime import materialize

DIMENSIONS = ("source", "lang", "n_chars")
RECORD_HEADER_BYTES = 8
MAX_DIMENSIONS = 5


def _build_transition_table(dimensions: int) -> list[int]:
    """Build the state transition table of the Hilbert curve (Hamilton and Rau-Chaplin, 2008).

    A state is the corner at which the curve enters a cube and the axis along which it crosses. The table maps a state
    and a sub-cube to the next state and the sub-cube's curve position, both packed as ``state << dimensions | n``.
    """
    corners = 1 << dimensions

    def rotate_left(bits: int, shift: int) -> int:
        return (
            bits << shift % dimensions | bits >> dimensions - shift % dimensions
        ) % corners

    table = [0] * (dimensions * corners * corners)
    for state in range(dimensions * corners):
        axis, entry = divmod(state, corners)
        for pos in range(corners):
            even, odd = max(0, (pos - 1) & ~1), (pos - 1) | 1
            turn = (odd ^ (odd + 1)).bit_length() - 1 if pos else 0
            next_state = (axis + turn + 1) % dimensions * corners + (
                entry ^ rotate_left(even ^ even >> 1, axis + 1)
            )
            table[state * corners + (entry ^ rotate_left(pos ^ pos >> 1, axis + 1))] = (
                next_state * corners + pos
            )
    return table


def hilbert_index(coordinates: Sequence[str], bits: int) -> Column:
    """Return the Hilbert index of a point whose integer coordinate columns are each below ``2 ** bits``."""
    dimensions = len(coordinates)
    if not 1 <= dimensions <= MAX_DIMENSIONS or not 1 <= bits <= 12:
        raise ValueError(f"Expected 1 to {MAX_DIMENSIONS} dimensions of 1 to 12 bits")
    corners = 1 << dimensions
    corner = " + ".join(
        f"getbit({quoted(name)}, bit) * {1 << axis}"
        for axis, name in enumerate(coordinates)
    )
    step = f"array({', '.join(map(str, _build_transition_table(dimensions)))})[walk.state * {corners} + {corner}]"
    return F.expr(f"""aggregate(
            sequence({bits - 1}, 0), named_struct('state', 0, 'place', 0L),
            (walk, bit) -> named_struct(
                'state', shiftright({step}, {dimensions}), 'place', walk.place * {corners} + {step} % {corners}),
            walk -> walk.place)""")


def _lookup_level(value: Column, splits: Sequence[tuple[int, Column]]) -> Column:
    """Binary search for the last level whose lower bound is at most ``value``. Null maps to the first level."""
    if len(splits) < 2:
        return F.lit(splits[0][0] if splits else 0)
    mid = len(splits) // 2
    return F.when(
        value >= splits[mid][1], _lookup_level(value, splits[mid:])
    ).otherwise(_lookup_level(value, splits[:mid]))


def quantise(docs: DataFrame, columns: Sequence[str], bits: int) -> list[Column]:
    """Return, for each column, the value's rank among all rows, scaled to below ``2 ** bits``. Nulls rank first.

    Ranks are exact and come from a single frequency table. Only each level's lower bound is collected to the driver.
    """
    values = {f"value_{axis}": F.col(quoted(name)) for axis, name in enumerate(columns)}
    stacked = docs.select(
        *(value.alias(name) for name, value in values.items()), F.lit(1).alias("rows")
    )
    stacked = stacked.withColumn("axis", F.explode(F.lit(list(values))))
    stacked = stacked.withColumns(
        {name: F.when(F.col("axis") == name, F.col(name)) for name in values}
    )
    frequencies = cell_offsets(stacked, ["axis"], list(values), ["rows"])
    total = (frequencies.agg(F.sum("rows")).first()[0] or 1) / len(columns)
    level = F.floor(
        (F.col("rows_before") + F.col("rows") / 2) / total * 2**bits
    ).alias("level")
    lower_bounds = frequencies.groupBy("axis", level).agg(
        *(F.min(name).cast("string").alias(name) for name in values)
    )
    splits = {name: [] for name in values}
    for row in sorted(lower_bounds.collect(), key=lambda row: row.level):
        splits[row.axis].append(
            (row.level, F.lit(row[row.axis]).cast(stacked.schema[row.axis].dataType))
        )
    return [_lookup_level(value, splits[name]) for name, value in values.items()]


def hilbert_shards(
    docs: DataFrame,
    num_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    balance: Literal["bytes", "rows"] = "bytes",
    bits: int = 6,
) -> DataFrame:
    """Add ``size``, ``curve_index``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 within the shard).

    ``size`` is the text's UTF-8 byte length plus a record header. Rows are sorted by curve index, with ties broken by
    a hash of id and text, and split into contiguous ranges. When balancing by ``rows``, shard row counts differ by at
    most one. When balancing by ``bytes``, each shard is within one document of the mean size, so a document larger
    than that mean may leave a shard empty.

    A null text counts as zero bytes, and nulls in a dimension rank first. Every row gets its own slot, including
    duplicates and rows with a null id. The result is independent of input order and partitioning. Empty input gives
    empty output.
    """
    if num_shards < 1 or balance not in ("bytes", "rows"):
        raise ValueError("Expected at least one shard, balanced by 'bytes' or 'rows'")
    axes = {
        f"axis_{axis}": level
        for axis, level in enumerate(quantise(docs, dimensions, bits))
    }
    text = F.col("text").cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_HEADER_BYTES
    indexed = stash_columns(
        docs, size=size, rows=F.lit(1), draw=F.xxhash64("doc_id", text), **axes
    )
    indexed = indexed.withColumns(
        {
            "curve_index": hilbert_index(list(axes), bits),
            "slice": hash_slice(docs, "draw"),
        }
    )

    cell_cols = ["curve_index", "slice"]
    measures = ["rows", "size"]
    weight = "size" if balance == "bytes" else "rows"
    keys = materialize(indexed.select(*cell_cols, "draw", *measures))
    offsets = cell_offsets(keys, [], cell_cols, measures)
    total = offsets.agg(F.sum(weight)).first()[0] or 1
    midpoint_shard = F.expr(
        f"int(cast(2 * {weight}_before + {weight} AS decimal(20)) * {num_shards} div {2 * total})"
    )

    def assign_shards(df: DataFrame) -> DataFrame:
        return add_offsets(
            df, offsets, cell_cols, ["draw", "size"], measures
        ).withColumn("shard", midpoint_shard)

    shard_starts = F.broadcast(
        assign_shards(keys)
        .groupBy("shard")
        .agg(F.min("rows_before").alias("first_row"))
    )
    sharded = (
        assign_shards(indexed)
        .join(shard_starts, "shard", "left")
        .withColumn("slot", F.col("rows_before") - F.col("first_row"))
    )
    return restore_columns(sharded, docs, ["size", "curve_index", "shard", "slot"])


def shard_manifest(
    sharded: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each shard's row count, byte size and min/max per dimension, which readers use to prune shards."""
    ranges = [
        agg(quoted(name)).alias(f"{agg.__name__}_{name}")
        for name in dimensions
        for agg in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes"), *ranges
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard and sorted by slot. Large shards span several files."""
    sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def read_shards(
    path: str, manifest: DataFrame, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows whose dimensions all fall within their inclusive ``(lower, upper)`` ranges.

    The manifest is used to prune shards that can't match. Nulls never match a range.
    """
    df = manifest.sparkSession.read.parquet(path)
    for name, (lower, upper) in ranges.items():
        manifest = manifest.filter(
            (F.col(quoted(f"min_{name}")) <= upper)
            & (F.col(quoted(f"max_{name}")) >= lower)
        )
        df = df.filter(F.col(quoted(name)).between(lower, upper))
    return df.filter(
        F.col("shard").isin([row.shard for row in manifest.select("shard").collect()])
    )
