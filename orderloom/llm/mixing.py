"""Mix sources to target weights by systematic sampling (Madow, 1949), using only DataFrame operations.

Within a source, documents get consecutive intervals whose lengths are their expected copy counts. After a single
random offset, a document is sampled once per integer in its interval. Documents are ordered by size, so the sampled
word count is within about one document of the target, whereas independent sampling would be off by many.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import restore_columns, stash_columns
from orderloom.llm.prefix_sums import add_offsets, cell_offsets, hash_slice
from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize

Weights = Callable[[DataFrame], DataFrame]
"""Adds ``weight`` to a table with one row per ``source`` and its ``source_size``."""

BANDS_PER_DOUBLING = 16
_CELL_KEYS = ["origin", "band", "slice"]
_EXACT_DECIMAL_TYPE = "decimal(18, 12)"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted and null sources."""
    weight_map = F.create_map(
        *(
            F.lit(part)
            for name, weight in weights.items()
            for part in (name, float(weight))
        )
    )
    weight = F.coalesce(
        F.try_element_at(weight_map.cast("map<string, double>"), F.col("source")),
        F.lit(default),
    )
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        counted = sources.withColumns(
            {"is_null": F.isnull("source"), "sources": F.lit(1)}
        )
        ranked = cell_offsets(
            counted, [], ["is_null", "source", "source_size"], ["sources"]
        )
        index = (F.col("sources_before") % len(cycle)).cast("int")
        return ranked.select(
            "source",
            "source_size",
            F.lit([float(value) for value in cycle])[index].alias("weight"),
        )

    return add_weights


def add_source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a DataFrame with one row per ``source`` and its ``source_size``.

    Allocate ``budget`` times the total size in proportion to weight. Each source is capped at ``max_epochs`` times
    its size, and the excess is redistributed until none exceeds its cap. Null or non-positive weights get nothing.
    No single task processes all sources, so this scales to any number of them, such as one per web host.
    """
    weighted = weights(sources).withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    with_caps = weighted.withColumns(
        {"ceiling": cap, "full_at": F.try_divide(cap, weight)}
    )
    ordered = cell_offsets(
        with_caps, [], ["full_at", "source", "source_size"], ["ceiling", "weight"]
    )
    total_words, total_weight = (
        total or 0 for total in ordered.agg(F.sum("source_size"), F.sum(weight)).first()
    )

    # Each row's scale factor assumes that only the preceding sources are capped. The correct one is the maximum.
    scale = F.try_divide(
        total_words * float(budget) - F.col("ceiling_before"),
        total_weight - F.col("weight_before"),
    )
    target = F.least("ceiling", weight * ordered.agg(F.max(scale)).scalar())
    return ordered.select("source", "source_size", target.alias("target"))


def _source_join_key(source: Column) -> Column:
    """Build a null-safe join key: the prefixed source name, or an empty string for null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _with_copy_counts(
    docs: DataFrame, weights: Weights, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    if budget < 0 or max_epochs < 0:
        raise ValueError("The budget and the number of epochs can't be negative")
    text = F.col("text").cast("string")
    source_key = _source_join_key(F.col("source"))
    rows = stash_columns(
        docs,
        origin=source_key,
        size=word_count(text),
        draw=F.xxhash64(F.lit(seed), "doc_id", text),
    )
    size_band = F.floor(F.log2(F.col("size") + 1) * BANDS_PER_DOUBLING)
    rows = rows.withColumns({"band": size_band, "slice": hash_slice(docs, "draw")})

    cells = cell_offsets(
        rows.withColumn("documents", F.lit(1)),
        _CELL_KEYS[:1],
        _CELL_KEYS[1:],
        ["documents", "size"],
    )
    sources = cells.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.selectExpr(
        "substring(nullif(origin, ''), 2) AS source", "source_size"
    )
    targets = (
        add_source_targets(sources, weights, budget, max_epochs)
        .withColumn("origin", source_key)
        .drop("source")
    )
    # Decimal sums are exact, so each integer boundary is crossed once regardless of partitioning.
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).cast(
        _EXACT_DECIMAL_TYPE
    )
    expected_cols = {
        "expected": expected,
        "expected_before": expected * F.col("documents_before").cast("decimal(16)"),
    }
    plan = lookup_join(cells, targets, "origin").withColumns(expected_cols).drop("size")

    with_offsets = add_offsets(rows, plan, _CELL_KEYS, ["draw"], ["expected"])
    random_offset = (
        F.pmod(F.xxhash64(F.lit(seed), "origin"), 10**12) / 10**12
    ).cast(_EXACT_DECIMAL_TYPE)
    start = F.col("expected_before") + random_offset
    return with_offsets.withColumn(
        "copies", (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), the ``source_size`` and ``target`` of the row's ``source``, and ``copies``.

    Targets come from :func:`add_source_targets`. ``copies`` is ``target / source_size``, rounded up or down. It
    depends only on the data and ``seed``, not on row order or partitioning.

    Null texts have size 0, and null is treated as a regular source. Sources with no words get no copies. Duplicate
    rows and rows with a null id all count, texts are never truncated, and empty input produces an empty result.
    """
    planned = _with_copy_counts(docs, weights, budget, max_epochs, seed)
    return restore_columns(planned, docs, ["size", "source_size", "target", "copies"])


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, unchanged, according to the ``copies`` count from :func:`plan_mix`."""
    planned = _with_copy_counts(docs, weights, budget, max_epochs, seed)
    return restore_columns(
        planned.withColumn("copy", F.explode(F.array_repeat(F.lit(0), "copies"))),
        docs,
        [],
    )
