"""Link similar members in groups of any size, without materializing all pairs or sending a large group to one task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.components import label_components
from orderloom.llm.frames import split_by_weight, get_shuffle_partitions
from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize

MAX_LOOSE_BLOCKS = 32
MAX_BLOCK_SPLIT = 8
"""Maximum factor by which the block weight may be reduced to spread work across all tasks."""

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Table, np.ndarray], PairPredicate]
"""Takes rows and their tile boundaries, and returns a similarity predicate for pairs of row indices within a tile."""


def _tile_bounds(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(table)]])


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    process_tiles: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle rows into tiles by integer ``keys``, and call ``process_tiles`` with complete tiles and their bounds.

    Unlike a grouped map, this handles thousands of small tiles in a single Python call.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            bounds = _tile_bounds(table, keys)[:-1]
            buffered = table[bounds[-1] :].to_batches()
            if bounds[-1]:
                yield from process_tiles(table[: bounds[-1]], bounds)
        if buffered:
            table = pa.Table.from_batches(buffered)
            yield from process_tiles(table, np.array([0, len(table)]))

    # Tiles cost far more to process than their byte size suggests, so AQE must not coalesce the partitions.
    tiled = df.repartition(get_shuffle_partitions(df), *keys).sortWithinPartitions(
        *keys, *order_by
    )
    return tiled.mapInArrow(process_partition, schema)


def _label_tile_components(
    table: pa.Table, bounds: np.ndarray, is_similar: PairPredicate
) -> np.ndarray:
    """Return, for each row, the index of the first row in its connected component.

    All tiles are processed in lockstep. Each tile's first pending row is the pivot, which is compared with the later
    rows outside its component. A tile is done once its pending rows are all connected, so any number of near
    duplicates is linked in a single step.
    """
    tile = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    initial_labels = np.unique(table["label"].to_numpy(), return_inverse=True)[
        1
    ] + tile * len(table)
    _, first_indices, component_ids = np.unique(
        initial_labels, return_index=True, return_inverse=True
    )
    roots = first_indices[component_ids]
    block = table["block"].to_numpy()
    is_single_block = table["low"].to_numpy() == table["high"].to_numpy()
    pending = np.arange(len(table))
    step = 0
    while len(pending):
        pivots = bounds[tile[pending]] + step
        disconnected = roots[pending] != roots[pivots]
        should_compare = disconnected & (
            is_single_block[pending] | (block[pending] != block[pivots])
        )
        left = pivots[should_compare]
        right = pending[should_compare]
        if len(left) and (linked := is_similar(left, right)).any():
            roots = label_components(
                len(table), roots[left[linked]], roots[right[linked]]
            )[roots]
        is_tile_active = (
            np.bincount(tile[pending[disconnected]], minlength=len(bounds)) > 0
        )
        pending = pending[is_tile_active[tile[pending]] & (pending != pivots)]
        step += 1
    return roots


def _link_tiles(df: DataFrame, matcher: Matcher, block_weight: int) -> DataFrame:
    """Return links ``(group, a, b)`` from each row to its component's root within its tile ``(group, low, high)``."""

    def find_links(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start, stop in split_by_weight(
            np.add.reduceat(table["weight"].to_numpy(), bounds[:-1]), 2 * block_weight
        ):
            chunk = table[bounds[start] : bounds[stop]]
            chunk_bounds = bounds[start : stop + 1] - bounds[start]
            ids = chunk["id"].to_numpy()
            roots = ids[
                _label_tile_components(
                    chunk, chunk_bounds, matcher(chunk, chunk_bounds)
                )
            ]
            yield pa.record_batch(
                {"group": chunk["group"].to_numpy(), "a": ids, "b": roots}
            ).filter(ids != roots)

    return map_tiles(
        df,
        ["group", "low", "high"],
        [F.desc("leads"), "id"],
        find_links,
        "group long, a long, b long",
    )


def _block_count(weight: Column, block_weight: int) -> Column:
    return F.ceil(weight / block_weight)


def _balanced_block_weight(members: DataFrame, block_weight: int) -> int:
    """Choose a block weight that fits in one task and limits skew between tasks."""
    weight_per_partition = (
        members.agg(F.sum("weight")).first()[0] or 0
    ) // get_shuffle_partitions(members)
    return min(
        block_weight, max(weight_per_partition, block_weight // MAX_BLOCK_SPLIT, 1)
    )


def _build_block_tiles(members: DataFrame, num_blocks: Column) -> DataFrame:
    """Build one tile per block, linked by replicating the group's first member and 1/16 of a block to every tile."""
    id_hash = F.xxhash64("id")
    is_replicated = F.col("is_first") | (F.pmod(id_hash, num_blocks * 16) == 0)
    tiles = F.when(
        is_replicated, F.sequence(F.lit(0).cast("long"), num_blocks - 1)
    ).otherwise(F.array(F.pmod(id_hash, num_blocks)))
    exploded = members.withColumns(
        {"leads": is_replicated, "label": F.col("id"), "block": F.explode(tiles)}
    )
    return exploded.withColumns({"low": F.col("block"), "high": F.col("block")})


def mark_core_membership(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Flag members as ``loose`` if they are outside their group's core, the ``label`` with the largest total weight.

    Also adds the block counts ``loose_blocks`` and ``core_blocks``. Groups with only core members are dropped.
    """
    # Cap the weight: a member can't be split, so extra blocks would only replicate the rows it is compared with.
    capped_weight = F.least(F.col("weight"), F.lit(block_weight))
    components = labelled.groupBy("group", "label").agg(
        F.sum(capped_weight).alias("weight")
    )
    cores = components.groupBy("group").agg(
        F.max_by("label", F.struct("weight", "label")).alias("core"),
        _block_count(F.max("weight"), block_weight).alias("core_blocks"),
        _block_count(F.sum("weight") - F.max("weight"), block_weight).alias(
            "loose_blocks"
        ),
    )
    members = lookup_join(
        labelled, materialize(cores.filter("loose_blocks > 0")), "group", "inner"
    )
    return members.withColumn("loose", F.col("label") != F.col("core"))


def build_non_core_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block pair to compare non-core members with each other and with the core.

    ``members`` is the output of :func:`mark_core_membership`.
    """
    is_loose = F.col("loose")
    loose_blocks = F.col("loose_blocks")
    id_hash = F.xxhash64("id")
    block = F.when(is_loose, F.pmod(id_hash, loose_blocks)).otherwise(
        loose_blocks + F.pmod(id_hash, "core_blocks")
    )
    partners = F.sequence(
        F.lit(0).cast("long"),
        loose_blocks + F.when(is_loose, F.col("core_blocks")).otherwise(0) - 1,
    )
    exploded = members.withColumns(
        {"leads": is_loose, "block": block, "partner": F.explode(partners)}
    )
    return exploded.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def filter_shared_groups(postings: DataFrame, distinct: str = "id") -> DataFrame:
    """Keep the postings ``(group, id, weight)`` of groups with more than one value in the ``distinct`` column.

    Adds ``group_weight``, ``group_size`` (the posting count) and ``is_first`` (whether the id is the group's lowest).
    """
    group_stats = postings.groupBy("group").agg(
        F.sum("weight").alias("group_weight"),
        F.count("*").alias("group_size"),
        F.min("id").alias("first_id"),
        (F.min(distinct) < F.max(distinct)).alias("is_shared"),
    )
    shared = lookup_join(
        postings, group_stats.filter("is_shared").drop("is_shared"), "group", "inner"
    )
    return shared.withColumn("is_first", F.col("id") == F.col("first_id")).drop(
        "first_id"
    )


def spanning_links(
    members: DataFrame,
    matcher: Matcher,
    block_weight: int,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links ``(a, b)`` that yield the same connected components as all similar pairs within each group.

    ``members`` is the output of :func:`filter_shared_groups` plus the columns that ``matcher`` reads. Each group is
    hash-partitioned into blocks of up to ``block_weight``, which are processed independently. In multi-block groups,
    members outside the highest-weight component are then compared with all others, one tile per block pair. Large
    clusters of near duplicates therefore take linear work. Only dissimilar members are compared with every other
    member, and those comparisons run inside tasks distributed across the cluster.

    If ``regroup`` is given, groups with more than ``MAX_LOOSE_BLOCKS`` non-core blocks are passed to it first. It must
    split their members into smaller groups such that every similar pair still shares a group.
    """
    members = materialize(members)
    target_weight = _balanced_block_weight(members, block_weight)
    num_blocks = F.least(
        _block_count(F.col("group_weight"), target_weight),
        _block_count(F.col("group_size"), 2),
    )
    links = _link_tiles(_build_block_tiles(members, num_blocks), matcher, block_weight)
    multi_block = members.filter(num_blocks > 1)
    if multi_block.isEmpty():
        return links.drop("group")

    links = materialize(links)
    labels = links.groupBy("group", F.col("a").alias("id")).agg(
        F.min("b").alias("root")
    )
    labelled = multi_block.join(labels, ["group", "id"], "left").withColumn(
        "label", F.coalesce("root", "id")
    )
    unresolved = mark_core_membership(labelled, target_weight)
    links = links.drop("group")
    if (
        regroup
        and not (
            oversized := unresolved.filter(F.col("loose_blocks") > MAX_LOOSE_BLOCKS)
        ).isEmpty()
    ):
        links = links.union(spanning_links(regroup(oversized), matcher, block_weight))
        unresolved = unresolved.filter(F.col("loose_blocks") <= MAX_LOOSE_BLOCKS)
    return links.union(
        _link_tiles(build_non_core_tiles(unresolved), matcher, block_weight).drop(
            "group"
        )
    )
