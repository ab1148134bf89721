"""Distributed connected components using randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize

MAX_EDGES_PER_TASK = 500_000


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes ``0..num_nodes-1`` with the smallest node in their component, given edges ``src[i] - dst[i]``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        ids, node_indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        yield pa.record_batch(
            {
                "id": ids,
                "component": ids[
                    label_components(len(ids), node_indices[::2], node_indices[1::2])
                ],
            }
        )


def connected_components(
    edges_df: DataFrame, task_links: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return ``(id, component)`` for each node with an edge ``(a, b)`` to another node.

    ``component`` is the smallest reachable ID. Each round contracts every node into the neighbour with the smallest
    hash, which shrinks any graph, including a long chain, by a constant factor. Rounds use partial aggregations and
    lookup joins, so nodes can have any degree. Once at most ``task_links`` distinct edges remain, a single task
    resolves them. ``seed`` does not affect the result.
    """
    normalized_df = edges_df.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges_df = materialize(normalized_df.distinct())
    if edges_df.count() <= task_links:
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _resolve_local_components, "id long, component long"
            )
        )

    neighbours_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("id"),
        F.explode(F.array("a", "b")).alias("hub"),
    )
    representatives_df = materialize(
        neighbours_df.groupBy("id").agg(
            F.min_by("hub", F.xxhash64(F.lit(seed), "hub")).alias("hub")
        )
    )
    for endpoint in "ab":
        edges_df = (
            lookup_join(edges_df, representatives_df.toDF(endpoint, "hub"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("hub", endpoint)
        )
    contracted_labels_df = connected_components(edges_df, task_links, seed + 1).toDF(
        "hub", "name"
    )
    labels_df = lookup_join(representatives_df, contracted_labels_df, "hub").select(
        "id", F.coalesce("name", "hub").alias("name")
    )
    min_ids_df = labels_df.groupBy("name").agg(F.min("id").alias("component"))
    return materialize(
        lookup_join(labels_df, min_ids_df, "name").select("id", "component")
    )
