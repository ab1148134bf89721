"""Measure the recall of a near-duplicate embedding search against brute-force results for a sample of queries.

Every query block is compared with every vector block in a task of bounded size. The cost is the product of the two
block counts, so use fewer queries on large tables.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.pivots import as_matrix, is_finite_nonzero, vectors_by_id
from orderloom.llm.tiles import map_tiles


def exact_link_counts(
    embeddings: DataFrame,
    threshold: float = 0.9,
    query_every: int = 50,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``(vec_id, exact_links)`` for each ID divisible by ``query_every``.

    ``exact_links`` counts the other vectors with a cosine similarity of at least ``threshold``. IDs and vectors are
    handled as in :func:`orderloom.llm.pivots.near_duplicate_vectors`: null IDs and invalid vectors are excluded from
    both the queries and the counts. ``block_rows`` doesn't affect the result.
    """
    valid_vectors = vectors_by_id(embeddings).filter(
        F.isnotnull("id") & is_finite_nonzero(F.col("vector"))
    )
    queries = valid_vectors.filter(F.col("id") % query_every == 0)
    sides = {"query_block": queries, "row_block": valid_vectors}
    num_blocks = {
        name: math.ceil(max(side.count(), 1) / block_rows)
        for name, side in sides.items()
    }

    def assign_tiles(block_col: str, other_col: str) -> DataFrame:
        tile_keys = {
            block_col: F.pmod(F.hash("id"), num_blocks[block_col]),
            other_col: F.expr(f"explode(sequence(0, {num_blocks[other_col] - 1}))"),
        }
        return sides[block_col].withColumns(
            {
                "length": F.size("vector"),
                "asks": F.lit(block_col == "query_block"),
                **tile_keys,
            }
        )

    def count_links(tiles: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start, stop in pairwise(bounds):
            tile = tiles[start:stop]
            ids = tile["id"].to_numpy()
            is_query = tile["asks"].to_numpy()
            vectors = as_matrix(tile["vector"])
            sq_norms = np.einsum("ij,ij->i", vectors, vectors)
            cosines = (
                vectors[is_query]
                @ vectors[~is_query].T
                / np.sqrt(np.outer(sq_norms[is_query], sq_norms[~is_query]))
            )
            linked = (cosines >= threshold) & (ids[is_query, None] != ids[~is_query])
            yield pa.record_batch(
                {"vec_id": ids[is_query], "links": linked.sum(axis=1)}
            )

    tiled = assign_tiles("query_block", "row_block").unionByName(
        assign_tiles("row_block", "query_block")
    )
    counts = map_tiles(
        tiled, ["length", *sides], [], count_links, "vec_id long, links long"
    )
    return counts.groupBy("vec_id").agg(F.sum("links").alias("exact_links"))


def link_recall(found_counts: DataFrame, exact_counts: DataFrame) -> DataFrame:
    """Return one row with the number of ``queries``, their ``exact_links`` and ``found_links``, and the ``recall``.

    ``found_counts`` must have ``vec_id`` and ``n_links``, computed with the same threshold as ``exact_counts``. Every
    found link was verified, so the ratio of the counts is the recall. Recall is null if the queries have no true links.
    """
    totals = exact_counts.join(
        found_counts.select("vec_id", "n_links"), "vec_id", "left"
    ).selectExpr(
        "count(*) AS queries",
        "coalesce(sum(exact_links), 0) AS exact_links",
        "coalesce(sum(n_links), 0) AS found_links",
    )
    return totals.withColumn("recall", F.try_divide("found_links", "exact_links"))
