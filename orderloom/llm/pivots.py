"""Find near-duplicate embeddings with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2013).

A vector's signature ranks its nearest pivots, and the vector is added to the posting lists of the top few. Within a
posting list, vectors that share enough pivots become candidate pairs, which are verified by cosine similarity. Posting
lists store only signatures; a full vector is joined in only for tiles where it has a candidate. Pairs exist only
inside tasks, which return link counts and a spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.components import connected_components, label_components
from orderloom.llm.frames import join_by_id, deduplicate_by_id
from orderloom.llm.tiles import build_non_core_tiles, map_tiles, mark_core_membership
from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize
from orderloom.sources.tables import to_ddl_schema

MIN_PIVOTS, MAX_PIVOTS = 256, 16_384
SIDE_DEVIATIONS = 5

_SIGNATURE_TYPE = "struct<nearest: array<smallint>, sides: binary>"
_TILE_KEYS = ["group", "low", "high"]
_TILE_MEMBER_KEYS = [*_TILE_KEYS, "block", "id"]
_SCORES_PER_BATCH = 2_000_000


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaling each by a power of two to avoid overflow when squared."""
    rows = np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters, candidate generation and verification for the similarity search.

    A vector's signature holds its ``described`` nearest pivots, and it is indexed under the first ``listed``. Two
    vectors are candidates if they share two indexed pivots and ``min_shared`` signature pivots, and their projections
    onto the pivots mostly agree in sign. They are linked if their cosine similarity is also at least ``threshold``.
    The defaults give about 99% recall at a similarity of 0.9, and nearly 100% for more similar pairs.

    Pivots are random directions, so the probability of finding a pair depends only on its angle. Pivots sampled from
    the data would concentrate in a large cluster of near duplicates and fragment it. ``block_rows`` controls the
    work per task and does not affect recall.
    """

    threshold: float = 0.9
    described: int = 32
    listed: int = 12
    min_shared: int = 6
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 2 <= self.listed <= self.described < MIN_PIVOTS
            or not -1 <= self.threshold <= 1
        ):
            raise ValueError(
                f"Expected 2 <= listed <= described < {MIN_PIVOTS}, and a cosine as threshold"
            )

    @property
    def most_opposite_sides(self) -> float:
        """Maximum Hamming distance between the sign bits of a candidate pair.

        Allows ``SIDE_DEVIATIONS`` standard deviations above the expected distance at the similarity threshold.
        """
        flip_prob = math.acos(self.threshold) / math.pi
        return (
            MIN_PIVOTS * flip_prob
            + SIDE_DEVIATIONS * math.sqrt(MIN_PIVOTS * flip_prob * (1 - flip_prob))
            + 1
        )

    def describe(self, vectors: pa.Array, num_pivots: int) -> pa.Array:
        """Compute signatures: the ranked ``nearest`` pivots, and sign bits (``sides``) for the first ``MIN_PIVOTS``."""
        dims = pc.list_value_length(vectors).to_numpy()
        nearest = np.empty((len(vectors), self.described), np.int16)
        sign_bits = np.empty((len(vectors), MIN_PIVOTS // 8), np.uint8)
        for dim in np.unique(dims):
            directions = np.random.default_rng(self.seed).standard_normal(
                (dim, num_pivots)
            )
            directions /= np.linalg.norm(directions, axis=0)
            dim_rows = np.flatnonzero(dims == dim)
            for rows in np.array_split(
                dim_rows, math.ceil(len(dim_rows) * num_pivots / _SCORES_PER_BATCH)
            ):
                distances = -as_matrix(vectors.take(rows)) @ directions
                top_k = np.argpartition(distances, self.described, axis=1)[
                    :, : self.described
                ]
                nearest[rows] = np.take_along_axis(
                    top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
                )
                sign_bits[rows] = np.packbits(distances[:, :MIN_PIVOTS] < 0, axis=1)
        ranked = pa.FixedSizeListArray.from_arrays(
            nearest.ravel(), self.described
        ).cast(pa.list_(pa.int16()))
        return pa.StructArray.from_arrays(
            [ranked, pa.array(map(bytes, sign_bits), pa.binary())], ["nearest", "sides"]
        )

    def _candidates(
        self, left: np.ndarray, right: np.ndarray, pivot: int, part: int, parts: int
    ) -> np.ndarray:
        """Return a mask of the candidate pairs between two sets of permutations owned by this posting list partition.

        A pair appears in the posting list of every pivot it shares. To count it only once, it is assigned to the list
        of its lowest shared pivot and, within that list, to the partition of its second lowest.
        """
        pivot_ids, local_indices = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        left, right = np.split(local_indices.reshape(-1, self.described), [len(left)])
        in_signature, is_indexed = np.zeros((2, len(pivot_ids), len(right)), np.uint8)
        in_signature[right.T, np.arange(len(right))] = is_indexed[
            right.T[: self.listed], np.arange(len(right))
        ] = 1
        has_min_shared = (
            sum(in_signature[column] for column in left.T) >= self.min_shared
        )

        shared_count, owner_matches = np.zeros((2, *has_min_shared.shape), np.uint8)
        for column in np.sort(left[:, : self.listed], axis=1).T:
            shared = is_indexed[column]
            pivot_id = pivot_ids[column][:, None]
            shared_count += shared
            owner_matches += shared & (
                (shared_count == 1) & (pivot_id == pivot)
                | (shared_count == 2) & (pivot_id % parts == part)
            )
        return has_min_shared & (owner_matches == 2)

    def _pairs(self, tile: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of a tile's candidate pairs, skipping those already linked (same ``label``)."""
        group, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
        pivot, part = divmod(group % MAX_PIVOTS**2, MAX_PIVOTS)
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        nearest = pc.list_flatten(tile["nearest"]).to_numpy().reshape(len(tile), -1)
        labels = tile["label"].to_numpy()
        candidates = self._candidates(nearest[left], nearest[right], pivot, part, parts)
        candidates &= labels[left, None] != labels[right]
        a, b = np.nonzero(np.triu(candidates, 1) if low == high else candidates)
        a, b, sign_bits = (
            left[a],
            right[b],
            np.frombuffer(b"".join(tile["sides"].to_numpy()), np.uint64),
        )
        hamming = sum(
            np.bitwise_count(word[a] ^ word[b]).astype(int)
            for word in sign_bits.reshape(len(tile), -1).T
        )
        within_limit = hamming <= self.most_opposite_sides
        return a[within_limit], b[within_limit]

    def retrieve(
        self, rows: pa.Table, bounds: np.ndarray, parts: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the tile membership keys of the signatures that have a candidate in their tile."""
        has_candidate = np.zeros(len(rows), bool)
        for start, stop in pairwise(bounds):
            has_candidate[
                start + np.concatenate(self._pairs(rows[start:stop], parts))
            ] = True
        yield pa.record_batch(
            {
                name: rows[name].to_numpy()[has_candidate].astype(np.int64)
                for name in _TILE_MEMBER_KEYS
            }
        )

    def verify(
        self, rows: pa.Table, bounds: np.ndarray, parts: int
    ) -> Iterator[pa.RecordBatch]:
        """Verify each tile's candidates, yielding each linked vector's component root and copy-weighted link count."""
        for start, stop in pairwise(bounds):
            tile = rows[start:stop]
            (a, b), vectors = self._pairs(tile, parts), as_matrix(tile["vector"])
            (left, left_idx), (right, right_idx) = (
                np.unique(endpoints, return_inverse=True) for endpoints in (a, b)
            )
            dot_products = vectors[left] @ vectors[right].T
            sq_norms = np.einsum("ij,ij->i", vectors, vectors)
            linked = (
                dot_products[left_idx, right_idx] / np.sqrt(sq_norms[a] * sq_norms[b])
                >= self.threshold
            )
            a, b, ids, copies = (
                a[linked],
                b[linked],
                tile["id"].to_numpy(),
                tile["copies"].to_numpy(),
            )
            links = (
                np.bincount(a, copies[b], len(tile))
                + np.bincount(b, copies[a], len(tile))
            ).astype(np.int64)
            roots = ids[label_components(len(tile), a, b)]
            yield pa.record_batch({"a": ids, "b": roots, "links": links}).filter(
                links > 0
            )


def vectors_by_id(embeddings: DataFrame) -> DataFrame:
    """Return ``(id, vector)`` deduplicated by ID, keeping every row with a null ID."""
    return deduplicate_by_id(
        embeddings.selectExpr("CAST(vec_id AS BIGINT) AS id", "embedding AS vector"),
        "id",
    )


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether all components of a vector are finite and at least one is nonzero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return finite & F.exists(vector, lambda x: x != 0)


def _build_postings(signatures: DataFrame, num_indexed: int, parts: int) -> DataFrame:
    """Emit one row per vector and ``group``: an indexed ``pivot`` and the partition (``part``) of a higher one."""
    exploded = signatures.withColumn(
        "pivot", F.explode(F.slice("nearest", 1, num_indexed))
    )
    higher_pivots = F.filter(
        F.slice("nearest", 1, num_indexed), lambda p: p > F.col("pivot")
    )
    postings = exploded.withColumn(
        "part",
        F.explode(F.array_distinct(F.transform(higher_pivots, lambda p: p % parts))),
    )
    group_key = (
        F.col("length").cast("long") * MAX_PIVOTS + F.col("pivot")
    ) * MAX_PIVOTS + F.col("part")
    return postings.withColumns({"group": group_key, "weight": F.lit(1)})


def _dot(left: str, right: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * double(y)), 0D, (sum, x) -> sum + x)"
    )


def _link_dense_clusters(
    signatures: DataFrame, skewed_postings: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(a, b, links)`` for dense near-duplicate clusters in ``skewed_postings``, without pairwise comparison.

    Each vector is compared with the centroid of its longest posting list. By the triangle inequality, vectors within
    half the threshold angle of the same centroid are all linked to each other. ``b`` is the cluster's minimum ID.
    """
    assignments = skewed_postings.groupBy("id").agg(
        F.max_by("group", F.struct("group_weight", "group")).alias("home")
    )
    members = signatures.filter("norm BETWEEN 1e-100 AND 1e100").join(assignments, "id")
    by_axis = members.select(
        "home", "norm", F.posexplode("vector").alias("axis", "x")
    ).groupBy("home", "axis")
    # Quantize to integers so the centroid doesn't depend on summation order.
    sums = by_axis.agg(F.sum(F.floor(F.col("x") / F.col("norm") * 2**20)).alias("x"))
    centroids = sums.groupBy("home").agg(
        F.sort_array(F.collect_list(F.struct("axis", "x")))["x"].alias("centre")
    )

    cosine = F.try_divide(
        _dot("vector", "centre"), F.col("norm") * F.sqrt(_dot("centre", "centre"))
    )
    inliers = lookup_join(members, centroids, "home").filter(
        cosine > math.sqrt((1 + threshold) / 2) + 1e-9
    )
    inliers = materialize(inliers.select("id", "copies", "home"))
    clusters = inliers.groupBy("home").agg(
        F.min("id").alias("b"), F.sum("copies").alias("vectors")
    )
    return materialize(
        lookup_join(inliers, clusters, "home").selectExpr(
            "id AS a", "b", "vectors - copies AS links"
        )
    )


def _build_similarity_edges(
    distinct_vectors: DataFrame, index: PivotIndex
) -> DataFrame:
    """Build edges ``(a, b, links)``, where ``a`` is connected to ``b`` and ``links`` is a partial link count for ``a``.

    The number of pivots grows with the square root of the row count. To keep posting lists near one block in size,
    they are further partitioned by a second shared pivot, which adds a vector to at most ``listed ** 2 / 2`` lists.
    Lists that are still too long are split into blocks and compared pairwise, skipping pairs within a dense cluster.
    """
    num_vectors = distinct_vectors.count()
    num_pivots = min(max(MIN_PIVOTS, 8 * math.isqrt(num_vectors)), MAX_PIVOTS)
    blocks_per_list = num_vectors * index.listed / num_pivots / index.block_rows
    parts = (
        1
        if blocks_per_list <= 1
        else min(num_pivots, math.ceil(blocks_per_list * index.listed))
    )
    signature = F.arrow_udf(
        lambda column: index.describe(column, num_pivots), _SIGNATURE_TYPE
    )("vector")
    features = {name: signature[name] for name in ("nearest", "sides")}
    features |= {"length": F.size("vector"), "norm": F.sqrt(_dot("vector", "vector"))}
    signatures = materialize(distinct_vectors.drop("digest").withColumns(features))

    postings = _build_postings(signatures, index.listed, parts)
    group_sizes = postings.groupBy("group").agg(F.count("*").alias("group_weight"))
    skewed_groups = materialize(
        group_sizes.filter(F.col("group_weight") > index.block_rows)
    )
    cluster_edges = _link_dense_clusters(
        signatures, postings.join(skewed_groups, "group"), index.threshold
    )
    labelled = join_by_id(
        signatures, cluster_edges.selectExpr("a AS id", "b AS label"), "id", "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("label", "id"))
    postings = _build_postings(labelled.drop("vector"), index.listed, parts)

    unsplit = postings.join(skewed_groups, "group", "left_anti").withColumns(
        dict.fromkeys(["block", "low", "high"], F.lit(0))
    )
    split = build_non_core_tiles(
        mark_core_membership(postings.join(skewed_groups, "group"), index.block_rows)
    ).select(unsplit.columns)
    tiles = unsplit.union(split).select(*_TILE_MEMBER_KEYS, "label", "nearest", "sides")
    retrieve = partial(index.retrieve, parts=parts)
    verify = partial(index.verify, parts=parts)
    candidates = materialize(
        map_tiles(
            tiles,
            _TILE_KEYS,
            ["id"],
            retrieve,
            to_ddl_schema(dict.fromkeys(_TILE_MEMBER_KEYS, "long")),
        )
    )
    candidate_vectors = join_by_id(
        labelled.drop("length", "norm"), candidates, "id", "inner"
    )
    return map_tiles(
        candidate_vectors, _TILE_KEYS, ["id"], verify, "a long, b long, links long"
    ).union(cluster_edges)


def near_duplicate_vectors(
    embeddings: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    ``n_links`` is the number of other directly linked vectors, using double-precision cosine similarity.
    ``component_id`` is the minimum ID in the connected component, and that vector is marked ``kept``. Exact duplicates
    are always linked and are indexed only once. Vectors with different dimensions are never linked.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, have no links. Rows with a
    null ID also have no links and are kept with a null component. Rows that share an ID are deduplicated to one
    representative. Other columns are ignored. Empty input produces empty output.
    """
    vectors = vectors_by_id(embeddings)
    digest = F.expr(
        "concat_ws(':', hex(xxhash64(1, vector)), hex(xxhash64(2, vector)))"
    )
    vectors = vectors.withColumn(
        "digest", F.when(F.isnotnull("id") & is_finite_nonzero(F.col("vector")), digest)
    )
    agg_exprs = [
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    ]
    distinct_vectors = materialize(
        vectors.filter("digest IS NOT NULL").groupBy("digest").agg(*agg_exprs)
    )

    edges = materialize(_build_similarity_edges(distinct_vectors, index))
    degrees = edges.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    clusters = (
        distinct_vectors.join(degrees, "id", "left")
        .join(connected_components(edges), "id", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    return lookup_join(vectors.select("id", "digest"), clusters, "digest").selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )
