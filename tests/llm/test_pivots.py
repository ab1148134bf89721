import math

import numpy as np
import pytest

from orderloom.llm import reports
from orderloom.llm.pivots import PivotIndex, near_duplicate_vectors
from tests.llm.corpora import reference_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def random_unit_vectors(count, rng):
    vectors = rng.standard_normal((count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run(table, vectors, index=PivotIndex()):
    return sorted(
        map(
            tuple,
            near_duplicate_vectors(
                table(EMBEDDING_SCHEMA, enumerate(vectors.tolist())), index
            ).collect(),
        )
    )


def test_high_recall_at_threshold_and_no_links_below_it(table):
    rng = np.random.default_rng(0)
    base = random_unit_vectors(3000, rng)
    above = make_vectors_at_cosine(base[:2000], 0.9001, rng)
    below = make_vectors_at_cosine(base[2000:], 0.8999, rng)
    actual = run(table, np.vstack([base, above, below]))
    link_counts = np.array([row[1] for row in actual])
    assert link_counts.max() == 1 and link_counts[:2000].mean() > 0.98
    assert not link_counts[2000:3000].any()


@pytest.mark.parametrize("block_rows", [1024, 24])
def test_link_counts_and_clusters_match_brute_force_on_skewed_data(table, block_rows):
    rng = np.random.default_rng(1)
    base = random_unit_vectors(300, rng)
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.94, rng))
    dense_cluster = make_vectors_at_cosine(base[[0] * 200], 0.99, rng)
    vectors = rng.permutation(
        np.vstack([base, *chain, dense_cluster, dense_cluster[[0] * 30], 8 * base[2:9]])
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in roots.items()
    ]
    assert run(table, vectors, PivotIndex(block_rows=block_rows)) == expected


def test_dense_cluster_links_are_counted_without_all_pairs_comparison(spark, table):
    comparisons = spark.sparkContext.accumulator(0)

    class CountingPivotIndex(PivotIndex):
        def _candidates(self, left, right, *args):
            comparisons.add(len(left) * len(right))
            return super()._candidates(left, right, *args)

    rng = np.random.default_rng(2)
    base = random_unit_vectors(100, rng)
    dense_cluster = make_vectors_at_cosine(base[[0] * 20_000], 0.995, rng)
    outlier = make_vectors_at_cosine(base[:1], 0.95, rng)
    actual = run(table, np.vstack([base, dense_cluster, outlier]), CountingPivotIndex())
    assert {row[1:3] for row in actual[:1] + actual[100:]} == {(20_001, 0)}
    assert 0 < comparisons.value < 20_000**2 / 100


def test_only_vectors_with_a_candidate_are_fetched(spark, table):
    fetched_count = spark.sparkContext.accumulator(0)

    class CountingPivotIndex(PivotIndex):
        def retrieve(self, rows, *args, **kwargs):
            fetched_count.add(len(rows) * ("vector" in rows.column_names))
            return super().retrieve(rows, *args, **kwargs)

        def verify(self, rows, *args, **kwargs):
            fetched_count.add(len(rows))
            return super().verify(rows, *args, **kwargs)

    rng = np.random.default_rng(3)
    base = random_unit_vectors(3000, rng)
    actual = run(
        table,
        np.vstack([base, make_vectors_at_cosine(base[:100], 0.98, rng)]),
        CountingPivotIndex(),
    )
    assert sum(row[1] for row in actual) == 200 <= fetched_count.value < 300


def test_handles_invalid_and_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    embeddings = table(EMBEDDING_SCHEMA, rows).selectExpr(
        "*", "'mine' AS id", "'mine' AS vector", "'mine' AS kept"
    )
    actual = {
        row.vec_id: tuple(row[1:])
        for row in near_duplicate_vectors(embeddings).collect()
    }
    singletons = {i: (0, i, True) for i in [*range(12), 22, None]}
    assert actual == {**singletons, 20: (1, 20, True), 21: (1, 20, False)}
    assert near_duplicate_vectors(table(EMBEDDING_SCHEMA, [])).collect() == []


def test_report_has_expected_schema_and_one_row_per_vector(spark, sample_dir):
    report = reports.near_duplicate_embeddings(spark, sample_dir)
    assert (
        report.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert (
        report.count() == spark.read.parquet(f"{sample_dir}/embeddings.parquet").count()
    )
