import math

import numpy as np

from orderloom.llm.recall import exact_link_counts, link_recall

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def test_blockwise_link_counts_match_full_matrix_product(table):
    vectors = np.random.default_rng(0).standard_normal((400, 3))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_counts = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    rows = list(enumerate(vectors.tolist()))
    edge_case_rows = [
        rows[0],
        (None, rows[0][1]),
        (500, None),
        (505, [0.0] * 3),
        (510, [1.0, math.nan, 0.0]),
        (515, [1.0, 2.0]),
    ]
    actual = exact_link_counts(
        table(EMBEDDING_SCHEMA, rows + edge_case_rows), query_every=5, block_rows=30
    )
    assert dict(actual.collect()) == {
        i: expected_counts[i] for i in range(0, 400, 5)
    } | {515: 0}


def test_recall_is_fraction_of_query_links_found(table):
    approx_counts = table("vec_id long, n_links long", [(0, 2), (1, 9), (50, 1)])
    exact_counts = table("vec_id long, exact_links long", [(0, 3), (50, 1), (100, 0)])
    assert tuple(link_recall(approx_counts, exact_counts).first()) == (3, 4, 3, 0.75)
    assert tuple(
        link_recall(
            approx_counts, exact_link_counts(table(EMBEDDING_SCHEMA, []))
        ).first()
    ) == (0, 0, 0, None)
