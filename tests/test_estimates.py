"""Tests that approximate results stay within their error bounds."""

import math

import numpy as np
import pytest

from orderloom.operators.geometric_median import geometric_medians
from orderloom.operators.sketches import estimate_cardinalities, estimate_hot_keys
from orderloom.plans.exploration import approx_state_quantiles
from orderloom.plans.quality import approx_column_cardinality, approx_hot_join_keys
from orderloom.plans.tables import robust_zip_centres
from tests.support.textbook import min_mean_distance


def test_all_null_column_has_zero_cardinality(table):
    assert estimate_cardinalities(table("x string", [(None,)])).collect() == [
        ("x", 0, 0)
    ]


def test_detects_hot_key_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(300_000, numPartitions=7).selectExpr(
        "IF(id % 100 = 0, -1, IF(id % 202 = 1, -2, id)) AS k"
    )
    (row,) = estimate_hot_keys(keys_df, ["k"], 0.01).collect()
    assert (row.key_value, row.approx_rows) == ("-1", pytest.approx(3000, abs=300))


def assert_near_optimal(medians, points_by_key: dict):
    assert sorted(row[0] for row in medians) == sorted(points_by_key)
    for key, count, x, y, mean_distance in medians:
        points = points_by_key[key]
        assert count == len(points)
        assert mean_distance == pytest.approx(
            np.abs(points - complex(x, y)).mean(), rel=1e-9, abs=0
        )
        assert mean_distance <= min_mean_distance(points) * 1.001 + 1e-6


def test_geometric_medians_are_near_optimal_for_edge_cases(table):
    rng = np.random.default_rng(11)

    def generate_cluster(count: int, centre: complex, stddev: float) -> list[complex]:
        return list(
            centre + stddev * (rng.normal(size=count) + 1j * rng.normal(size=count))
        )

    point_sets = {
        "coincident": [0.1 + 0.7j] * 7,
        "two points": [0j, 3 + 4j],
        "a line": [0j, 1 + 1j, 2 + 2j, 50 + 50j],
        "mean on a point": [0j, -3 + 0j, 1 + 0j, 1 + 0j, 1 + 0j],
        "nearly 120 degrees": [0j, np.exp(1.046j), np.exp(-1.046j)],
        "heavy point": [1 + 1j] * 30 + generate_cluster(29, 5j, 1),
        "three far clusters": generate_cluster(900, 0j, 0.5)
        + generate_cluster(1000, 40 + 1j, 0.5)
        + generate_cluster(400, 80 - 20j, 0.5),
        "dense with strays": generate_cluster(20_000, -23 - 46j, 0.01)
        + generate_cluster(50, 23 + 46j, 0.01),
    }
    rows = [
        (name, point.real, point.imag)
        for name, points in point_sets.items()
        for point in points
    ]
    invalid_rows = [
        ("a line", math.inf, 0.0),
        ("a line", math.nan, 0.0),
        ("gaps", None, 1.0),
        (None, 1.0, 1.0),
    ]
    medians = geometric_medians(
        table("k string, x double, y double", rows + invalid_rows), "k", "x", "y"
    ).collect()
    assert_near_optimal(
        medians, {name: np.array(points) for name, points in point_sets.items()}
    )
    assert ("coincident", 7, 0.1, 0.7, 0.0) in medians
