"""Tests for exact quantiles, ranks, histograms and top-k lists, checked against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.operators.distributions import (
    compute_box_plot_stats,
    cap_at_quantile,
    count_outliers,
    describe,
    compute_histogram,
)
from orderloom.operators.quantiles import (
    fill_with_medians,
    build_frequency_table,
    compute_quantiles,
    with_ranks,
)
from orderloom.operators.ranking import filter_to_top_groups, top_k_groups
from tests.support.comparing import assert_same_rows

_random = np.random.default_rng(3)
SAMPLES = {
    "single": [4.2],
    "pair": [-1.0, 1.0],
    "constant": [0.1] * 7,
    "zeros": [-0.0, 0.0, 1e-300, -1e-300, 0.0],
    "mostly tied": [5.0] * 400 + list(_random.integers(0, 6, 200) / 1.0),
    "narrow": list(1e9 + _random.random(300)),
    "wide": list(_random.standard_cauchy(501) ** 5),
    "on the edges": [step / 10 for step in range(61)],
}


@pytest.fixture(scope="module")
def counts(table):
    rows = [
        (name, value) for name, values in SAMPLES.items() for value in [*values, None]
    ] + [("none", None)]
    return build_frequency_table(
        table("sample string, x double", rows).repartition(5), ["x"], ["sample"]
    )


def test_quantiles_match_numpy_exactly(counts):
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p99": 0.99,
        "greatest": 1.0,
    }
    actual = (
        compute_quantiles(counts, **probabilities)
        .select("sample", *probabilities)
        .collect()
    )
    expected = [
        (name, *np.quantile(values, list(probabilities.values())))
        for name, values in SAMPLES.items()
    ]
    assert sorted(actual) == sorted(expected)


def test_quantiles_include_null_group_key(table):
    frequency_df = build_frequency_table(
        table("g string, x int", [(None, 1), (None, 2)]), ["x"], ["g"]
    )
    assert_same_rows(
        compute_quantiles(frequency_df, median=0.5), [(None, "x", 2, 1.5, 1.5)]
    )


@pytest.mark.parametrize("bins", [1, 20, 60])
def test_histograms_match_numpy(counts, bins):
    expected = []
    for name, values in SAMPLES.items():
        bin_counts, edges = np.histogram(values, bins)
        expected += [
            (name, "x", i + 1, edges[i], edges[i + 1], int(bin_counts[i]))
            for i in range(bins)
        ]
    assert_same_rows(compute_histogram(counts, bins), expected)


def test_ranks_match_pandas(table):
    values = [value for sample in SAMPLES.values() for value in sample] + [None]
    expected_ranks = [
        None if np.isnan(rank) else rank for rank in pd.Series(values).rank()
    ]
    ranked_df = with_ranks(table("id int, x double", enumerate(values)), ["x"])
    assert_same_rows(ranked_df.select("id", "x_rank"), enumerate(expected_ranks))


def test_summary_statistics_for_small_sample_and_all_null_column(table):
    df = table(
        "x int, nothing int",
        [(1, None), (2, None), (3, None), (10, None), (None, None)],
    )
    columns = ["x", "nothing"]
    expected_summary = (
        "x",
        4,
        4.0,
        np.std([1, 2, 3, 10], ddof=1),
        1.0,
        1.75,
        2.5,
        4.75,
        10.0,
    )
    assert_same_rows(
        describe(df, columns), [expected_summary, ("nothing", 0, *[None] * 7)]
    )
    assert_same_rows(
        count_outliers(df, columns),
        [("x", -2.75, 9.25, 1, 20.0), ("nothing", None, None, 0, 0.0)],
    )
    assert_same_rows(
        fill_with_medians(df, columns), [(x, None) for x in (1.0, 2.0, 3.0, 10.0, 2.5)]
    )
    box_plot_df = compute_box_plot_stats(
        cap_at_quantile(build_frequency_table(df, ["x"]), 0.99)
    )
    assert_same_rows(box_plot_df, [(1.75, 2.5, 4.6975, 1.0, 4.6975, 1, 9.79)])


def test_top_groups_break_ties_by_key_and_count_null_keys_only_in_total(table):
    keys_df = table("k string", zip([None, None, None, "b", "b", "a", "a", "c"]))
    assert_same_rows(
        top_k_groups(keys_df, "k", 2, "n", n=F.count("*")),
        [(1, "a", 2, 8), (2, "b", 2, 8)],
    )
    assert_same_rows(filter_to_top_groups(keys_df, "k", 1), [("a",), ("a",)])
