import math

import pytest
from pyspark.sql import functions as F

from orderloom.jobs.analysis import statistical_report
from orderloom.operators.correlation import compute_correlations
from orderloom.operators.hypothesis import kruskal_wallis, one_way_anova, welch_test
from orderloom.operators.quantiles import build_frequency_table
from orderloom.plans.statistics import DELIVERY_MODEL
from tests.support import textbook
from tests.support.comparing import (
    assert_row_values,
    assert_same_rows,
    run_reference_sql,
)


@pytest.fixture
def groups(table):
    def build_df(*samples):
        rows = [
            (group, value) for group, sample in enumerate(samples) for value in sample
        ]
        return table("g int, x double", rows).repartition(3)

    return build_df


def run_welch_test(df):
    return welch_test(df, "x", {"a": F.col("g") == 0, "b": F.col("g") == 1})


def run_kruskal_wallis(df):
    return kruskal_wallis(build_frequency_table(df, ["x"], ["g"]), "g")


def test_welch_matches_closed_form(groups):
    t = 3 * math.sqrt(2)
    p = 1 / 2 - t / (2 * math.sqrt(2 + t * t))
    assert_row_values(
        run_welch_test(groups([4, 5, None], [1, 2])),
        {"t": t, "dof": 2, "p": p, "effect_label": "Large"},
    )
    assert_row_values(
        run_welch_test(groups([1, 2], [4, 5])),
        {"p": 1 - p, "reject": False, "cohens_d": -t},
    )


def test_anova_and_kruskal_wallis_match_closed_forms(groups):
    df = groups([1, 2, 3], [2, 3, 4], [5, 6, 7], [99])
    assert_row_values(
        one_way_anova(df, "x", "g", min_rows=2),
        {"n": 9, "f": 13, "p": (1 + 13 / 3) ** -3},
    )
    assert_row_values(
        run_kruskal_wallis(df.where("g < 3")),
        {"h": 6.056497175, "dof": 2, "p": math.exp(-6.056497175 / 2)},
    )


@pytest.mark.parametrize(
    "samples",
    [[], [[1, 2, 3]], [[0.1] * 7, [0.1] * 11]],
    ids=["none", "one", "constant"],
)
def test_undefined_statistics_are_null(groups, samples):
    df, n = groups(*samples), sum(map(len, samples))
    assert_row_values(
        run_welch_test(df),
        dict.fromkeys(["t", "dof", "p", "reject", "cohens_d", "effect_label"]),
    )
    assert_same_rows(
        one_way_anova(df, "x", "g"), [(len(samples), n, None, None, None, None)]
    )
    assert_same_rows(run_kruskal_wallis(df), [(len(samples), n, None, None, None)])


def test_correlation_excludes_nulls_pairwise(table):
    rows = [(1, 1, 0.1), (2, 3, 0.1), (4, 4, 0.1), (None, 9, 0.7), (7, None, None)]
    expected_by_pair = {("x", "y"): 13 / 14, ("x", "x"): 1.0, ("x", "z"): None}
    actual_df = compute_correlations(
        table("x int, y int, z double", rows).repartition(3), list(expected_by_pair)
    )
    assert_same_rows(actual_df, [(*pair, r) for pair, r in expected_by_pair.items()])


@pytest.fixture
def expected(raw_dir) -> dict[str, dict]:
    orders = run_reference_sql(raw_dir, "delivered_orders").to_pandas()
    common_payment_orders = orders[
        orders.groupby("payment_type_primary").order_id.transform("size") >= 30
    ]
    top_categories = run_reference_sql(raw_dir, "category_review_stats")[
        "primary_product_category"
    ].to_pylist()
    top_category_orders = orders[orders.primary_product_category.isin(top_categories)]
    return {
        "welch": textbook.welch(
            *[
                orders.review_score[orders.is_late_delivery == is_late]
                for is_late in (0, 1)
            ]
        ),
        "anova": textbook.anova(
            common_payment_orders.order_value,
            common_payment_orders.payment_type_primary,
        ),
        "kruskal": textbook.kruskal(
            top_category_orders.review_score,
            top_category_orders.primary_product_category,
        ),
        "ols": textbook.LeastSquares(
            orders, DELIVERY_MODEL.response, DELIVERY_MODEL.predictors
        ).goodness(),
    }


def test_statistical_report_handles_empty_input(spark, empty_dir):
    statistic_names = ("welch_t", "anova_f", "kruskal_h", "ols_f")
    assert_same_rows(
        statistical_report(spark, empty_dir),
        [(name, 0, *[None] * 5) for name in statistic_names],
    )
