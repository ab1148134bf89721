"""Exploratory and statistical analysis jobs that read the delivered orders export."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs.etl import DELIVERED_EXPORT
from orderloom.jobs.reports import ReportSet
from orderloom.model import OrderModel
from orderloom.model.columns import MASTER_COLUMNS
from orderloom.operators.hypothesis import SIGNIFICANCE_LEVEL
from orderloom.operators.reshaping import union_with_source_label
from orderloom.operators.residuals import compute_residual_diagnostics
from orderloom.plans import exploration, statistics
from orderloom.plans.statistics import DELIVERY_MODEL
from orderloom.runtime import materialize, scratch_scope
from orderloom.sources.exports import ExportFolder

_SEGMENTS = ("customer_state", "primary_product_category", "payment_type_primary")
_TESTED_MEASURES = ("order_value", "delivery_days", "review_score", "is_late_delivery")


def _make_regression_report(
    build_report: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Create a delivery regression report that returns nulls instead of failing if the model cannot be fitted."""
    return lambda delivered: build_report(DELIVERY_MODEL.fit(delivered, strict=False))


EXPLORATION_REPORTS = ReportSet(
    "reports/exploration",
    {
        "headlines": exploration.headline_findings,
        "order_value_histogram": exploration.order_value_bins,
        "order_value_box_stats": exploration.order_value_box,
        "describe_numeric": exploration.describe_measures,
        "iqr_outliers": exploration.outlier_summary,
        "correlation_matrix": exploration.measure_correlations,
        "monthly_volume": exploration.orders_by_month,
        "weekday_volume": exploration.orders_by_weekday,
        "payment_summary": exploration.payment_mix,
        "payment_value_stats": statistics.values_by_payment_type,
        "delivery_histogram": exploration.delivery_time_bins,
        "delivery_sla": exploration.service_levels,
        "review_score_distribution": exploration.orders_by_score,
        "review_histogram_by_lateness": exploration.score_bins_by_lateness,
        "top_categories_by_revenue": exploration.leading_categories,
        "top_states_by_orders": exploration.busiest_states,
        "top_states_review_score": exploration.scores_in_busiest_states,
    },
)

STATISTICS_REPORTS = ReportSet(
    "reports/statistics",
    {
        "tested_measures": lambda delivered: exploration.describe_measures(
            delivered, _TESTED_MEASURES, digits=3
        ),
        "target_correlations": statistics.rank_correlates,
        "late_review_welch_test": statistics.lateness_effect,
        "payment_value_anova": statistics.payment_type_effect,
        "payment_value_stats": statistics.values_by_payment_type,
        "category_review_kruskal": statistics.category_effect,
        "category_review_stats": statistics.scores_by_category,
        "delivery_ols_coefficients": _make_regression_report(
            DELIVERY_MODEL.coefficients
        ),
        "delivery_ols_fit": _make_regression_report(DELIVERY_MODEL.goodness_of_fit),
        "delivery_ols_diagnostics": lambda orders: compute_residual_diagnostics(
            DELIVERY_MODEL, orders, "order_id", strict=False
        ),
        "worst_late_states": statistics.least_punctual_states,
    },
)
TEST_RESULTS_EXPORT = STATISTICS_REPORTS.export_name("verdicts")

# Maps each test to its report name and SQL expressions for sample size, statistic, both degrees of freedom and p-value.
_HYPOTHESIS_TESTS = {
    "welch_t": ("late_review_welch_test", "n_ontime + n_late", "t", "dof", "NULL", "p"),
    "anova_f": ("payment_value_anova", "n", "f", "dof_between", "dof_within", "p"),
    "kruskal_h": ("category_review_kruskal", "n", "h", "dof", "NULL", "p"),
    "ols_f": ("delivery_ols_fit", "n", "f", "dof_model", "dof_resid", "f_p"),
}


@scratch_scope()
def explore_export(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Write the data for each exploratory chart and return a single row of headline findings."""
    exports = ExportFolder(spark, processed_dir)
    delivered = _materialize_delivered(
        exports,
        [
            *exploration.HEADLINE_INPUT_COLUMNS,
            *exploration.CORRELATION_COLUMNS,
            *_SEGMENTS,
        ],
    )
    return EXPLORATION_REPORTS.write(delivered, exports)["headlines"]


@scratch_scope()
def analyse_export(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Write the hypothesis test, regression and supporting reports, and return the four test results."""
    exports = ExportFolder(spark, processed_dir)
    delivered = _materialize_delivered(
        exports,
        ["order_id", *_TESTED_MEASURES, *statistics.CANDIDATE_FEATURES, *_SEGMENTS],
    )
    return exports.write(
        TEST_RESULTS_EXPORT,
        summarize_test_results(STATISTICS_REPORTS.write(delivered, exports)),
    )


def summarize_test_results(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per test in :data:`STATISTICS_REPORTS`. Tests with a null statistic report only ``n``."""
    test_results = {
        name: reports[report_name].selectExpr(
            f"{n} AS n",
            f"{statistic} AS statistic",
            f"CAST(nvl2({statistic}, {dof1}, NULL) AS DOUBLE) AS dof1",
            f"CAST(nvl2({statistic}, {dof2}, NULL) AS DOUBLE) AS dof2",
            f"{p_value} AS p",
            f"{p_value} < {SIGNIFICANCE_LEVEL} AS reject",
        )
        for name, (
            report_name,
            n,
            statistic,
            dof1,
            dof2,
            p_value,
        ) in _HYPOTHESIS_TESTS.items()
    }
    return union_with_source_label(test_results, "test_name").coalesce(1)


def exploration_report(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the delivered orders, then run :func:`explore_export`."""
    return explore_export(spark, _export_delivered(spark, raw_dir, output_dir))


def statistical_report(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the delivered orders, then run :func:`analyse_export`."""
    return analyse_export(spark, _export_delivered(spark, raw_dir, output_dir))


@scratch_scope()
def _export_delivered(spark: SparkSession, raw_dir: str, output_dir: str | None) -> str:
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    exports.write(DELIVERED_EXPORT, OrderModel.open(spark, raw_dir).delivered())
    return exports.path


def _materialize_delivered(exports: ExportFolder, columns: Iterable[str]) -> DataFrame:
    """Materialize the given columns of the delivered export in columnar format to avoid reparsing per report."""
    return materialize(
        exports.read(DELIVERED_EXPORT, MASTER_COLUMNS).select(*dict.fromkeys(columns))
    )
