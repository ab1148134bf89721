"""Statistical analysis of review score, order value and delivery time for delivered orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.numeric import to_cents
from orderloom.model import OrderModel
from orderloom.operators.cleaning import round_doubles
from orderloom.operators.correlation import compute_correlations
from orderloom.operators.huber import fit_huber
from orderloom.operators.hypothesis import kruskal_wallis, one_way_anova, welch_test
from orderloom.operators.quantiles import (
    build_frequency_table,
    compute_quantiles,
    with_ranks,
)
from orderloom.operators.ranking import filter_to_top_groups, top_k_groups
from orderloom.operators.regression import LinearModel
from orderloom.operators.residuals import compute_residual_diagnostics
from orderloom.runtime import materialize

# Features that may correlate with review score and delivery time.
CANDIDATE_FEATURES = (
    "order_value",
    "delivery_days",
    "review_score",
    "item_count",
    "total_freight",
    "approval_lag_days",
    "carrier_lag_days",
    "estimated_delivery_gap_days",
    "payment_installments_max",
)

DELIVERY_MODEL = LinearModel(
    "delivery_days",
    ("total_freight", "item_count", "approval_lag_days", "carrier_lag_days"),
)

# Minimum group size for a hypothesis test or a per-group regression.
MIN_GROUP_SIZE = 30
NUM_TOP_CATEGORIES = 8


def rank_correlates(delivered: DataFrame) -> DataFrame:
    """Rank candidate features by their correlation with low review scores and with long delivery times."""
    targets = ("review_score", "delivery_days")
    pairs = [
        (target, feature)
        for target in targets
        for feature in CANDIDATE_FEATURES
        if feature != target
    ]
    correlations = round_doubles(compute_correlations(delivered, pairs), 4).toDF(
        "target", "column_name", "r"
    )
    adverse_corr = F.when(F.col("target") == "review_score", -F.col("r")).otherwise(
        F.col("r")
    )
    position = F.row_number().over(
        Window.partitionBy("target").orderBy(
            adverse_corr.desc_nulls_last(), "column_name"
        )
    )
    return correlations.withColumn("position", position).orderBy("target", "position")


def target_correlations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report feature correlations with review score and delivery time."""
    return rank_correlates(
        OrderModel.open(spark, raw_dir).delivered(*CANDIDATE_FEATURES)
    )


def lateness_effect(delivered: DataFrame) -> DataFrame:
    """Compare review scores of on-time and late orders using a one-sided Welch's t-test and Cohen's d."""
    is_late = F.col("is_late_delivery")
    return welch_test(
        delivered, "review_score", {"ontime": is_late == 0, "late": is_late == 1}
    )


def late_review_welch_test(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Test whether on-time orders score higher than late orders, and report the effect size."""
    return lateness_effect(
        OrderModel.open(spark, raw_dir).delivered("review_score", "is_late_delivery")
    )


def payment_type_effect(delivered: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of order value across primary payment types with at least ``MIN_GROUP_SIZE`` orders."""
    return one_way_anova(
        delivered, "order_value", "payment_type_primary", MIN_GROUP_SIZE
    )


def payment_value_anova(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Test whether mean order value differs between payment types."""
    return payment_type_effect(
        OrderModel.open(spark, raw_dir).delivered("order_value", "payment_type_primary")
    )


def values_by_payment_type(delivered: DataFrame) -> DataFrame:
    """Compute order count and mean and median order value per primary payment type, highest mean first."""
    key = "payment_type_primary"
    orders = delivered.dropna(subset=key).withColumn("cents", to_cents("order_value"))
    stats = compute_quantiles(
        materialize(build_frequency_table(orders, ["cents"], [key])), median=0.5
    ).selectExpr(
        key,
        "value_count AS order_count",
        "mean / 100 AS mean_order_value",
        "median / 100 AS median_order_value",
    )
    return round_doubles(stats, 2).orderBy(F.desc("mean_order_value"), key)


def payment_value_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize order value by payment type."""
    columns = ("order_value", "payment_type_primary")
    return values_by_payment_type(OrderModel.open(spark, raw_dir).delivered(*columns))


def _scores_of_top_categories(delivered: DataFrame) -> DataFrame:
    frequencies = materialize(
        build_frequency_table(delivered, ["review_score"], ["primary_product_category"])
    )
    return filter_to_top_groups(
        frequencies, "primary_product_category", NUM_TOP_CATEGORIES, weight="frequency"
    )


def category_effect(delivered: DataFrame) -> DataFrame:
    """Run a Kruskal-Wallis test of review scores across the top categories by order count."""
    return kruskal_wallis(
        _scores_of_top_categories(delivered), "primary_product_category"
    )


def category_review_kruskal(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Test whether review scores differ between the top categories."""
    return category_effect(
        OrderModel.open(spark, raw_dir).delivered(
            "review_score", "primary_product_category"
        )
    )


def scores_by_category(delivered: DataFrame) -> DataFrame:
    """Compute median and mean review score for the top categories by order count, lowest median first."""
    key = "primary_product_category"
    stats = compute_quantiles(
        _scores_of_top_categories(delivered), median=0.5
    ).selectExpr(
        key,
        "median AS median_score",
        "mean AS mean_score",
        "value_count AS order_count",
    )
    return round_doubles(stats, 3).orderBy("median_score", key)


def category_review_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize review scores for each of the top categories."""
    columns = ("review_score", "primary_product_category")
    return scores_by_category(OrderModel.open(spark, raw_dir).delivered(*columns))


def average_ranks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank delivered orders by review score, order value and delivery time for use in rank-based tests."""
    columns = ("review_score", "order_value", "delivery_days")
    return with_ranks(
        OrderModel.open(spark, raw_dir).delivered(*columns), columns
    ).drop(*columns)


def least_punctual_states(delivered: DataFrame, k: int = 12) -> DataFrame:
    """Return the top ``k`` customer states by late rate, regardless of order count, with the overall late rate."""
    metrics = {
        "total_orders": F.count("*"),
        "late_orders": F.sum("is_late_delivery"),
        "late_rate": F.avg("is_late_delivery"),
    }
    top_states = top_k_groups(delivered, "customer_state", k, "late_rate", **metrics)
    return top_states.select(
        "position",
        "customer_state",
        *metrics,
        F.col("overall_late_rate").alias("national_avg"),
    )


def worst_late_states(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report the states with the highest late delivery rates."""
    return least_punctual_states(
        OrderModel.open(spark, raw_dir).delivered("customer_state", "is_late_delivery")
    )


def _load_delivery_sample(
    spark: SparkSession, raw_dir: str, *extra_columns: str
) -> DataFrame:
    return OrderModel.open(spark, raw_dir).delivered(
        *DELIVERY_MODEL.columns, *extra_columns
    )


def delivery_ols_coefficients(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return OLS coefficients for delivery days regressed on freight, item count, approval lag and carrier lag."""
    return DELIVERY_MODEL.coefficients(
        DELIVERY_MODEL.fit(_load_delivery_sample(spark, raw_dir))
    )


def delivery_ols_fit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return goodness-of-fit statistics for the delivery time regression."""
    return DELIVERY_MODEL.goodness_of_fit(
        DELIVERY_MODEL.fit(_load_delivery_sample(spark, raw_dir))
    )


def delivery_ols_diagnostics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute residual diagnostics to check the assumptions behind the regression's standard errors."""
    return compute_residual_diagnostics(
        DELIVERY_MODEL, _load_delivery_sample(spark, raw_dir), order_by="order_id"
    )


def robust_delivery_regression(
    spark: SparkSession, raw_dir: str, threshold_days: float = 5.0
) -> DataFrame:
    """Fit the delivery time regression with Huber loss to limit the influence of extreme delays."""
    return fit_huber(
        DELIVERY_MODEL, _load_delivery_sample(spark, raw_dir), threshold_days
    )


def delivery_ols_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fit the delivery time regression per customer state, returning nulls where predictors are collinear."""
    orders = _load_delivery_sample(spark, raw_dir, "customer_state").dropna(
        subset="customer_state"
    )
    fits = DELIVERY_MODEL.fit_groups(orders, ["customer_state"]).filter(
        F.col("n") >= MIN_GROUP_SIZE
    )
    coefficients = [
        F.col("coef")[index].alias(f"coef_{term}")
        for index, term in enumerate(DELIVERY_MODEL.terms)
    ]
    return fits.select("customer_state", "n", *coefficients, "r2")


def delivery_days_scoring(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predict delivery days for every order with complete predictors, with residuals for those already received."""
    master = OrderModel.open(spark, raw_dir).master(
        "order_status", "is_delivered", *DELIVERY_MODEL.columns
    )
    orders = materialize(master.dropna(subset=list(DELIVERY_MODEL.predictors)))
    coefficients = (
        DELIVERY_MODEL.fit(orders.filter(F.col("is_delivered") == 1)).first().coef
    )
    return orders.select(
        "order_id",
        "order_status",
        "delivery_days",
        DELIVERY_MODEL.prediction(coefficients).alias("predicted_days"),
        DELIVERY_MODEL.residual(coefficients).alias("residual_days"),
    )
