"""Aggregations for the exploratory charts: volumes, distributions and top segments of delivered orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.numeric import clip_upper, money_sum, percent
from orderloom.functions.times import WEEKDAYS
from orderloom.model import OrderModel
from orderloom.operators.cleaning import normalize_missing_values, round_doubles
from orderloom.operators.correlation import compute_correlations, lower_triangle_pairs
from orderloom.operators.distributions import (
    compute_box_plot_stats,
    cap_at_quantile,
    count_outliers,
    describe,
    compute_histogram,
)
from orderloom.operators.quantiles import build_frequency_table, compute_quantiles
from orderloom.operators.ranking import aggregate_by_key, top_k_groups
from orderloom.operators.sketches import estimate_quantiles
from orderloom.runtime import materialize, create_small_dataframe

# Master table columns used by each summary.
SUMMARY_COLUMNS = (
    "order_value",
    "delivery_days",
    "review_score",
    "item_count",
    "total_freight",
    "payment_installments_max",
)
OUTLIER_COLUMNS = ("order_value", "delivery_days", "total_freight", "item_count")
CORRELATION_COLUMNS = (
    "order_value",
    "delivery_days",
    "review_score",
    "item_count",
    "total_freight",
    "approval_lag_days",
    "carrier_lag_days",
    "payment_installments_max",
    "is_late_delivery",
)
HEADLINE_INPUT_COLUMNS = (
    "order_purchase_date",
    "order_purchase_month",
    "purchase_weekday",
    "order_value",
    "customer_state",
    "review_score",
    "is_late_delivery",
)

# Cap long tails so that outliers don't dominate the charts.
ORDER_VALUE_CAP_QUANTILE = 0.99
DELIVERY_CAP_DAYS = 60.0


def describe_measures(
    delivered: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS, digits: int = 2
) -> DataFrame:
    """Return the rounded count, mean, standard deviation, min, max and quartiles of each column."""
    return round_doubles(describe(delivered, columns), digits)


def describe_numeric(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute summary statistics for the main numeric columns."""
    return describe_measures(
        OrderModel.open(spark, raw_dir).delivered(*SUMMARY_COLUMNS)
    )


def outlier_summary(delivered: DataFrame) -> DataFrame:
    """Return the IQR fences and outlier count for each of ``OUTLIER_COLUMNS``, rounded to 2 decimals."""
    return round_doubles(count_outliers(delivered, OUTLIER_COLUMNS), 2)


def iqr_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and count outliers in order value, delivery time, freight and item count."""
    return outlier_summary(OrderModel.open(spark, raw_dir).delivered(*OUTLIER_COLUMNS))


def measure_correlations(delivered: DataFrame) -> DataFrame:
    """Return the lower triangle of the correlation matrix, one row per column pair."""
    return compute_correlations(delivered, lower_triangle_pairs(CORRELATION_COLUMNS))


def correlation_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute pairwise correlations between their operational measures."""
    return measure_correlations(
        OrderModel.open(spark, raw_dir).delivered(*CORRELATION_COLUMNS)
    )


def orders_by_month(delivered: DataFrame) -> DataFrame:
    """Count orders per purchase month. ``is_peak`` flags the highest count; ties go to the earliest month."""
    month_col = "order_purchase_month"
    is_peak = F.row_number().over(Window.orderBy(F.desc("order_count"), month_col)) == 1
    return (
        aggregate_by_key(delivered, month_col, order_count=F.count("*"))
        .withColumn("is_peak", is_peak)
        .orderBy(month_col)
    )


def monthly_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and count them by purchase month, flagging the peak month."""
    return orders_by_month(
        OrderModel.open(spark, raw_dir).delivered("order_purchase_month")
    )


def orders_by_weekday(delivered: DataFrame) -> DataFrame:
    """Count orders for all seven weekdays, starting with Monday. A weekday without orders has a null count."""
    schema = "weekday_number int, purchase_weekday string"
    weekdays = create_small_dataframe(
        delivered.sparkSession, enumerate(WEEKDAYS, start=1), schema
    )
    counts = aggregate_by_key(delivered, "purchase_weekday", order_count=F.count("*"))
    weekday_counts = weekdays.join(counts, "purchase_weekday", "left")
    return weekday_counts.select(*weekdays.columns, "order_count").orderBy(
        "weekday_number"
    )


def weekday_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and count them by purchase weekday."""
    return orders_by_weekday(
        OrderModel.open(spark, raw_dir).delivered("purchase_weekday")
    )


def _capped_order_values(delivered: DataFrame) -> DataFrame:
    frequencies = materialize(build_frequency_table(delivered, ["order_value"]))
    return materialize(cap_at_quantile(frequencies, ORDER_VALUE_CAP_QUANTILE))


def _format_histogram(bins: DataFrame, *group_cols: str) -> DataFrame:
    return (
        bins.drop("column_name")
        .withColumnRenamed("frequency", "order_count")
        .orderBy(*group_cols, "bin")
    )


def order_value_bins(delivered: DataFrame, bins: int = 60) -> DataFrame:
    """Return a histogram of order values capped at the 99th percentile."""
    return _format_histogram(compute_histogram(_capped_order_values(delivered), bins))


def order_value_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute the order value histogram."""
    return order_value_bins(OrderModel.open(spark, raw_dir).delivered("order_value"))


def order_value_box(delivered: DataFrame) -> DataFrame:
    """Return box plot statistics for order values capped at the 99th percentile, reported as ``cap``."""
    box_stats = compute_box_plot_stats(_capped_order_values(delivered))
    return box_stats.select(F.col("maximum").alias("cap"), "*").drop("maximum")


def order_value_box_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute box plot statistics for order value."""
    return order_value_box(OrderModel.open(spark, raw_dir).delivered("order_value"))


def delivery_time_bins(delivered: DataFrame, bins: int = 60) -> DataFrame:
    """Return a histogram of delivery times capped at 60 days, with the median and mean of the capped values."""
    capped = delivered.select(
        clip_upper(F.col("delivery_days"), DELIVERY_CAP_DAYS).alias("days")
    )
    frequencies = materialize(build_frequency_table(capped, ["days"]))
    stats = compute_quantiles(frequencies, median_days=0.5).selectExpr(
        "column_name", "median_days", "mean AS mean_days"
    )
    return _format_histogram(
        compute_histogram(frequencies, bins).join(stats, "column_name")
    )


def delivery_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute the delivery time histogram."""
    return delivery_time_bins(
        OrderModel.open(spark, raw_dir).delivered("delivery_days")
    )


def service_levels(delivered: DataFrame, limits: Sequence[int] = (7, 14)) -> DataFrame:
    """Return one row with the count and percentage of orders delivered late, and within each limit in days."""
    conditions = {"late": F.col("is_late_delivery") == 1}
    conditions |= {f"within_{days}": F.col("delivery_days") <= days for days in limits}
    aggregations = [F.count("*").alias("order_count")]
    for name, condition in conditions.items():
        count = F.count_if(condition)
        aggregations += [
            count.alias(f"{name}_count"),
            percent(count, F.count("*")).alias(f"{name}_pct"),
        ]
    return delivered.agg(*aggregations)


def delivery_sla(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and report how many arrived late, within 7 days and within 14 days."""
    return service_levels(
        OrderModel.open(spark, raw_dir).delivered("is_late_delivery", "delivery_days")
    )


def orders_by_score(delivered: DataFrame) -> DataFrame:
    """Count orders per review score. Multiple reviews can give a fractional score; 0 means no review."""
    return aggregate_by_key(
        delivered, "review_score", order_count=F.count("*")
    ).orderBy("review_score")


def review_score_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and count them by review score."""
    return orders_by_score(OrderModel.open(spark, raw_dir).delivered("review_score"))


def score_bins_by_lateness(delivered: DataFrame, bins: int = 20) -> DataFrame:
    """Return separate review score histograms for on-time and late orders, each binned over its own range."""
    frequencies = materialize(
        build_frequency_table(delivered, ["review_score"], by=["is_late_delivery"])
    )
    return _format_histogram(compute_histogram(frequencies, bins), "is_late_delivery")


def review_histogram_by_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute review score histograms for on-time and late deliveries."""
    return score_bins_by_lateness(
        OrderModel.open(spark, raw_dir).delivered("review_score", "is_late_delivery")
    )


def payment_mix(delivered: DataFrame) -> DataFrame:
    """Return the order count and unrounded mean order value per primary payment type, most frequent first."""
    mean_value = money_sum("order_value") / F.count("*")
    by_type = aggregate_by_key(
        delivered,
        "payment_type_primary",
        order_count=F.count("*"),
        avg_order_value=mean_value,
    )
    return by_type.orderBy(F.desc("order_count"), "payment_type_primary")


def payment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and summarize order count and mean value by payment type."""
    return payment_mix(
        OrderModel.open(spark, raw_dir).delivered("payment_type_primary", "order_value")
    )


def leading_categories(delivered: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` primary product categories by revenue."""
    aggregations = {
        "total_revenue": money_sum("order_value"),
        "order_count": F.count("*"),
    }
    top_categories = top_k_groups(
        delivered, "primary_product_category", k, "total_revenue", **aggregations
    )
    return top_categories.select("position", "primary_product_category", *aggregations)


def top_categories_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and return the top product categories by revenue."""
    columns = ("primary_product_category", "order_value")
    return leading_categories(OrderModel.open(spark, raw_dir).delivered(*columns))


def busiest_states(
    delivered: DataFrame, k: int = 12, weight: str | None = None
) -> DataFrame:
    """Return the top ``k`` customer states by order count, with their overall share. ``weight`` names a row weight column."""
    order_count = F.sum(weight) if weight else F.count("*")
    top_states = top_k_groups(
        delivered, "customer_state", k, "order_count", order_count=order_count
    )
    share = percent("order_count", "overall_order_count")
    return top_states.select(
        "position", "customer_state", "order_count", share.alias("share_pct")
    )


def top_states_by_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top states by delivered orders, pre-aggregating before the customer join to avoid key skew."""
    model = OrderModel.open(spark, raw_dir)
    per_customer = (
        model.master("customer_id", "is_delivered")
        .filter("is_delivered = 1")
        .groupBy("customer_id")
        .count()
    )
    with_state = per_customer.join(model.states("customer"), "customer_id", "left")
    return busiest_states(normalize_missing_values(with_state), weight="count")


def scores_in_busiest_states(delivered: DataFrame, k: int = 10) -> DataFrame:
    """Return the mean review score of the top ``k`` states by order count, lowest first, with the overall mean."""
    top_states = top_k_groups(
        delivered,
        "customer_state",
        k,
        "orders",
        orders=F.count("*"),
        avg=F.avg("review_score"),
    )
    scores = top_states.select(
        "customer_state", F.col("avg").alias("avg_review_score"), "overall_avg"
    )
    return scores.orderBy("avg_review_score", "customer_state")


def top_states_review_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute the mean review score for the states with the most orders."""
    return scores_in_busiest_states(
        OrderModel.open(spark, raw_dir).delivered("customer_state", "review_score")
    )


def headline_findings(
    delivered: DataFrame, home_state: str = "SP", large_order: int = 500
) -> DataFrame:
    """Return one unrounded row: date range, peak month, order value stats, home-state and weekend shares, review score gap."""
    order_count = F.count("*")
    large_order_count = F.count_if(F.col("order_value") > large_order)
    home_state_count = F.count_if(F.col("customer_state") == home_state)
    weekend_count = F.count_if(F.col("purchase_weekday").isin("Saturday", "Sunday"))
    on_time_score, late_score = (
        F.avg(F.when(F.col("is_late_delivery") == flag, F.col("review_score")))
        for flag in (0, 1)
    )
    totals = delivered.agg(
        order_count.alias("order_count"),
        F.min("order_purchase_date").alias("first_date"),
        F.max("order_purchase_date").alias("last_date"),
        F.try_divide(money_sum("order_value"), order_count).alias("mean_order_value"),
        large_order_count.alias(f"orders_above_{large_order}"),
        percent(large_order_count, order_count).alias(f"pct_above_{large_order}"),
        percent(home_state_count, order_count).alias(f"{home_state.lower()}_share_pct"),
        percent(weekend_count, order_count).alias("weekend_share_pct"),
        on_time_score.alias("mean_score_ontime"),
        late_score.alias("mean_score_late"),
        (on_time_score - late_score).alias("score_gap"),
    )
    peak = (
        orders_by_month(delivered)
        .filter("is_peak")
        .select(F.struct("order_purchase_month", "order_count"))
    )
    median = compute_quantiles(
        build_frequency_table(delivered, ["order_value"]), median=0.5
    ).select("median")
    period_cols = totals.columns[:3]
    measure_cols = totals.columns[3:]
    return totals.withColumn("peak", peak.scalar()).select(
        *period_cols,
        F.col("peak.order_purchase_month").alias("peak_month"),
        F.col("peak.order_count").alias("peak_orders"),
        median.scalar().alias("median_order_value"),
        *measure_cols,
    )


def exploration_headlines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the exploration job's summary row without writing its exports."""
    return headline_findings(
        materialize(OrderModel.open(spark, raw_dir).delivered(*HEADLINE_INPUT_COLUMNS))
    )


def approx_state_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of order value, freight and delivery time per state in a single pass."""
    columns = ("order_value", "total_freight", "delivery_days")
    orders = (
        OrderModel.open(spark, raw_dir)
        .delivered("customer_state", *columns)
        .dropna(subset="customer_state")
    )
    return estimate_quantiles(
        orders,
        columns,
        ["customer_state"],
        rank_error=0.0005,
        p50=0.5,
        p90=0.9,
        p99=0.99,
    )
