"""Dashboard KPI tables, computed from delivered orders.

Orders without a review have a score of 0, and orders without a parseable delivery date count as on time.
Orders with a null grouping key are excluded.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numeric import (
    to_cents,
    money_sum,
    round_half_even,
    stable_mean,
)
from orderloom.model import OrderModel
from orderloom.model.order_model import filter_delivered
from orderloom.operators.cleaning import normalize_missing_values, round_doubles
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import aggregate_by_key, percent_of_total
from orderloom.runtime import materialize

KPI_DIGITS = 4
SHARE_DIGITS = 2

# Master table columns required by the standard measures.
KPI_INPUT_COLUMNS = ("order_value", "is_late_delivery", "review_score", "delivery_days")

# Maps each dashboard filter to its master table column.
DIMENSIONS = {
    "month": "order_purchase_month",
    "state": "customer_state",
    "product_category": "primary_product_category",
}

# Monthly measures that the dashboard shows alongside each order.
BENCHMARK_MEASURES = (
    "avg_order_value",
    "late_delivery_rate",
    "avg_review_score",
    "avg_delivery_days",
)

_SEGMENT_AVERAGES = (
    "avg_order_value",
    "avg_review_score",
    "late_delivery_rate",
    "avg_delivery_days",
)


def _kpi_aggregations() -> dict[str, Column]:
    return {
        "order_count": F.count("*"),
        "total_revenue": money_sum("order_value"),
        "avg_order_value": money_sum("order_value") / F.count("*"),
        "late_delivery_rate": F.avg("is_late_delivery"),
        "avg_review_score": stable_mean(F.col("review_score")),
        "avg_delivery_days": stable_mean(F.col("delivery_days")),
        "avg_carrier_lag": stable_mean(F.col("carrier_lag_days")),
        "avg_installments": F.avg("payment_installments_max"),
    }


def build_kpi_table(
    delivered: DataFrame, group_col: str, group_alias: str, measures: Sequence[str]
) -> DataFrame:
    """Aggregate ``measures`` by ``group_col``, round them and rename the grouping column to ``group_alias``."""
    aggregations = _kpi_aggregations()
    kpis = aggregate_by_key(
        delivered, group_col, **{name: aggregations[name] for name in measures}
    )
    return round_doubles(kpis.withColumnRenamed(group_col, group_alias), KPI_DIGITS)


def monthly_kpis(delivered: DataFrame) -> DataFrame:
    """Return KPIs per purchase month in chronological order."""
    measures = ["total_revenue", "order_count", *BENCHMARK_MEASURES]
    return build_kpi_table(
        delivered, "order_purchase_month", "month", measures
    ).orderBy("month")


def kpi_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute volume, revenue, review and delivery KPIs by month."""
    return monthly_kpis(
        OrderModel.open(spark, raw_dir).delivered(
            "order_purchase_month", *KPI_INPUT_COLUMNS
        )
    )


def category_kpis(delivered: DataFrame) -> DataFrame:
    """Return KPIs per category, highest revenue first. Each order is attributed entirely to its primary category."""
    measures = ["total_revenue", "order_count", *_SEGMENT_AVERAGES]
    kpis = build_kpi_table(
        delivered, "primary_product_category", "product_category", measures
    )
    return kpis.orderBy(F.desc("total_revenue"), "product_category")


def kpi_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute volume, revenue, review and delivery KPIs by product category."""
    return category_kpis(
        OrderModel.open(spark, raw_dir).delivered(
            "primary_product_category", *KPI_INPUT_COLUMNS
        )
    )


def state_kpis(delivered: DataFrame) -> DataFrame:
    """Return KPIs per customer state, highest order count first."""
    measures = ["order_count", "total_revenue", *_SEGMENT_AVERAGES]
    return build_kpi_table(delivered, "customer_state", "state", measures).orderBy(
        F.desc("order_count"), "state"
    )


def kpi_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute volume, revenue, review and delivery KPIs by customer state."""
    return state_kpis(
        OrderModel.open(spark, raw_dir).delivered("customer_state", *KPI_INPUT_COLUMNS)
    )


def payment_kpis(delivered: DataFrame) -> DataFrame:
    """Return KPIs per primary payment type. Order and revenue shares exclude orders without a payment type."""
    measures = ["order_count", "total_revenue", "avg_order_value", "avg_installments"]
    shares = {
        "order_share_pct": round_half_even(
            percent_of_total("order_count"), SHARE_DIGITS
        ),
        "revenue_share_pct": round_half_even(
            percent_of_total(to_cents("total_revenue")), SHARE_DIGITS
        ),
    }
    kpis = build_kpi_table(delivered, "payment_type_primary", "payment_type", measures)
    return kpis.withColumns(shares).orderBy("payment_type")


def kpi_by_payment_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute volume, revenue and installment KPIs by primary payment type."""
    columns = ("payment_type_primary", "order_value", "payment_installments_max")
    return payment_kpis(OrderModel.open(spark, raw_dir).delivered(*columns))


def seller_state_kpis(delivered: DataFrame, min_orders: int = 100) -> DataFrame:
    """Return delivery KPIs per primary seller state with at least ``min_orders`` orders, fastest first."""
    measures = [
        "order_count",
        "avg_delivery_days",
        "avg_carrier_lag",
        "late_delivery_rate",
        "avg_review_score",
    ]
    kpis = build_kpi_table(delivered, "primary_seller_state", "seller_state", measures)
    eligible_states = kpis.filter(F.col("order_count") >= min_orders)
    return eligible_states.orderBy(
        F.asc_nulls_last("avg_delivery_days"), "seller_state"
    )


def kpi_by_seller_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute delivery KPIs by primary seller state."""
    columns = (
        "primary_seller_state",
        "delivery_days",
        "carrier_lag_days",
        "is_late_delivery",
        "review_score",
    )
    return seller_state_kpis(OrderModel.open(spark, raw_dir).delivered(*columns))


def with_benchmarks(master: DataFrame, kpis_by_month: DataFrame) -> DataFrame:
    """Join orders of any status to their purchase month's KPIs, which are null for months with no delivered orders."""
    benchmarks = kpis_by_month.select(
        F.col("month").alias("order_purchase_month"),
        *[F.col(name).alias(f"month_{name}") for name in BENCHMARK_MEASURES],
    )
    # Safe to broadcast: four-digit years limit the table to 120,000 months.
    return lookup_join(master, F.broadcast(benchmarks), "order_purchase_month")


def dashboard_dataset(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the main dashboard dataset: every order enriched with its monthly benchmarks."""
    master = materialize(
        normalize_missing_values(OrderModel.open(spark, raw_dir).master())
    )
    return with_benchmarks(master, monthly_kpis(filter_delivered(master)))


def compute_drilldown_kpis(delivered: DataFrame) -> DataFrame:
    """Compute unrounded KPIs and exact distinct customer counts for all eight grouping sets of :data:`DIMENSIONS`.

    ``cube`` with a distinct count would shuffle every order eight times. Instead, orders are pre-aggregated and
    repartitioned by customer, so grouping set expansion and customer deduplication happen within each partition.
    """
    customer_key = "customer_unique_id"
    partial_aggs = {
        "orders": F.count("*"),
        "cents": F.sum(to_cents("order_value")),
        "late": F.sum("is_late_delivery"),
        "scores": F.sum("review_score"),
        "days": F.sum("delivery_days"),
        "timed": F.count("delivery_days"),
    }
    pre_aggregated = delivered.groupBy(customer_key, *DIMENSIONS.values()).agg(
        *[partial_aggs[name].alias(name) for name in partial_aggs]
    )
    grouping_sets = [
        subset
        for size in range(len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    per_customer = (
        pre_aggregated.repartition(customer_key)
        .select(
            customer_key,
            *partial_aggs,
            F.inline(F.array(*map(_grouping_set_key, grouping_sets))),
        )
        .filter("is_complete")
        .groupBy(customer_key, "grain", *DIMENSIONS)
        .agg(*[F.sum(name).alias(name) for name in partial_aggs])
    )
    order_count = F.sum("orders")
    revenue = F.sum("cents") / 100
    return per_customer.groupBy("grain", *DIMENSIONS).agg(
        order_count.alias("order_count"),
        F.count(customer_key).alias("customer_count"),
        revenue.alias("total_revenue"),
        (revenue / order_count).alias("avg_order_value"),
        (F.sum("late") / order_count).alias("late_delivery_rate"),
        (F.sum("scores") / order_count).alias("avg_review_score"),
        F.try_divide(F.sum("days"), F.sum("timed")).alias("avg_delivery_days"),
    )


def _grouping_set_key(subset: Sequence[str]) -> Column:
    """Build the key struct for a grouping set. ``is_complete`` is false if any dimension in ``subset`` is null."""
    dimension_values = {
        name: F.col(DIMENSIONS[name]) if name in subset else F.lit(None)
        for name in DIMENSIONS
    }
    is_complete = " AND ".join(
        ["true", *[f"{DIMENSIONS[name]} IS NOT NULL" for name in subset]]
    )
    return F.struct(
        F.lit("+".join(subset) or "total").alias("grain"),
        *[value.alias(name) for name, value in dimension_values.items()],
        F.expr(is_complete).alias("is_complete"),
    )


def kpi_drilldown_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load delivered orders and compute KPIs for every combination of the month, state and category filters."""
    columns = ("customer_unique_id", *DIMENSIONS.values(), *KPI_INPUT_COLUMNS)
    return compute_drilldown_kpis(OrderModel.open(spark, raw_dir).delivered(*columns))
