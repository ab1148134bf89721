"""Delivery estimate analysis: review scores by delay, estimate adjustments by state, and delivery time survival."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.times import days_between
from orderloom.model import OrderModel
from orderloom.model.columns import OPEN_STATUSES
from orderloom.operators.quantiles import build_frequency_table, compute_quantiles
from orderloom.operators.ranking import aggregate_by_key
from orderloom.runtime import materialize


def review_score_by_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate review scores by days past the estimated delivery date; ``days_late`` of 0 or less is on time.

    Unlike the KPIs, this excludes unreviewed orders from the mean and reports the number of reviewed orders.
    """
    orders = OrderModel.open(spark, raw_dir).delivered(
        "estimated_delivery_gap_days", "review_score"
    )
    valid_score = F.when(F.col("review_score") > 0, F.col("review_score"))
    scores_by_delay = aggregate_by_key(
        orders.withColumn("days_late", F.ceil("estimated_delivery_gap_days")),
        "days_late",
        order_count=F.count("*"),
        reviewed_count=F.count(valid_score),
        avg_review_score=F.avg(valid_score),
        poor_review_rate=F.try_divide(
            F.count_if(valid_score <= 2), F.count(valid_score)
        ),
    )
    return scores_by_delay.orderBy("days_late")


def delivery_promise_by_state(
    spark: SparkSession, raw_dir: str, on_time_target: float = 0.95
) -> DataFrame:
    """Compute how many days each state's estimated delivery dates must shift to meet the target on-time rate.

    ``target_gap_days`` is the smallest observed gap that covers the target share of orders, so one day less
    would miss the target. A negative ``shift_days`` means that the state's estimates could be moved earlier.
    """
    gap_column = "estimated_delivery_gap_days"
    orders = (
        OrderModel.open(spark, raw_dir).delivered("customer_state", gap_column).dropna()
    )
    frequencies = materialize(
        build_frequency_table(orders, [gap_column], ["customer_state"])
    )
    gap_quantiles = compute_quantiles(
        frequencies, median=0.5, covering={"target": on_time_target}
    )
    return gap_quantiles.selectExpr(
        "customer_state",
        "value_count AS order_count",
        "median AS median_gap_days",
        "target AS target_gap_days",
        "ceil(target) AS shift_days",
    )


def delivery_time_survival(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of orders delivered within each number of days.

    Using only delivered orders understates delivery times in recent months, whose slow orders are still in
    transit. Open orders are therefore included, right-censored at the latest purchase timestamp in the data.
    """
    purchase_column = "order_purchase_timestamp"
    master = OrderModel.open(spark, raw_dir).master(
        "order_status", purchase_column, "is_delivered", "delivery_days"
    )
    orders = materialize(master.drop("order_id"))
    duration = F.when(F.col("is_delivered") == 1, F.col("delivery_days")).when(
        F.col("order_status").isin(*OPEN_STATUSES),
        days_between(purchase_column, "as_of"),
    )
    durations = orders.withColumn(
        "as_of", orders.agg(F.max(purchase_column)).scalar()
    ).withColumn("day", F.ceil(duration))
    daily_counts = aggregate_by_key(
        durations.filter("day >= 0"),
        "day",
        ended=F.count("*"),
        received=F.sum("is_delivered"),
    )

    # The unpartitioned windows only process one row per day.
    at_risk = daily_counts.withColumn(
        "waiting", F.sum("ended").over(Window.orderBy(F.desc("day")))
    )
    survival_probability = F.product(1 - F.col("received") / F.col("waiting")).over(
        Window.orderBy("day")
    )
    return at_risk.select(
        "day", "waiting", "received", (1 - survival_probability).alias("received_share")
    )
