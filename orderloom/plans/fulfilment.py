"""Daily order backlog by fulfilment stage and root-cause analysis of late deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.numeric import to_cents
from orderloom.functions.times import SECONDS_PER_DAY, seconds_between
from orderloom.model import OrderModel
from orderloom.model.columns import OPEN_STATUSES
from orderloom.operators.joins import lookup_join
from orderloom.operators.quantiles import build_frequency_table, compute_quantiles
from orderloom.runtime import materialize
from orderloom.sources.tables import ORDER_TIMESTAMP_COLUMNS

_PURCHASED, _APPROVED, _HANDED_OVER, _RECEIVED, _PROMISED = ORDER_TIMESTAMP_COLUMNS
_FULFILMENT_STEPS = {
    "approval": (_PURCHASED, _APPROVED),
    "handover": (_APPROVED, _HANDED_OVER),
    "transit": (_HANDED_OVER, _RECEIVED),
}
_ROUTE_COLUMNS = ["primary_seller_state", "customer_state"]


def _clamp_to_date_range(
    timestamp_col: str, start_date: Column, end_date: Column
) -> Column:
    """Cast a timestamp to a date and clamp it to the given range. A null timestamp maps to ``end_date``."""
    return F.greatest(start_date, F.least(F.col(timestamp_col).cast("date"), end_date))


def compute_daily_backlog(master: DataFrame) -> DataFrame:
    """Compute the end-of-day order backlog per date, customer state and stage.

    A delivered order counts through the day before delivery; an open order counts through the dataset's latest
    purchase date. Instead of exploding each order into one row per day, stage entries and exits become deltas
    in a running sum, so each window partition holds at most one row per date.
    """
    open_end_date = F.date_add(master.agg(F.max(_PURCHASED).cast("date")).scalar(), 1)
    status = F.col("order_status")
    start = F.col(_PURCHASED).cast("date")
    end = F.col("end")
    end_expr = F.when(status == "delivered", F.col(_RECEIVED).cast("date")).when(
        status.isin(*OPEN_STATUSES), open_end_date
    )
    orders = master.withColumn("end", end_expr).filter(start < end)

    handover_date = _clamp_to_date_range(_HANDED_OVER, start, end)
    approval_date = _clamp_to_date_range(_APPROVED, start, handover_date)
    stage_intervals = F.stack(
        F.lit(3),
        *(F.lit("awaiting_approval"), start, approval_date),
        *(F.lit("with_seller"), approval_date, handover_date),
        *(F.lit("in_transit"), handover_date, end),
    ).alias("stage", "enters", "leaves")
    order_stages = orders.select(
        "customer_state",
        _PROMISED,
        to_cents("order_value").alias("cents"),
        stage_intervals,
    )
    order_stages = order_stages.filter("enters < leaves").withColumn(
        "due", _clamp_to_date_range(_PROMISED, F.col("enters"), F.col("leaves"))
    )
    deltas = order_stages.selectExpr(
        "customer_state",
        "stage",
        "stack(3, enters, 1, 0, cents, due, 0, 1, 0L, leaves, -1, -1, -cents) AS (day, orders, overdue, cents)",
    )

    running_window = Window.partitionBy("customer_state", "stage").orderBy("day")
    running_totals = deltas.groupBy("customer_state", "stage", "day").agg(
        F.sum(F.sum("orders")).over(running_window).alias("order_count"),
        F.sum(F.sum("overdue")).over(running_window).alias("overdue_count"),
        (F.sum(F.sum("cents")).over(running_window) / 100).alias("backlog_value"),
        F.date_sub(F.lead("day").over(running_window), 1).alias("through"),
    )
    dates = F.explode(F.sequence(F.unix_date("day"), F.unix_date("through"))).alias(
        "backlog_date"
    )
    daily = (
        running_totals.filter("order_count > 0")
        .select(dates, "*")
        .drop("day", "through")
    )
    return daily.withColumn("backlog_date", F.date_from_unix_date("backlog_date"))


def open_order_backlog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load orders and compute the daily backlog count, value and overdue count by state and stage."""
    master = OrderModel.open(spark, raw_dir).master(
        "order_status", *ORDER_TIMESTAMP_COLUMNS, "customer_state", "order_value"
    )
    return compute_daily_backlog(master)


def _median_step_durations(
    benchmark_orders: DataFrame, group_cols: list[str]
) -> DataFrame:
    medians = compute_quantiles(
        build_frequency_table(benchmark_orders, list(_FULFILMENT_STEPS), group_cols),
        median=0.5,
    )
    step_medians = [
        F.max(F.when(F.col("column_name") == step, F.col("median"))).alias(step)
        for step in _FULFILMENT_STEPS
    ]
    return medians.groupBy(*group_cols).agg(
        F.struct(*step_medians).alias("norm"), F.max("value_count").alias("benchmarks")
    )


def late_delivery_causes(
    spark: SparkSession, raw_dir: str, min_benchmarks: int = 30
) -> DataFrame:
    """Attribute each late order to the step that most exceeded its on-time median, with the excess in days.

    Medians are per route, falling back to global medians for routes with fewer than ``min_benchmarks`` on-time orders.
    The cause is ``promise`` if no step exceeded its median, and ``unknown`` if any duration is missing or negative.
    """
    gap_col = "estimated_delivery_gap_days"
    delivered = OrderModel.open(spark, raw_dir).delivered(
        *_ROUTE_COLUMNS, *ORDER_TIMESTAMP_COLUMNS, "is_late_delivery", gap_col
    )
    # Durations are whole seconds and their medians are multiples of 0.5, so comparisons are exact.
    durations = delivered.withColumns(
        {step: seconds_between(*bounds) for step, bounds in _FULFILMENT_STEPS.items()}
    ).drop(*ORDER_TIMESTAMP_COLUMNS)
    orders = materialize(durations)
    has_valid_durations = F.expr(
        " AND ".join(f"{step} >= 0" for step in _FULFILMENT_STEPS)
    )
    benchmark_orders = orders.filter(
        has_valid_durations & (F.col("is_late_delivery") == 0)
    )
    route_medians = _median_step_durations(benchmark_orders, _ROUTE_COLUMNS).filter(
        F.col("benchmarks") >= min_benchmarks
    )
    late_orders = lookup_join(
        orders.filter("is_late_delivery = 1"), route_medians, _ROUTE_COLUMNS
    )
    late_orders = late_orders.withColumn(
        "norm",
        F.coalesce(
            "norm", _median_step_durations(benchmark_orders, []).select("norm").scalar()
        ),
    )

    excess_by_step = {
        step: F.col(step) - F.col("norm")[step] for step in _FULFILMENT_STEPS
    }
    max_excess = F.when(has_valid_durations, F.greatest(*excess_by_step.values()))
    bottleneck_step = F.coalesce(
        *[F.when(excess == max_excess, step) for step, excess in excess_by_step.items()]
    )
    return late_orders.select(
        "order_id",
        *_ROUTE_COLUMNS,
        F.col(gap_col).alias("days_late"),
        F.when(max_excess > 0, bottleneck_step)
        .when(max_excess <= 0, "promise")
        .otherwise("unknown")
        .alias("cause"),
        F.when(max_excess > 0, max_excess / SECONDS_PER_DAY).alias("excess_days"),
    )
