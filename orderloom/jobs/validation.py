"""Cleaning-metrics and join-validation jobs that verify an ETL run from its written exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numeric import stable_mean
from orderloom.jobs.etl import (
    DELIVERED_EXPORT,
    ORDER_ITEMS_EXPORT,
    MASTER_EXPORT,
    order_etl_job,
)
from orderloom.jobs.reports import ReportSet
from orderloom.model import OrderModel
from orderloom.model.columns import KEY_FIELDS, LINE_COLUMNS, MASTER_COLUMNS
from orderloom.operators.cleaning import normalize_missing_values, round_doubles
from orderloom.operators.profiling import (
    check_key_uniqueness,
    count_missing_values,
    compute_table_size,
)
from orderloom.operators.ranking import aggregate_by_key
from orderloom.operators.reshaping import unpivot_columns, union_with_source_label
from orderloom.plans.kpis import KPI_DIGITS
from orderloom.plans.tables import preview_master
from orderloom.runtime import materialize, scratch_scope
from orderloom.sources.exports import ExportFolder

_HEADLINE_INPUTS = (
    "is_late_delivery",
    "review_score",
    "review_has_comment",
    "contains_missing_product_metadata",
)


def headline_metrics(masters: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate the master and delivered exports into one row of delivery, review and data quality metrics."""
    combined_df = union_with_source_label(
        {name: df.select(*_HEADLINE_INPUTS) for name, df in masters.items()}, "export"
    )
    in_master = F.col("export") == MASTER_EXPORT
    in_delivered = F.col("export") == DELIVERED_EXPORT
    metrics_df = combined_df.agg(
        F.count_if(in_master).alias("order_count"),
        F.count_if(in_delivered).alias("delivered_count"),
        F.try_divide(F.count_if(in_delivered), F.count_if(in_master)).alias(
            "delivered_share"
        ),
        F.avg(F.when(in_delivered, F.col("is_late_delivery"))).alias(
            "late_delivery_rate_delivered"
        ),
        stable_mean(F.when(in_delivered, F.col("review_score"))).alias(
            "avg_review_score_delivered"
        ),
        F.count_if(in_master & (F.col("review_has_comment") == 1)).alias(
            "orders_with_review_comments"
        ),
        F.count_if(in_master & (F.col("contains_missing_product_metadata") == 1)).alias(
            "orders_with_missing_product_metadata"
        ),
    )
    return round_doubles(metrics_df, KPI_DIGITS)


def orders_by_status(masters: Mapping[str, DataFrame]) -> DataFrame:
    """Count exported orders by non-null status, sorted by descending count."""
    status_counts_df = aggregate_by_key(
        normalize_missing_values(masters[MASTER_EXPORT]),
        "order_status",
        order_count=F.count("*"),
    )
    return status_counts_df.orderBy(F.desc("order_count"), "order_status")


def grain_and_gaps(exports: ExportFolder) -> DataFrame:
    """Return grain and completeness metrics as ``dataset, metric, value`` rows.

    Covers the sizes of both fact tables, plus duplicate order IDs and null key fields in the master table.
    """
    master_df = materialize(
        exports.read_verbatim(MASTER_EXPORT, MASTER_COLUMNS).select(*KEY_FIELDS)
    )
    order_items_df = exports.read_verbatim(ORDER_ITEMS_EXPORT, LINE_COLUMNS)
    size_metrics = {
        "rows": F.col("row_count"),
        "columns": F.col("column_count").cast("bigint"),
    }
    key_metrics = {
        "unique_order_ids": F.col("unique_keys"),
        "duplicate_order_ids": F.col("duplicate_keys"),
    }
    grain_df = check_key_uniqueness(master_df, "order_id").withColumn(
        "column_count", F.lit(len(MASTER_COLUMNS))
    )
    missing_counts_df = count_missing_values(master_df, KEY_FIELDS).select(
        F.concat(F.lit("missing_"), "column_name").alias("metric"),
        F.col("missing_count").alias("value"),
    )
    metrics_by_dataset = {
        MASTER_EXPORT: unpivot_columns(
            grain_df, size_metrics | key_metrics, into=("metric", "value")
        ).unionByName(missing_counts_df),
        ORDER_ITEMS_EXPORT: unpivot_columns(
            compute_table_size(order_items_df), size_metrics, into=("metric", "value")
        ),
    }
    return union_with_source_label(metrics_by_dataset, "dataset")


CLEANING_REPORTS = ReportSet(
    "reports/cleaning",
    {
        "metrics": headline_metrics,
        "orders_by_status": orders_by_status,
        "master_preview": lambda masters: preview_master(masters[MASTER_EXPORT]),
    },
)
VALIDATION_REPORTS = ReportSet("reports/validation", {"grain_and_gaps": grain_and_gaps})


@scratch_scope()
def cleaning_run_metrics(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ETL, write cleaning reports from its master and delivered exports, and return the headline metrics."""
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    order_etl_job(spark, raw_dir, exports.path)
    report_columns = dict.fromkeys([*KEY_FIELDS, *_HEADLINE_INPUTS, "order_status"])
    master_df = materialize(
        exports.read_verbatim(MASTER_EXPORT, MASTER_COLUMNS).select(*report_columns)
    )
    return CLEANING_REPORTS.write(
        {
            MASTER_EXPORT: master_df,
            DELIVERED_EXPORT: exports.read(DELIVERED_EXPORT, MASTER_COLUMNS),
        },
        exports,
    )["metrics"]


@scratch_scope()
def validate_exports(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Write the :func:`grain_and_gaps` report for an export folder. Grain violations are reported, never fixed."""
    exports = ExportFolder(spark, processed_dir)
    return VALIDATION_REPORTS.write(exports, exports)["grain_and_gaps"]


@scratch_scope()
def join_validation(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the master and order item tables, then run :func:`validate_exports` on them."""
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    model = OrderModel.open(spark, raw_dir, trust_keys=False)
    order_items_df = model.lines
    exports.write_all(
        {MASTER_EXPORT: model.master, ORDER_ITEMS_EXPORT: lambda: order_items_df}
    )
    return validate_exports(spark, exports.path)
