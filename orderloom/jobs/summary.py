"""JSON summary of an ETL run's inputs and outputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model import OrderModel
from orderloom.operators.profiling import compute_table_size
from orderloom.runtime import run_concurrently, create_small_dataframe
from orderloom.sources import files
from orderloom.sources.exports import ExportFolder
from orderloom.sources.tables import SOURCE_NAMES

SUMMARY_FILE = "etl_summary.json"
MISSING_STATUS = "(missing)"

# Null counts reported in the summary, as {table name: {metric name: column}}.
MISSING_VALUE_METRICS = {
    "orders": {
        "orders_missing_delivery_date": "order_delivered_customer_date",
        "orders_missing_carrier_date": "order_delivered_carrier_date",
        "orders_missing_approval_date": "order_approved_at",
    },
    "reviews": {"reviews_missing_comment_message": "review_comment_message"},
    "products": {"products_missing_category_name": "product_category_name"},
}

_GUIDANCE = {
    "export_grain": {
        "order_master": "one row per order",
        "order_items_enriched": "one row per order item",
    },
    "recommended_for_analysis": "delivered_orders",
    "recommended_for_dashboards": "order_master",
}
_METRIC_SCHEMA = "section string, name string, metric string, value bigint"
_SIZE_SECTIONS = ("raw_tables", "processed_outputs")
_COUNT_SECTIONS = ("data_quality", "order_status_distribution")


def input_figures(spark: SparkSession, model: OrderModel) -> dict[str, dict]:
    """Compute the summary's input metrics: source table sizes, null counts and the order status distribution."""

    def profile_table(name: str) -> dict[str, int]:
        null_counts = {
            metric: F.count_if(F.isnull(column))
            for metric, column in MISSING_VALUE_METRICS.get(name, {}).items()
        }
        return (
            compute_table_size(model.without_free_text(name), **null_counts)
            .first()
            .asDict()
        )

    status_counts_df = (
        model.loaded("orders")
        .groupBy(F.coalesce("order_status", F.lit(MISSING_STATUS)))
        .count()
    )
    actions = {name: partial(profile_table, name) for name in SOURCE_NAMES}
    results = run_concurrently(spark, {**actions, "statuses": status_counts_df.collect})
    return {
        "raw_tables": {
            name: {
                "rows": results[name]["row_count"],
                "columns": results[name]["column_count"],
            }
            for name in SOURCE_NAMES
        },
        "data_quality": {
            metric: results[name][metric]
            for name, metrics in MISSING_VALUE_METRICS.items()
            for metric in metrics
        },
        "order_status_distribution": dict(sorted(results["statuses"])),
    }


def export_size(table: DataFrame) -> dict[str, int]:
    """Return an export's row and column counts for the summary."""
    return {"rows": table.count(), "columns": len(table.columns)}


def write_summary(
    exports: ExportFolder, input_metrics: dict[str, dict], export_sizes: dict[str, dict]
) -> None:
    """Write the :func:`input_figures` and :func:`export_size` results as JSON, with guidance on which export to use."""
    files.write_json(
        exports.spark,
        exports.path_of(SUMMARY_FILE),
        input_metrics | {"processed_outputs": export_sizes} | _GUIDANCE,
    )


def read_summary(exports: ExportFolder) -> DataFrame:
    """Read a saved summary's metrics as ``section, name, metric, value`` rows."""
    summary = files.read_json(exports.spark, exports.path_of(SUMMARY_FILE))
    rows = [
        (section, name, metric, value)
        for section in (*_SIZE_SECTIONS, *_COUNT_SECTIONS)
        for name, entry in summary[section].items()
        for metric, value in (
            entry if section in _SIZE_SECTIONS else {"count": entry}
        ).items()
    ]
    return create_small_dataframe(exports.spark, rows, _METRIC_SCHEMA)
