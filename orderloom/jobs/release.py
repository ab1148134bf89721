"""Release job that validates orders against the data dictionary and publishes only the valid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.jobs.etl import MASTER_EXPORT
from orderloom.model import OrderModel
from orderloom.model.columns import MASTER_COLUMNS, ORDER_STATUSES, PAYMENT_TYPES
from orderloom.operators.reshaping import unpivot_columns, union_with_source_label
from orderloom.runtime import materialize, scratch_scope
from orderloom.sources.exports import ExportFolder

RELEASED_EXPORT = "released_orders"
QUARANTINED_EXPORT = "quarantined_orders"
FAILURES_EXPORT = "reports/release/failures_by_column"

_REQUIRED_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "zip_code_prefix",
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
)
_STATE_COLUMNS = ("customer_state", "geolocation_state", "primary_seller_state")


def build_validation_rules() -> dict[str, Column]:
    """Map each validated column to the condition it must satisfy. A condition that evaluates to null passes."""
    return {
        **{name: F.isnotnull(name) for name in _REQUIRED_COLUMNS},
        **{name: F.col(name).rlike(r"\A[A-Z]{2}\z") for name in _STATE_COLUMNS},
        "order_status": F.col("order_status").isin(*ORDER_STATUSES),
        "payment_type_primary": F.col("payment_type_primary").isin(*PAYMENT_TYPES),
        "review_score": (F.col("review_score") == 0)
        | F.col("review_score").between(1, 5),
    }


@scratch_scope()
def release_export(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Split the master export into released and quarantined orders, and report failure counts per column.

    Invalid rows are not corrected. Returns each order's ``outcome``, ``failed_columns`` and ``order_value``,
    read back from the written tables.
    """
    exports = ExportFolder(spark, processed_dir)
    rules = build_validation_rules()
    failed_columns = F.concat_ws(
        ",", *[F.when(~rules[name], name) for name in sorted(rules)]
    )
    validated_df = materialize(
        exports.read(MASTER_EXPORT, MASTER_COLUMNS).withColumn(
            "failed_columns", failed_columns
        )
    )
    failure_counts_df = validated_df.agg(
        *[F.count_if(~rule).alias(name) for name, rule in rules.items()]
    )
    outputs = exports.write_all(
        {
            RELEASED_EXPORT: lambda: validated_df.filter("failed_columns = ''").drop(
                "failed_columns"
            ),
            QUARANTINED_EXPORT: lambda: validated_df.filter("failed_columns != ''"),
            FAILURES_EXPORT: lambda: unpivot_columns(
                failure_counts_df,
                failure_counts_df.columns,
                into=("column_name", "failing_orders"),
            ),
        }
    )
    released_df = outputs[RELEASED_EXPORT].withColumn(
        "failed_columns", F.lit(None).cast("string")
    )
    outcomes_df = union_with_source_label(
        {"released": released_df, "quarantined": outputs[QUARANTINED_EXPORT]}, "outcome"
    )
    return outcomes_df.select("order_id", "outcome", "failed_columns", "order_value")


@scratch_scope()
def master_quality_gate(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the master table, then run :func:`release_export` on it."""
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    exports.write(MASTER_EXPORT, OrderModel.open(spark, raw_dir).master())
    return release_export(spark, exports.path)
