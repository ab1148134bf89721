"""Job that maintains an SCD Type 2 order history for point-in-time queries as of any extract.

Snapshots with no changes are also stored, with a null version, because a late-arriving update can turn them
into changes.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.jobs.incremental import VERSION_COLUMNS, with_null_version, order_table
from orderloom.model import OrderModel
from orderloom.runtime import materialize, scratch_scope
from orderloom.sources.exports import ExportFolder
from orderloom.sources.stored import VersionedTable
from orderloom.sources.tables import ORDERS


def _assign_versions(snapshots: DataFrame) -> DataFrame:
    """Assign ``version`` and ``valid_to`` to each snapshot that differs from the previous one.

    Each window partition has one row per extract containing the order, regardless of the number of updates.
    """
    asc_window = Window.partitionBy("order_id").orderBy(
        F.asc_nulls_first("extracted_at")
    )
    state = F.struct(*ORDERS.columns)
    changed = F.col("changed")
    flagged = snapshots.withColumn(
        "changed", ~state.eqNullSafe(F.lag(state).over(asc_window))
    )
    desc_window = Window.partitionBy("order_id").orderBy(
        F.desc_nulls_last("extracted_at")
    )
    next_change = F.min(F.when(changed, F.col("extracted_at"))).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    scd_columns = {
        "version": F.count_if(changed).over(asc_window).cast("int"),
        "valid_to": next_change,
    }
    return flagged.withColumns(
        {name: F.when(changed, value) for name, value in scd_columns.items()}
    ).drop("changed")


def initialize_history(history: VersionedTable, orders: DataFrame) -> None:
    """Initialize the history table with the loaded orders as version 1."""
    history.overwrite(
        with_null_version(orders).withColumns(
            {"version": F.lit(1), "valid_to": F.col("extracted_at")}
        )
    )


@scratch_scope()
def extend_history(history: VersionedTable, updates: DataFrame) -> None:
    """Merge loaded updates, which may be out of order, and recompute versions only for the affected orders."""
    row = F.struct(*ORDERS.columns, *VERSION_COLUMNS)
    existing = (
        history.read()
        .join(updates, "order_id", "left_semi")
        .withColumn("stored_in", history.partition)
    )
    candidates = existing.select(*updates.columns, "stored_in").unionByName(
        updates, allowMissingColumns=True
    )
    snapshots = materialize(
        candidates.groupBy("order_id", "extracted_at").agg(
            F.max_by(row, F.struct("update_id")).alias("row"),
            F.max_by(F.isnull("stored_in"), F.struct("update_id", "stored_in")).alias(
                "is_news"
            ),
            F.max("stored_in").alias("stored_in"),
        )
    )
    affected = snapshots.join(snapshots.filter("is_news"), "order_id", "left_semi")
    old_partitions = {
        month for (month,) in affected.select("stored_in").dropna().distinct().collect()
    }
    history.upsert(
        materialize(_assign_versions(affected.select("row.*"))),
        "order_id",
        old_partitions,
    )


def read_order_versions(history: VersionedTable) -> DataFrame:
    """Return one row per order version with its validity interval. Null bounds are open-ended."""
    return (
        history.read()
        .filter("version IS NOT NULL")
        .select(
            "order_id",
            "version",
            *list(ORDERS.columns)[1:],
            F.col("extracted_at").alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )


def orders_as_of(order_versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the orders as of the latest extract at or before the timezone-naive ``timestamp``."""
    as_of = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    is_effective = (F.coalesce("valid_from", as_of) <= as_of) & (
        F.col("is_current") | (F.col("valid_to") > as_of)
    )
    return order_versions.filter(is_effective).select(*ORDERS.columns)


def order_version_history(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep ``stored/order_history`` current, starting it on first use; return its :func:`versions`."""
    model = OrderModel.open(spark, raw_dir)
    history = order_table(
        spark,
        ExportFolder.for_run(spark, raw_dir, output_dir).path_of(
            "stored/order_history"
        ),
    )
    if not history.exists():
        initialize_history(history, model.loaded("orders"))
    extend_history(history, model.loaded("order_updates"))
    return read_order_versions(history)
