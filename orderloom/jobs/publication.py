"""Job that builds the dashboard tables from the two master exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numeric import null_to_zero
from orderloom.jobs.etl import DELIVERED_EXPORT, MASTER_EXPORT
from orderloom.model import OrderModel
from orderloom.model.columns import MASTER_COLUMNS
from orderloom.model.order_model import filter_delivered
from orderloom.operators.profiling import compute_table_size
from orderloom.operators.reshaping import union_with_source_label
from orderloom.plans import kpis
from orderloom.runtime import estimate_bucket_count, materialize, scratch_scope
from orderloom.sources.exports import ExportFolder
from orderloom.sources.raw import RawFolder

DASHBOARD_EXPORT = "dashboard_dataset"
KPI_TABLES = {
    "kpi_monthly": kpis.monthly_kpis,
    "kpi_by_category": kpis.category_kpis,
    "kpi_by_state": kpis.state_kpis,
    "kpi_by_payment_type": kpis.payment_kpis,
    "kpi_by_seller_state": kpis.seller_state_kpis,
}

_KPI_COLUMNS = (
    *kpis.DIMENSIONS.values(),
    *kpis.KPI_INPUT_COLUMNS,
    "payment_type_primary",
    "payment_installments_max",
    "primary_seller_state",
    "carrier_lag_days",
)


@scratch_scope()
def publish_kpis(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Write the five KPI tables and the dashboard dataset alongside the master exports, which are not modified.

    Returns each new export's size and the number of orders it covers, computed from the written files.
    """
    exports = ExportFolder(spark, processed_dir)
    master = exports.read(MASTER_EXPORT, MASTER_COLUMNS)
    delivered = materialize(
        exports.read(DELIVERED_EXPORT, MASTER_COLUMNS).select(*_KPI_COLUMNS)
    )
    tables = exports.write_all(
        {
            name: partial(build_kpis, delivered)
            for name, build_kpis in KPI_TABLES.items()
        }
    )
    dashboard = exports.write(
        DASHBOARD_EXPORT, kpis.with_benchmarks(master, tables["kpi_monthly"])
    )

    total_orders = null_to_zero(F.sum("order_count"))
    sizes = {
        name: compute_table_size(df, orders_covered=total_orders)
        for name, df in tables.items()
    }
    return union_with_source_label(
        {
            **sizes,
            DASHBOARD_EXPORT: compute_table_size(
                dashboard, orders_covered=F.count("*")
            ),
        },
        "export_name",
    )


@scratch_scope()
def kpi_publication(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the two master tables, then run :func:`publish_kpis`."""
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    model = OrderModel.open(spark, raw_dir)
    model.materialize_shared(
        spark, estimate_bucket_count(spark, RawFolder(spark, raw_dir).total_bytes())
    )
    master = materialize(model.master())
    exports.write_all(
        {
            MASTER_EXPORT: lambda: master,
            DELIVERED_EXPORT: lambda: filter_delivered(master),
        }
    )
    return publish_kpis(spark, exports.path)
