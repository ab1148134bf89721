"""ETL job that transforms the nine raw tables into seven cleaned and joined exports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numeric import null_to_zero
from orderloom.jobs.summary import (
    export_size,
    input_figures,
    read_summary,
    write_summary,
)
from orderloom.model import OrderModel
from orderloom.model.order_model import filter_delivered
from orderloom.operators.profiling import row_null_count, compute_table_size
from orderloom.operators.reshaping import union_with_source_label
from orderloom.runtime import (
    estimate_bucket_count,
    materialize,
    run_concurrently,
    scratch_scope,
)
from orderloom.sources.exports import ExportFolder
from orderloom.sources.raw import RawFolder

MASTER_EXPORT = "order_master"
DELIVERED_EXPORT = "delivered_orders"
ORDER_ITEMS_EXPORT = "order_items_enriched"

# Maps each export name to a function that builds it from the model and the order master.
EXPORTS: dict[str, Callable[[OrderModel, DataFrame], DataFrame]] = {
    MASTER_EXPORT: lambda model, master: master,
    DELIVERED_EXPORT: lambda model, master: filter_delivered(master),
    ORDER_ITEMS_EXPORT: lambda model, master: model.lines,
    "customers_clean": lambda model, master: model.customers,
    "sellers_clean": lambda model, master: model.sellers,
    "products_clean": lambda model, master: model.products,
    "geo_lookup": lambda model, master: model.locations,
}


@scratch_scope()
def order_etl_job(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven exports, then the run summary, and return sizes and null counts from the written files.

    Nothing is written if an input is missing. Rerunning overwrites every export, even after an interrupted run.
    """
    raw = RawFolder(spark, raw_dir)
    raw.require()
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    model = OrderModel.open(spark, raw_dir, trust_keys=False)
    model.materialize_shared(spark, estimate_bucket_count(spark, raw.total_bytes()))

    def write_export(
        name: str, master: DataFrame | None = None
    ) -> tuple[dict, DataFrame]:
        """Write an export and return its size and a lazy DataFrame that profiles the written files."""
        df = EXPORTS[name](model, master)
        exports.write(name, df)
        written_df = exports.read(name, dict.fromkeys(df.columns, "string"))
        return export_size(df), compute_table_size(
            written_df, missing_cells=null_to_zero(F.sum(row_null_count(written_df)))
        )

    def write_masters() -> dict[str, tuple]:
        master = materialize(model.master())
        return run_concurrently(
            spark,
            {
                name: partial(write_export, name, master)
                for name in (MASTER_EXPORT, DELIVERED_EXPORT)
            },
        )

    tasks = {
        name: partial(write_export, name)
        for name in EXPORTS
        if name not in (MASTER_EXPORT, DELIVERED_EXPORT)
    }
    results = run_concurrently(
        spark,
        {
            "masters": write_masters,
            "inputs": partial(input_figures, spark, model),
            **tasks,
        },
    )
    sizes, profiles = zip(
        *((results | results["masters"])[name] for name in EXPORTS), strict=True
    )
    write_summary(exports, results["inputs"], dict(zip(EXPORTS, sizes, strict=True)))
    return union_with_source_label(
        dict(zip(EXPORTS, profiles, strict=True)), "export_name"
    )


def etl_run_summary(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry-run the ETL: write the run summary without any exports and return its metrics."""
    RawFolder(spark, raw_dir).require()
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    model = OrderModel.open(spark, raw_dir).for_counting()
    master = model.master()
    count_tasks = {
        name: partial(export_size, build_export(model, master))
        for name, build_export in EXPORTS.items()
    }
    write_summary(
        exports, input_figures(spark, model), run_concurrently(spark, count_tasks)
    )
    return read_summary(exports)
