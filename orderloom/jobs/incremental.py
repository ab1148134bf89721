"""Jobs that merge incremental order extracts into stored tables, rewriting only affected purchase-month partitions.

Each stored order has the ``update_id`` and ``extracted_at`` of its latest update. Comparing against these makes
merges idempotent and independent of arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.times import month_label
from orderloom.model import OrderModel
from orderloom.model.dimensions import zip_locations
from orderloom.model.order_model import filter_delivered
from orderloom.operators.ranking import aggregate_by_key
from orderloom.plans.kpis import monthly_kpis
from orderloom.runtime import materialize, scratch_scope
from orderloom.sources.exports import ExportFolder
from orderloom.sources.stored import VersionedTable
from orderloom.sources.tables import ORDER_UPDATES, ORDERS

VERSION_COLUMNS = ("update_id", "extracted_at")

_INITIAL_MONTHS_KEY = "starting_months"


def order_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a versioned orders table partitioned by purchase month."""
    return VersionedTable(spark, path, month_label(F.col("order_purchase_timestamp")))


def with_null_version(orders: DataFrame) -> DataFrame:
    """Add null version columns to initial-load rows so that any update supersedes them."""
    return orders.withColumns(
        {
            name: F.lit(None).cast(ORDER_UPDATES.columns[name])
            for name in VERSION_COLUMNS
        }
    )


def get_pending_updates(updates: DataFrame, table: VersionedTable) -> DataFrame:
    """Return each order's latest update, by ``extracted_at`` then ``update_id``, if it is newer than any stored row.

    This is the merge's only scan of the stored keys, so it also records each order's current partition
    (``stored_in``) and whether this is its first update (``is_first_update``).
    """
    version = F.struct("extracted_at", "update_id")
    row = F.struct(*ORDERS.columns, *VERSION_COLUMNS)
    latest_updates = updates.groupBy("order_id").agg(
        F.max_by(row, version).alias("row"), F.max(version).alias("new")
    )
    existing = table.read().select(
        "order_id", version.alias("old"), table.partition.alias("stored_in")
    )
    is_first_update = F.isnull("old.update_id")
    pending = latest_updates.join(existing, "order_id", "left").filter(
        is_first_update | (F.col("new") > F.col("old"))
    )
    return materialize(
        pending.select("row.*", "stored_in", is_first_update.alias("is_first_update"))
    )


def _upsert_orders(table: VersionedTable, pending: DataFrame, rows: DataFrame) -> None:
    """Upsert the pending orders' new rows and record their initial purchase months in the table metadata."""
    old_partitions = dict(
        aggregate_by_key(
            pending, "stored_in", is_start=F.max("is_first_update")
        ).collect()
    )
    initial_months = {
        *table.latest().notes.get(_INITIAL_MONTHS_KEY, []),
        *(month for month in old_partitions if old_partitions[month]),
    }
    table.upsert(
        rows,
        "order_id",
        old_partitions,
        notes={_INITIAL_MONTHS_KEY: sorted(initial_months)},
    )


@scratch_scope()
def merge_orders(table: VersionedTable, updates: DataFrame) -> None:
    """Upsert pending updates, replacing the entire row for existing orders and inserting new orders."""
    pending = get_pending_updates(updates, table)
    _upsert_orders(table, pending, pending.select(*ORDERS.columns, *VERSION_COLUMNS))


def orders_upsert(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each order's latest state into ``stored/orders``, creating the table if needed, and return it."""
    model = OrderModel.open(spark, raw_dir)
    table = order_table(
        spark, ExportFolder.for_run(spark, raw_dir, output_dir).path_of("stored/orders")
    )
    if not table.exists():
        table.overwrite(with_null_version(model.loaded("orders")))
    merge_orders(table, model.loaded("order_updates"))
    return table.read()


def merge_master(master: VersionedTable, updates: DataFrame, model: OrderModel) -> None:
    """Rebuild and upsert master rows only for orders with a pending update."""
    pending = get_pending_updates(updates, master)
    if not pending.isEmpty():
        rebuilt = model.narrowed_to(pending.select(*ORDERS.columns)).master()
        _upsert_orders(
            master,
            pending,
            materialize(
                rebuilt.join(pending.select("order_id", *VERSION_COLUMNS), "order_id")
            ),
        )


def refresh_monthly_kpis(kpi_table: VersionedTable, master: VersionedTable) -> None:
    """Recompute KPIs for months whose master partition has changed since the last refresh.

    The KPI table's metadata records which master partition directories it was computed from, so the next call
    detects and recovers from an interruption after the master update.
    """
    version = master.latest()
    current_dirs = version.folders
    processed_dirs = kpi_table.latest().notes
    stale_months = [
        month
        for month in {*current_dirs, *processed_dirs}
        if current_dirs.get(month) != processed_dirs.get(month)
    ]
    if not kpi_table.exists():
        rows = monthly_kpis(filter_delivered(master.read())).withColumn(
            "refreshed", F.lit(False)
        )
    elif stale_months:
        orders = master.read(stale_months)
        updated_months = [
            *version.notes.get(_INITIAL_MONTHS_KEY, []),
            *master.partitions_of(orders.dropna(subset="update_id")),
        ]
        recomputed = monthly_kpis(filter_delivered(orders)).withColumn(
            "refreshed", F.col("month").isin(updated_months)
        )
        rows = (
            kpi_table.read()
            .filter(~F.col("month").isin(stale_months))
            .unionByName(recomputed)
        )
    else:
        return
    kpi_table.overwrite(rows, notes=current_dirs)


@scratch_scope()
def kpi_incremental_refresh(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep ``stored/order_master`` and ``stored/kpi_monthly`` current under order updates; return the KPIs.

    Both are started from the source tables on first use, along with ``stored/geo_lookup``, which spares later
    runs the map points. ``refreshed`` marks the months in which an updated order started or now lies.
    """
    model = OrderModel.open(spark, raw_dir)
    output = ExportFolder.for_run(spark, raw_dir, output_dir)
    master = order_table(spark, output.path_of("stored/order_master"))
    kpi_table = VersionedTable(spark, output.path_of("stored/kpi_monthly"))
    locations = VersionedTable(spark, output.path_of("stored/geo_lookup"))
    if not locations.exists():
        locations.overwrite(zip_locations(model.loaded("geolocation")))
    model.locations = locations.read()
    if not master.exists():
        master.overwrite(with_null_version(model.master()))
    refresh_monthly_kpis(kpi_table, master)
    merge_master(master, model.loaded("order_updates"), model)
    refresh_monthly_kpis(kpi_table, master)
    return kpi_table.read().orderBy("month")
