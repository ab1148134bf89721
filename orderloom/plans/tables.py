"""Plans that build each order model table directly from a raw data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model import OrderModel
from orderloom.model.columns import KEY_FIELDS, LIFECYCLE_FEATURES, MASTER_COLUMNS
from orderloom.model.dimensions import zip_locations
from orderloom.model.rollups import aggregate_payments
from orderloom.operators.geometric_median import geometric_medians
from orderloom.operators.profiling import compute_table_size
from orderloom.operators.ranking import top_n_rows
from orderloom.operators.reshaping import union_with_source_label
from orderloom.runtime import materialize
from orderloom.sources.exports import ExportFolder


def orders_loaded(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load orders with standard cleaning: normalize missing values, deduplicate, trim strings, parse timestamps."""
    return OrderModel.open(spark, raw_dir).loaded("orders")


def reviews_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return reviews with placeholders for missing text and a flag for those with a comment."""
    return OrderModel.open(spark, raw_dir).reviews


def geo_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one location per zip prefix, so that customer and seller joins don't fan out."""
    return zip_locations(OrderModel.open(spark, raw_dir).loaded("geolocation"))


def robust_zip_centres(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the geometric median of each zip prefix's coordinates, which is robust to outliers."""
    points = OrderModel.open(spark, raw_dir).loaded("geolocation")
    centres = geometric_medians(
        points, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    )
    return centres.toDF(
        "zip_code_prefix", "point_count", "centre_lat", "centre_lng", "mean_distance"
    )


def products_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return products with translated categories, median-imputed attributes, volume and a missing-value flag."""
    return OrderModel.open(spark, raw_dir).products


def customers_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return customers enriched with their zip prefix location, which also fills a missing city or state."""
    return OrderModel.open(spark, raw_dir).customers


def sellers_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return sellers enriched with their zip prefix location, which also fills a missing city or state."""
    return OrderModel.open(spark, raw_dir).sellers


def order_items_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the item-level fact table: order lines joined to cleaned products and geolocated sellers."""
    return OrderModel.open(spark, raw_dir).lines


def order_items_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate order lines to one row per order: counts, amounts, primary category and primary seller state."""
    return OrderModel.open(spark, raw_dir).items_per_order()


def payments_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate payments to one row per order: total paid, installments and primary payment type."""
    return aggregate_payments(OrderModel.open(spark, raw_dir).loaded("payments"))


def reviews_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate reviews to one row per order: mean score, comment flag and review timestamps."""
    return OrderModel.open(spark, raw_dir).reviews_per_order()


def order_lifecycle_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each order's calendar fields, durations, and delivered, canceled and late flags."""
    return OrderModel.open(spark, raw_dir).master(*LIFECYCLE_FEATURES)


def order_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per order with its customer, items, payments, reviews and derived features."""
    return OrderModel.open(spark, raw_dir).master()


def delivered_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return delivered orders from the master table, the input for exploration, statistics and KPIs."""
    return OrderModel.open(spark, raw_dir).delivered()


def master_csv_reload(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the master table to CSV and read it back with its declared schema, as a downstream job would."""
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    exports.write("order_master", order_master(spark, raw_dir))
    return exports.read("order_master", MASTER_COLUMNS)


def table_manifest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row per model table with its grain, size and column names."""
    model = OrderModel.open(spark, raw_dir).for_counting()
    tables = {
        "geo_lookup": (model.locations, "zip prefix"),
        "customers_clean": (model.customers, "customer id"),
        "sellers_clean": (model.sellers, "seller"),
        "products_clean": (model.products, "product"),
        "reviews_clean": (model.reviews, "review"),
        "order_items_enriched": (model.lines, "order item"),
        "order_items_rollup": (model.items_per_order(), "order"),
        "payments_rollup": (aggregate_payments(model.loaded("payments")), "order"),
        "reviews_rollup": (model.reviews_per_order(), "order"),
        "order_master": (model.master(), "order"),
    }
    return union_with_source_label(
        {
            name: compute_table_size(
                df, grain=F.lit(grain), column_names=F.lit(",".join(df.columns))
            )
            for name, (df, grain) in tables.items()
        }
    )


def preview_master(master: DataFrame, rows: int = 10) -> DataFrame:
    """Return the key fields of the orders with the smallest IDs, so that the preview is deterministic."""
    return top_n_rows(master.select(*KEY_FIELDS), rows, "order_id")


def master_preview(spark: SparkSession, raw_dir: str, rows: int = 10) -> DataFrame:
    """Run :func:`preview_master`, limiting orders before the joins to avoid building the full master table."""
    model = OrderModel.open(spark, raw_dir)
    first_orders = materialize(model.loaded("orders").orderBy("order_id").limit(rows))
    return preview_master(model.narrowed_to(first_orders).master(*KEY_FIELDS), rows)


def sample_cells(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Unpivot the first ``rows`` rows by ``key`` into typed value columns, adding the table's row and column counts."""
    value_types = {
        "text_value": "string",
        "number_value": "double",
        "time_value": "timestamp_ntz",
    }

    def build_cell_expr(name: str, data_type: str) -> str:
        target_type = data_type if data_type in value_types.values() else "double"
        casts = [
            f"CAST({name if dtype == target_type else 'NULL'} AS {dtype}) AS {alias}"
            for alias, dtype in value_types.items()
        ]
        return f"struct('{name}' AS column_name, {', '.join(casts)})"

    unpivot_expr = (
        f"inline(array({', '.join(build_cell_expr(*column) for column in df.dtypes)}))"
    )
    size_columns = {
        "row_count": df.agg(F.count("*")).scalar(),
        "column_count": F.lit(len(df.columns)),
    }
    return (
        top_n_rows(df, rows, key)
        .selectExpr("position", f"{key} AS row_id", unpivot_expr)
        .withColumns(size_columns)
    )


def clean_table_samples(spark: SparkSession, raw_dir: str, rows: int = 3) -> DataFrame:
    """Return a deterministic sample of the first rows of the six cleaned and aggregated master table inputs."""
    model = OrderModel.open(spark, raw_dir)
    tables = {
        "customers_clean": (model.customers, "customer_id"),
        "sellers_clean": (model.sellers, "seller_id"),
        "products_clean": (model.products, "product_id"),
        "order_items_rollup": (model.items_per_order(), "order_id"),
        "payments_rollup": (aggregate_payments(model.loaded("payments")), "order_id"),
        "reviews_rollup": (model.reviews_per_order(), "order_id"),
    }
    return union_with_source_label(
        {name: sample_cells(df, key, rows) for name, (df, key) in tables.items()}
    )
