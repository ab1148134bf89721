"""Data quality checks on the raw tables and on the effects of cleaning and joining them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numeric import null_to_zero, parse_number
from orderloom.functions.text import strip
from orderloom.functions.times import parse_time
from orderloom.model import OrderModel
from orderloom.operators.cleaning import round_doubles, trim_string_columns
from orderloom.operators.profiling import (
    compute_key_coverage,
    check_key_uniqueness,
    count_missing_values,
    profile_table,
)
from orderloom.operators.ranking import aggregate_by_key
from orderloom.operators.reshaping import (
    unpivot_columns,
    union_with_source_label,
    union_all,
)
from orderloom.operators.sketches import estimate_cardinalities, estimate_hot_keys
from orderloom.runtime import materialize, create_small_dataframe
from orderloom.sources.exports import ExportFolder
from orderloom.sources.raw import RawFolder
from orderloom.sources.tables import (
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_ATTRIBUTES,
    REVIEWS,
    SOURCE_NAMES,
)

# Tables where missing values are meaningful: unfinished orders, reviews without text, incomplete product listings.
TABLES_WITH_MISSING_VALUES = ("orders", "reviews", "products")

# Joins in the order model, as (left table, left key, right table, right key).
MODEL_JOINS = (
    ("products", "product_category_name", "translation", "product_category_name"),
    (
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("orders", "order_id", "order_items", "order_id"),
    ("orders", "order_id", "payments", "order_id"),
    ("orders", "order_id", "reviews", "order_id"),
)

# Join key columns that can contain many rows per value.
NON_UNIQUE_JOIN_KEYS = {
    "geolocation": ["geolocation_zip_code_prefix"],
    "customers": ["customer_zip_code_prefix"],
    "order_items": ["order_id", "product_id", "seller_id"],
    "payments": ["order_id"],
}

# String columns parsed during cleaning, as table -> (columns, parser, row ID columns).
COERCIONS = {
    "orders": (ORDERS.times, parse_time, ["order_id"]),
    "order_items": (ORDER_ITEMS.times, parse_time, ["order_id", "order_item_id"]),
    "reviews": (REVIEWS.times, parse_time, ["review_id"]),
    "products": (
        PRODUCT_ATTRIBUTES,
        lambda name: parse_number(F.col(name)),
        ["product_id"],
    ),
}


def profile_tables(raw: RawFolder, names: Iterable[str] = SOURCE_NAMES) -> DataFrame:
    """Profile each raw table's size, columns, missing values and duplicate rows, largest table first."""
    profiles = union_with_source_label(
        {name: profile_table(raw.scan(name)) for name in names}
    )
    return profiles.orderBy(F.desc("row_count"), "table_name")


def columns_with_gaps(
    raw: RawFolder, names: Iterable[str] = TABLES_WITH_MISSING_VALUES
) -> DataFrame:
    """Return the count and percentage of missing values for each raw column that has any."""
    missing_counts = union_with_source_label(
        {name: count_missing_values(raw.scan(name)) for name in names}
    )
    incomplete_columns = round_doubles(
        missing_counts.filter(F.col("missing_count") > 0), 2
    )
    return incomplete_columns.orderBy(
        "table_name", F.desc("missing_count"), "column_name"
    )


def audit_statuses(raw: RawFolder) -> DataFrame:
    """Count raw order rows and missing delivery dates for each raw status value."""
    status_counts = aggregate_by_key(
        raw.scan("orders"),
        "order_status",
        order_count=F.count("*"),
        missing_delivery_count=F.count_if(F.isnull("order_delivered_customer_date")),
    )
    return status_counts.orderBy(F.desc("order_count"), "order_status")


def status_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report missing delivery dates by order status."""
    return audit_statuses(RawFolder(spark, raw_dir))


def measure_fan_out(raw: RawFolder) -> DataFrame:
    """Return one row with distinct order ID counts for four raw tables and the max items and payments per order."""
    names = ("orders", "order_items", "payments", "reviews")
    ids = union_with_source_label(
        {name: raw.scan(name).select("order_id") for name in names}
    )
    counts = aggregate_by_key(
        ids,
        "order_id",
        **{name: F.sum(F.when(ids.table_name == name, 1)) for name in names},
    )
    return counts.agg(
        *[F.count(name).alias(f"{name}_unique_order_id") for name in names],
        F.max("order_items").alias("max_items_per_order"),
        F.max("payments").alias("max_payments_per_order"),
    )


def join_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report the fan-out risk of joining items, payments and reviews to orders without aggregating them first."""
    return measure_fan_out(RawFolder(spark, raw_dir))


def key_grain_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check whether the first column of each loaded table is a unique key."""
    model = OrderModel.open(spark, raw_dir, trust_keys=False)

    def check_grain(df: DataFrame) -> DataFrame:
        key = df.columns[0]
        return check_key_uniqueness(df, key).select(F.lit(key).alias("key_column"), "*")

    return union_with_source_label(
        {name: check_grain(model.loaded(name)) for name in SOURCE_NAMES}
    )


def join_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report unmatched left rows and unreferenced right keys for each join in the order model."""
    model = OrderModel.open(spark, raw_dir)
    raw = RawFolder(spark, raw_dir)
    # Only the right side's distinct keys are used, so it doesn't need to be deduplicated first.
    return union_all(
        compute_key_coverage(
            model.loaded(left),
            left_key,
            trim_string_columns(raw.scan(right).select(right_key)),
            right_key,
        ).select(
            F.lit(left).alias("left_table"), F.lit(right).alias("right_table"), "*"
        )
        for left, left_key, right, right_key in MODEL_JOINS
    )


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return orders whose payments differ from their item and freight total by a cent or more, with the reason."""
    output_columns = (
        "order_status",
        "order_value",
        "payment_records",
        "payment_value_total",
        "payment_gap_value",
    )
    orders = OrderModel.open(spark, raw_dir).master(*output_columns, "item_count")
    finding = (
        F.when(F.isnull("payment_records"), "no_payment")
        .when(F.isnull("item_count"), "no_items")
        .when(F.col("payment_gap_value") > 0, "overpaid")
        .otherwise("underpaid")
    )
    unreconciled_orders = orders.filter(~F.col("payment_gap_value").eqNullSafe(0))
    return unreconciled_orders.select(
        "order_id", *output_columns, finding.alias("finding")
    )


def lifecycle_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row per order and violated status or timestamp rule. Each violation distorts the KPIs."""
    purchased_at, approved_at, shipped_at, received_at, _ = map(F.col, ORDERS.times)
    is_delivered = F.col("order_status").eqNullSafe("delivered")
    checks = {
        "no_purchase_time": purchased_at.isNull(),
        "delivered_without_receipt": is_delivered & received_at.isNull(),
        "receipt_without_delivered": ~is_delivered & received_at.isNotNull(),
        "approved_before_purchase": approved_at < purchased_at,
        "carrier_before_approval": shipped_at < approved_at,
        "received_before_carrier": received_at < shipped_at,
    }
    violations = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    orders = OrderModel.open(spark, raw_dir).loaded("orders")
    return orders.select(
        "order_id", F.explode(violations).alias("violation"), "order_status"
    )


def coercion_loss_report(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing, unparseable and parseable values for each parsed column.

    Cleaning silently converts unparseable values to null. Their raw values and row IDs are exported to
    ``rejected/unreadable_values`` so that they can be repaired.
    """
    raw = RawFolder(spark, raw_dir)
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    outcomes = materialize(
        union_with_source_label(
            {name: _count_parse_outcomes(raw, name) for name in COERCIONS}
        )
    )
    exports.write(
        "rejected/unreadable_values",
        outcomes.filter("outcome = 'unreadable'").drop("outcome"),
    )

    parsed_columns = [
        (table_name, column)
        for table_name, (columns, _, _) in COERCIONS.items()
        for column in columns
    ]
    columns_df = create_small_dataframe(
        spark, parsed_columns, "table_name string, column_name string"
    )
    count_exprs = [
        null_to_zero(
            F.sum(F.when(F.col("outcome") == outcome, F.col("occurrences")))
        ).alias(f"{outcome}_count")
        for outcome in ("missing", "unreadable", "readable")
    ]
    grouped_by_column = columns_df.unionByName(
        outcomes, allowMissingColumns=True
    ).groupBy(*columns_df.columns)
    return grouped_by_column.agg(
        null_to_zero(F.sum("occurrences")).alias("row_count"), *count_exprs
    )


def _count_parse_outcomes(raw: RawFolder, table_name: str) -> DataFrame:
    """Count values by column and parse outcome, keeping the row ID and raw value only for parse failures."""
    columns, parse, id_columns = COERCIONS[table_name]
    deduplicated = (
        raw.scan(table_name)
        .dropDuplicates()
        .withColumn("row_id", F.concat_ws("/", *id_columns))
    )
    outcome = (
        F.when(F.isnull("value"), "missing")
        .when(parse("text").isNull(), "unreadable")
        .otherwise("readable")
    )
    unpivoted = unpivot_columns(deduplicated, columns, keep=["row_id"]).withColumn(
        "text", strip("value")
    )
    error_details = [
        F.when(F.col("outcome") == "unreadable", F.col(name)).alias(name)
        for name in ("row_id", "value")
    ]
    classified = unpivoted.withColumn("outcome", outcome)
    return classified.groupBy("column_name", "outcome", *error_details).agg(
        F.count("*").alias("occurrences")
    )


def approx_column_cardinality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column in one scan per table."""
    raw = RawFolder(spark, raw_dir)
    return union_with_source_label(
        {name: estimate_cardinalities(raw.scan(name)) for name in SOURCE_NAMES}
    )


def approx_hot_join_keys(
    spark: SparkSession, raw_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate which join keys account for at least ``share`` of a raw column, without shuffling the keys."""
    raw = RawFolder(spark, raw_dir)
    return union_with_source_label(
        {
            name: estimate_hot_keys(raw.scan(name), columns, share)
            for name, columns in NON_UNIQUE_JOIN_KEYS.items()
        }
    )
