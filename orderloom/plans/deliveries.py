"""Reports on the unparsed CSV deliveries in the raw table ``csv_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numeric import parse_integer, parse_number
from orderloom.functions.text import strip
from orderloom.operators.cleaning import clean_table
from orderloom.runtime import materialize
from orderloom.sources.deliveries import (
    get_accepted_records,
    parse_records,
    describe_headers,
    get_rejected_records,
)
from orderloom.sources.exports import ExportFolder
from orderloom.sources.raw import RawFolder
from orderloom.sources.tables import ORDER_ITEMS, REVIEWS, SourceTable


def csv_file_schemas(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Describe each CSV file's schema: normalised column names, name collisions and data types."""
    return describe_headers(RawFolder(spark, raw_dir).deliveries())


def csv_scan_raw(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw reviews with their source file names, preserving duplicates and whitespace.

    Records with more fields than their header are written to the export ``rejected/reviews``.
    """
    reviews_df = _ingest_valid_records(spark, raw_dir, output_dir, REVIEWS)
    return reviews_df.withColumn(
        "review_score", parse_integer(F.col("review_score"), "int")
    )


def csv_load_clean(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all order item CSV files into one typed, cleaned table.

    Numeric columns are parsed before deduplication, so a record resent with 16.510 instead of 16.51 counts once.
    Records with more fields than their header are written to the export ``rejected/order_items``.
    """
    items_df = _ingest_valid_records(spark, raw_dir, output_dir, ORDER_ITEMS).drop(
        "file_name"
    )
    numeric_cols = {
        "order_item_id": parse_integer(strip("order_item_id")),
        "price": parse_number(strip("price")),
        "freight_value": parse_number(strip("freight_value")),
    }
    return clean_table(items_df.withColumns(numeric_cols), ORDER_ITEMS.times)


def _ingest_valid_records(
    spark: SparkSession, raw_dir: str, output_dir: str | None, table: SourceTable
) -> DataFrame:
    """Parse a table's CSV files once, export the rejected records and return the valid ones."""
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    deliveries_df = (
        RawFolder(spark, raw_dir).deliveries().filter(F.col("table_name") == table.name)
    )
    records_df = materialize(parse_records(deliveries_df, list(table.columns)))
    exports.write(f"rejected/{table.name}", get_rejected_records(records_df))
    return get_accepted_records(records_df)
