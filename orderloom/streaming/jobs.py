"""The marketplace's streaming jobs. They clean rows and derive features with the same code as the batch jobs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.times import month_label
from orderloom.model.dimensions import (
    locations_from_tally,
    aggregate_geolocation_points,
)
from orderloom.model.features import add_lifecycle_features
from orderloom.operators.cleaning import (
    clean_table,
    parse_timestamps,
    trim_string_columns,
)
from orderloom.operators.ranking import aggregate_by_key
from orderloom.sources.exports import ExportFolder
from orderloom.sources.raw import RawFolder
from orderloom.sources.tables import ORDERS, TABLES
from orderloom.streaming.sinks import StreamSink

POOR_SCORES = (1, 2)


def drop_nearby_copies(stream: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without state or a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a row would be shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def read_clean_stream(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read a raw table as a cleaned stream, deduplicated across all micro-batches."""
    raw_stream = RawFolder(spark, raw_dir).stream(name)
    # Streaming state compares keys bitwise, whereas batch treats -0.0 as 0.0. Adding zero normalises -0.0 to 0.0.
    normalized = {
        column: F.col(column) + 0.0
        for column, data_type in raw_stream.dtypes
        if data_type == "double"
    }
    return clean_table(
        drop_nearby_copies(raw_stream.withColumns(normalized)),
        TABLES[name].times,
        TABLES[name].key,
    )


def _create_sink(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None,
    every: str | None,
    name: str,
) -> StreamSink:
    return StreamSink(
        spark,
        ExportFolder.for_run(spark, raw_dir, output_dir).path_of(f"streams/{name}"),
        every,
    )


def stream_order_ingest(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean and ingest incoming order files into a table that holds each order exactly once."""
    return _create_sink(spark, raw_dir, output_dir, every, "orders").append(
        read_clean_stream(spark, raw_dir, "orders")
    )


def track_order_status(updates: DataFrame) -> DataFrame:
    """Aggregate cleaned updates into each order's first and current status, regardless of arrival order."""
    version = F.struct("extracted_at", "update_id")
    return aggregate_by_key(
        add_lifecycle_features(updates),
        "order_id",
        update_count=F.count("*"),
        first_status=F.min_by("order_status", version),
        current_status=F.max_by("order_status", version),
        last_extracted_at=F.max("extracted_at"),
        first_delivered_at=F.min(
            F.when(F.col("is_delivered") == 1, F.col("extracted_at"))
        ),
        is_late_delivery=F.max_by("is_late_delivery", version),
    )


def stream_order_status_tracker(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the current status of each updated order. Monthly partitions without changes are not rewritten."""
    order_status = track_order_status(
        read_clean_stream(spark, raw_dir, "order_updates")
    )
    sink = _create_sink(spark, raw_dir, output_dir, every, "order_status")
    return sink.upsert(
        order_status, "order_id", month_label(F.col("last_extracted_at"))
    )


def aggregate_monthly_delivery_kpis(orders: DataFrame) -> DataFrame:
    """Aggregate cleaned orders by purchase month into outcome counts, late delivery rate and average delivery time."""
    return aggregate_by_key(
        add_lifecycle_features(orders).withColumnRenamed(
            "order_purchase_month", "month"
        ),
        "month",
        order_count=F.count("*"),
        delivered_count=F.sum("is_delivered"),
        canceled_count=F.sum("is_canceled"),
        late_count=F.sum("is_late_delivery"),
        late_delivery_rate=F.try_divide(
            F.sum("is_late_delivery"), F.sum("is_delivered")
        ),
        avg_delivery_days=F.avg(
            F.when(F.col("is_delivered") == 1, F.col("delivery_days"))
        ),
    )


def stream_monthly_delivery_kpis(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the monthly delivery KPIs. Late-arriving orders always count towards their purchase month."""
    kpis = aggregate_monthly_delivery_kpis(read_clean_stream(spark, raw_dir, "orders"))
    return _create_sink(
        spark, raw_dir, output_dir, every, "monthly_delivery_kpis"
    ).replace(kpis)


def stream_geo_lookup(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the zip-prefix lookup from running sums per prefix and spelling, without reprocessing points."""
    point_totals = aggregate_geolocation_points(
        read_clean_stream(spark, raw_dir, "geolocation")
    )
    return _create_sink(spark, raw_dir, output_dir, every, "geo_lookup").replace(
        point_totals, locations_from_tally
    )


def join_late_orders_to_poor_reviews(
    orders: DataFrame, reviews: DataFrame, spread: int = 8
) -> DataFrame:
    """Join late deliveries in raw ``orders`` to poor scores in raw ``reviews``, once per order, review and score.

    Both sides are filtered before any stateful operator, so the state holds only late orders and poor reviews.
    Streaming has no adaptive skew handling, so the join key is salted into ``spread`` buckets instead.
    """
    late_orders = (
        add_lifecycle_features(
            parse_timestamps(trim_string_columns(orders), ORDERS.times)
        )
        .filter(F.col("is_late_delivery") == 1)
        .select("order_id", F.col("estimated_delivery_gap_days").alias("days_late"))
        .transform(drop_nearby_copies)
        .dropDuplicates(["order_id"])
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    )
    poor_reviews = (
        trim_string_columns(reviews.select("order_id", "review_id", "review_score"))
        .filter(F.col("review_score").isin(*POOR_SCORES) & F.isnotnull("order_id"))
        .transform(drop_nearby_copies)
        .dropDuplicates()
        .withColumn("salt", F.pmod(F.hash("review_id"), spread))
    )
    return poor_reviews.join(late_orders, ["order_id", "salt"]).drop("salt")


def stream_late_poor_reviews(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    spread: int = 8,
) -> DataFrame:
    """Append an alert when a late delivery and its poor review have both arrived, in either order.

    ``spread`` is the number of salt buckets per order. The state depends on it, so don't change it across restarts.
    """
    raw = RawFolder(spark, raw_dir)
    alerts = join_late_orders_to_poor_reviews(
        raw.stream("orders"), raw.stream("reviews"), spread
    )
    return _create_sink(spark, raw_dir, output_dir, every, "late_poor_reviews").append(
        alerts
    )
