"""Tests that streaming results match batch results regardless of batching, arrival order, duplicates and restarts."""

import csv
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from orderloom.plans import tables as reports
from orderloom.sources.tables import ORDERS
from orderloom.streaming import jobs
from tests.support.comparing import assert_same_rows
from tests.support.marketplace import (
    arrow_table,
    make_dirty_marketplace,
    order,
    write_parquet,
)

STREAMS = (
    jobs.stream_order_ingest,
    jobs.stream_order_status_tracker,
    jobs.stream_monthly_delivery_kpis,
    jobs.stream_geo_lookup,
    jobs.stream_late_poor_reviews,
)
STREAMED_TABLES = ("orders", "order_updates", "geolocation", "reviews")


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> list[dict]:
    """Return snapshots of each stream's output before any input and after each of three out-of-order batches."""
    raw_dir = tmp_path_factory.mktemp("arriving")
    output_dir = tmp_path_factory.mktemp("streamed")
    tables = make_dirty_marketplace()

    def run_streams() -> dict:
        with ThreadPoolExecutor() as pool:
            return dict(
                zip(
                    STREAMS,
                    pool.map(
                        lambda job: job(spark, str(raw_dir), str(output_dir)).toArrow(),
                        STREAMS,
                    ),
                )
            )

    for name in STREAMED_TABLES:
        (raw_dir / f"{name}.parquet").mkdir()
    snapshots = [run_streams()]
    for batch_id in range(3):
        for name in STREAMED_TABLES:
            batch = arrow_table(name, tables[name][batch_id::3])
            pq.write_table(batch, raw_dir / f"{name}.parquet" / f"{batch_id}.parquet")
        snapshots.append(run_streams())
        # Simulate a crash between the batch write and its checkpoint commit, so the next run replays the batch.
        for commit_file in output_dir.glob(
            f"streams/*/checkpoint/commits/*{batch_id}*"
        ):
            commit_file.unlink()
    return snapshots


def test_hot_key_rows_are_deduplicated_before_shuffle(spark):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key"
    )
    assert jobs.drop_nearby_copies(df).count() == 4000 + 2


def test_long_running_stream_ingests_new_files(spark, tmp_path):
    source_dir = tmp_path / "raw" / "orders.parquet"
    source_dir.mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_order_ingest,
            spark,
            str(source_dir.parent),
            str(tmp_path / "out"),
            "1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for order_id in ("a", "b"):
                pq.write_table(
                    arrow_table("orders", [order("a"), order(order_id)]),
                    tmp_path / "upload",
                )
                (tmp_path / "upload").rename(source_dir / f"{order_id}.parquet")
                # Wait twice: the first call may return after a directory listing that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(row.order_id for row in future.result().collect()) == ["a", "b"]


def test_csv_files_are_ingested_regardless_of_age(spark, tmp_path):
    (tmp_path / "raw" / "orders.csv").mkdir(parents=True)
    for index, rows in enumerate(
        [[order("a"), order("b", " shipped")], [order("a"), order("c", "NA")]]
    ):
        with open(
            tmp_path / "raw" / "orders.csv" / f"{index}.csv", "w", newline=""
        ) as file:
            csv.writer(file).writerows([list(ORDERS.columns), *rows])
        mtime = time.time() - index * 365 * 86400
        os.utime(file.name, (mtime, mtime))
        ingested_df = jobs.stream_order_ingest(
            spark, str(tmp_path / "raw"), str(tmp_path / "output")
        )
    statuses = sorted((row.order_id, row.order_status) for row in ingested_df.collect())
    assert statuses == [("a", "delivered"), ("b", "shipped"), ("c", None)]


def test_stream_resolves_columns_per_file_header_and_rejects_extra_fields(
    spark, tmp_path
):
    source_dir = tmp_path / "raw" / "orders.csv"
    header = list(ORDERS.columns)
    source_dir.mkdir(parents=True)

    def write_source_file(name: str, *records) -> None:
        with open(source_dir / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(records)

    for index in range(20):
        column_offset = index % len(header)
        write_source_file(
            str(index),
            *[
                [*row[column_offset:], "note", *row[:column_offset]]
                for row in (header, order(str(index)))
            ],
        )
    ingested_df = jobs.stream_order_ingest(
        spark, str(source_dir.parent), str(tmp_path / "output")
    )
    assert_same_rows(
        ingested_df.select(*header[:3]), [order(str(index))[:3] for index in range(20)]
    )
    write_source_file("long", header, [*order("long"), "surplus"])
    with pytest.raises(Exception, match="more fields than its header"):
        jobs.stream_order_ingest(
            spark, str(source_dir.parent), str(tmp_path / "output")
        )


def test_stream_and_batch_treat_signed_zeros_as_equal(spark, tmp_path):
    points = [(1, lat, 5.0, "town", "SP") for lat in (0.0, -0.0, 3.0)]
    raw_dir = write_parquet(tmp_path / "raw", {"geolocation": points})
    for lookup_df in (
        jobs.stream_geo_lookup(spark, raw_dir).drop("point_count"),
        reports.geo_lookup(spark, raw_dir),
    ):
        assert_same_rows(lookup_df, [(1, 1.5, 5.0, "town", "SP")])
