"""Tests for query plan properties that affect scalability on a cluster but not the results."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from orderloom import runtime
from orderloom.jobs import etl
from orderloom.operators.baskets import top_cooccurring_items
from orderloom.operators.joins import lookup_join
from orderloom.operators.quantiles import (
    build_frequency_table,
    compute_quantiles,
    with_ranks,
)
from orderloom.operators.regression import LinearModel
from orderloom.operators.residuals import compute_residual_diagnostics
from orderloom.operators.tallies import count_values_by_key
from orderloom.plans import deliveries, exploration, kpis, tables
from orderloom.sources import files
from tests.support.comparing import to_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_report_scans_only_required_tables_and_columns(spark, sample_dir):
    scanned_tables = {
        path.rpartition("/")[2]
        for path in kpis.kpi_monthly(spark, sample_dir).inputFiles()
    }
    assert scanned_tables == {
        "raw_orders.parquet",
        "raw_order_items.parquet",
        "raw_reviews.parquet",
    }
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_final_plan(exploration.monthly_volume(spark, sample_dir)),
    )
    assert (
        read_schema
        == "order_id:string,order_status:string,order_purchase_timestamp:string"
    )


def test_input_files_are_split_into_records_once(spark, sample_dir):
    plan = (
        deliveries.csv_file_schemas(spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("ltrim(content") == 1


def test_joining_rollups_to_orders_adds_no_shuffle(spark, sample_dir, configure):
    configure(NO_BROADCAST)
    plan = get_final_plan(kpis.kpi_monthly(spark, sample_dir))
    assert plan.count("SortMergeJoin") == 2
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+, 8\)", plan)) == 3


@pytest.mark.parametrize("report", [tables.order_master, kpis.kpi_by_category])
def test_order_items_are_scanned_once(spark, odd_dir, report):
    plan = report(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[order_id#\d+,order_item_id", plan)) == 1


def test_review_text_and_undelivered_orders_are_dropped_before_shuffle(
    spark, odd_dir, configure
):
    configure(NO_BROADCAST)
    stages = get_final_plan(kpis.kpi_monthly(spark, odd_dir)).split(
        "Exchange hashpartitioning"
    )
    (reviews_stage,) = [
        stage for stage in stages if "FileScan parquet [review_id" in stage
    ]
    for text_column in re.findall(
        r"review_comment_\w+#\d+", reviews_stage.partition("FileScan")[2]
    ):
        assert not re.search(rf"{text_column}\b", reviews_stage.partition("Project")[0])
    (orders_stage,) = [
        stage
        for stage in stages
        if re.search(r"FileScan parquet \[[^\]]*order_status", stage)
    ]
    assert re.search(
        r"Filter .*= delivered\)", orders_stage.partition("FileScan")[0], re.DOTALL
    )


def test_ranking_does_not_shuffle_rows_by_low_cardinality_column(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = spark.range(50_000).selectExpr("id % 5 AS few", "id AS many")
    ranked_df = with_ranks(df, ["few", "many"])
    plan = ranked_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1


def test_large_basket_is_not_exploded_into_pairs(spark):
    large_basket_df = spark.range(100_000).selectExpr("0L AS basket", "id")
    cooccurrences_df = top_cooccurring_items(
        large_basket_df.union(spark.sql("VALUES (1L, 500L), (1L, 900L)")), 2
    )
    assert cooccurrences_df.count() == 200_000
    assert sorted(
        row[1:4] for row in cooccurrences_df.where("item = 500").collect()
    ) == [(0, 2, 1), (900, 1, 2)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, configure, how
):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure(
        NO_BROADCAST | {f"spark.sql.adaptive.{name}": "10k" for name in size_settings}
    )
    configure({"spark.sql.shuffle.partitions": "40"})
    fact_df = spark.range(90_000, numPartitions=6).selectExpr(
        "id", "CAST(IF(id % 3 = 0, 0, id % 999) AS INT) AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id % 1000 AS key").groupBy("key").count()
    joined_df = lookup_join(fact_df, lookup_df, "key", how)
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.count() == 90_000


def test_value_counts_distribute_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    counts_df = count_values_by_key(
        spark.range(8000).selectExpr("'hot' AS key", "id"), "key", ["id"]
    )
    partition_sizes = (
        counts_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .toPandas()["count"]
    )
    assert partition_sizes.max() < 8000 / 6


def test_quantiles_scan_input_once_and_avoid_single_partition(spark):
    plan = get_final_plan(
        compute_quantiles(build_frequency_table(spark.range(5000), ["id"]), median=0.5)
    )
    assert plan.count("Range (") == 1
    assert "SinglePartition" not in plan


def test_materialize_writes_to_shared_folder(spark):
    written_files = runtime.materialize(spark.range(3)).inputFiles()
    assert written_files and all(
        runtime.get_shared_folder(spark).removeprefix("file:") in path
        for path in written_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session)


def test_local_session_reuses_default_shared_folder():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert runtime.get_shared_folder(session) == runtime.get_shared_folder(session)


def test_etl_intermediate_tables_exclude_review_text_and_are_cleaned_up(
    spark, odd_dir, tmp_path, monkeypatch
):
    shared_dir = Path(runtime.get_shared_folder(spark))
    original_remove = files.remove
    value_lengths = []

    def inspect_and_remove(session, path):
        value_lengths.extend(
            len(str(value)) for row in to_tuples(pq.read_table(path)) for value in row
        )
        original_remove(session, path)

    monkeypatch.setattr(files, "remove", inspect_and_remove)
    paths_before = set(shared_dir.iterdir())
    assert etl.order_etl_job(spark, odd_dir, str(tmp_path)).count() == len(etl.EXPORTS)
    assert set(shared_dir.iterdir()) == paths_before
    assert max(value_lengths) == 64


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    actions = {
        "fails": lambda: 1 / 0,
        "counts": lambda: results.append(spark.range(5).count()),
    }
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, actions)
    assert results == [5]


def test_residuals_are_shuffled_once_without_range_boundaries(spark):
    df = spark.range(2000).selectExpr("id AS x", "id + pow(-1, id) AS y")
    diagnostics_df = compute_residual_diagnostics(LinearModel("y", ("x",)), df, "x")
    plan = get_final_plan(diagnostics_df)
    assert re.findall(r"Exchange (\w+)partitioning", plan) == ["hash"]
    assert "AS borders" not in plan
    assert diagnostics_df.first().durbin_watson == pytest.approx(
        4 * 1999 / 2000, rel=1e-5
    )
