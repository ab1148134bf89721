"""Tests for the volume of data that batch jobs shuffle and write. All test data is synthetic."""

import gzip
import re
from decimal import Decimal
from pathlib import Path

import pytest

from orderloom import runtime
from orderloom.jobs import etl
from orderloom.model import OrderModel
from orderloom.operators.profiling import profile_table
from orderloom.sources import exports, files
from tests.support.comparing import assert_same_rows
from tests.support.marketplace import order, write_parquet


def part_file_suffixes(export_dir: Path) -> set[str]:
    return {part.suffix for part in export_dir.glob("part-*")}


@pytest.mark.parametrize(
    ("setting", "plain_bytes", "suffix"), [("none", 0, ".csv"), ("gzip", 10**9, ".gz")]
)
def test_compression_setting_overrides_size_threshold(
    spark, odd_dir, tmp_path, monkeypatch, configure, setting, plain_bytes, suffix
):
    monkeypatch.setattr(exports, "MAX_PLAIN_RAW_BYTES", plain_bytes)
    configure({exports.COMPRESSION_SETTING: setting})
    assert (
        exports.ExportFolder.for_run(spark, odd_dir, str(tmp_path))
        .write(etl.MASTER_EXPORT, spark.range(3))
        .count()
        == 3
    )
    assert part_file_suffixes(tmp_path / etl.MASTER_EXPORT) == {suffix}


def test_profile_distinguishes_rows_without_shuffling_raw_values(table):
    text_pairs = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("-", "x"),
        ("1:a", ""),
        ("a", "0:"),
    ]
    rows = [(*pair, 0.0, ["a, b"]) for pair in text_pairs]
    rows += [
        ("ab", "c", -0.0, ["a, b"]),
        ("ab", "c", 5e-324, ["a, b"]),
        ("ab", "c", 0.0, ["a", "b"]),
    ]
    profile_df = profile_table(
        table("title string, message string, score double, tags array<string>", rows)
    )
    plan = profile_df._jdf.queryExecution().executedPlan().toString()
    (shuffle,) = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert "message" not in shuffle
    assert tuple(profile_df.first()) == (11, 4, "title,message,score,tags", 2, 1)


@pytest.mark.parametrize("crowded_rows", [0, 1000])
def test_materialized_rows_differing_in_key_whitespace_are_not_deduplicated(
    spark, tmp_path, monkeypatch, crowded_rows
):
    monkeypatch.setattr(runtime, "CROWDED_BUCKET_ROWS", crowded_rows)
    payments = [
        (key, 1, "boleto", 1, Decimal(5)) for key in ("a", "a", " a", " a", "a ", None)
    ]
    tables = {
        "orders": [order("a")],
        "payments": payments,
        "customers": [(" customer-a", "person", 1, "here", "SP")],
    }
    model = OrderModel.open(spark, write_parquet(tmp_path, tables), trust_keys=False)
    model.materialize_shared(spark)
    assert model.loaded("payments").count() == 4
    assert_same_rows(
        model.master("payment_records", "customer_city"), [("a", 3, "here")]
    )


@pytest.mark.parametrize("unshuffled_buckets", [1, 16])
@pytest.mark.parametrize(
    ("key", "is_even"), [("id", True), ("IF(id % 3 = 0, 0, id)", False)]
)
def test_bucketing_avoids_shuffle_only_without_skew(
    spark, monkeypatch, key, is_even, unshuffled_buckets
):
    monkeypatch.setattr(runtime, "CROWDED_BUCKET_ROWS", 100)
    monkeypatch.setattr(runtime, "MAX_UNSHUFFLED_BUCKETS", unshuffled_buckets)
    materialized_df, is_bucketed = runtime.materialize_bucketed(
        spark.range(9000).selectExpr(f"{key} AS key"), "key", 16
    )
    plan = (
        materialized_df.groupBy("key")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (is_bucketed, "Exchange" not in plan, materialized_df.count()) == (
        is_even,
        is_even,
        9000,
    )


def test_intermediate_tables_are_compressed(spark):
    ids_df = spark.range(50_000, numPartitions=2).selectExpr("md5(string(id)) AS id")
    for materialized_df in (
        runtime.materialize(ids_df),
        runtime.materialize_bucketed(ids_df, "id", 2)[0],
    ):
        assert (
            sum(files.total_bytes(spark, path) for path in materialized_df.inputFiles())
            < 0.65 * 32 * 50_000
        )
