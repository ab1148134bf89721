import datetime as dt

import pytest
from pyspark.sql import functions as F
from orderloom.jobs import history, incremental
from orderloom.sources import files
from orderloom.sources.stored import RETAINED_VERSIONS, VersionedTable
from tests.support.comparing import assert_same_rows
from tests.support.marketplace import order, write_parquet

ROW_SCHEMA = "id int, part_of string, value int"


def stop(*_arguments, **_options):
    raise RuntimeError("stopped")


@pytest.fixture
def stored(spark, table, tmp_path) -> VersionedTable:
    versioned_table = VersionedTable(spark, str(tmp_path), F.col("part_of"))
    versioned_table.overwrite(
        table(ROW_SCHEMA, [(1, "a", 1), (2, "b/c d", 2), (3, None, 3)])
    )
    return versioned_table


def test_upsert_rewrites_only_affected_partitions(stored, table):
    original_folders = stored.latest().folders
    snapshot_df = stored.read()
    stored.upsert(
        table(ROW_SCHEMA, [(2, "e", 20), (4, None, 4)]), "id", leaving=["b/c d"]
    )
    assert_same_rows(
        stored.read(), [(1, "a", 1), (2, "e", 20), (3, None, 3), (4, None, 4)]
    )
    assert set(stored.latest().folders) == {"a", "e", "none"}
    assert stored.latest().folders["a"] == original_folders["a"]
    assert snapshot_df.count() == 3


def test_failure_before_commit_leaves_table_unchanged(stored, table, monkeypatch):
    monkeypatch.setattr(files, "publish_json", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        stored.upsert(table(ROW_SCHEMA, [(1, "a", 10)]), "id", leaving=["a"])
    assert_same_rows(stored.read().select("value"), zip([1, 2, 3]))


def test_appended_rows_are_visible_before_and_after_compaction(stored, table):
    original_folders = stored.latest().folders
    stored.append(table(ROW_SCHEMA, [(2, "e", 20), (4, "e", 4)]), "id")
    stored.append(table(ROW_SCHEMA, [(4, "f", 40)]), "id")
    expected = [(1, "a", 1), (2, "e", 20), (3, None, 3), (4, "f", 40)]
    assert stored.latest().folders == original_folders
    assert_same_rows(stored.read(), expected)
    stored.compact()
    assert_same_rows(stored.read(), expected)
    assert (
        not stored.latest().appended
        and stored.latest().folders["a"] == original_folders["a"]
    )


def test_writer_expires_own_versions_and_lists_superseded_folders_from_earlier_runs(
    spark, stored, table, tmp_path
):
    initial_commit = stored.latest()
    new_writer = VersionedTable(spark, stored.path, F.col("part_of"))
    for value in range(RETAINED_VERSIONS + 3):
        new_writer.upsert(table(ROW_SCHEMA, [(1, "a", value)]), "id", leaving=["a"])
    assert (
        len(list(tmp_path.glob("data/*")))
        == len(list(tmp_path.glob("commits/*.json")))
        == RETAINED_VERSIONS + 1
    )
    assert new_writer.read().count() == 3
    assert {
        partition
        for partition, folder in initial_commit.folders.items()
        if f"{tmp_path}/{folder}" in new_writer.superseded()
    } == {"a"}


def test_version_cannot_be_committed_twice(spark, tmp_path):
    files.publish_json(spark, str(tmp_path), "1.json", {"writer": "first"})
    with pytest.raises(FileExistsError):
        files.publish_json(spark, str(tmp_path), "1.json", {"writer": "second"})
    assert files.read_json(spark, str(tmp_path / "1.json")) == {"writer": "first"}


def test_refresh_recovers_from_failure_after_master_merge(spark, tmp_path, monkeypatch):
    purchase_dates = {
        "kept": "2023-01-05",
        "canceled": "2023-02-05",
        "moved": "2023-03-05",
        "stays": "2023-03-06",
    }
    updates = [
        order("canceled", "canceled", "2023-02-05"),
        order("moved", purchased="2023-04-05"),
        order("new"),
    ]
    tables = {
        "orders": [
            order(order_id, purchased=purchase_date)
            for order_id, purchase_date in purchase_dates.items()
        ],
        "order_updates": [
            (update_id, dt.datetime(2024, 10, 5), *row)
            for update_id, row in enumerate(updates)
        ],
    }
    raw_dir = write_parquet(tmp_path / "raw", tables)
    output_dir = str(tmp_path / "output")
    merge_master = incremental.merge_master
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(
            incremental, "merge_master", lambda *args: stop(merge_master(*args))
        )
        incremental.kpi_incremental_refresh(spark, raw_dir, output_dir)

    expected = [
        ("2023-01", 1, False),
        ("2023-03", 1, True),
        ("2023-04", 1, True),
        ("2023-10", 1, True),
    ]
    for _ in range(2):
        monthly_df = incremental.kpi_incremental_refresh(spark, raw_dir, output_dir)
        assert_same_rows(
            monthly_df.select("month", "order_count", "refreshed"), expected
        )
        assert (
            VersionedTable(spark, f"{output_dir}/stored/kpi_monthly").latest().version
            == 2
        )


def test_intermediate_month_of_moved_order_is_not_marked_refreshed(spark, tmp_path):
    orders = [
        order(f"stays{month}", purchased=f"2023-0{month}-05") for month in (1, 2, 3, 4)
    ]
    for run, purchase_date in enumerate(["2023-02-05", "2023-03-05"]):
        tables = {
            "orders": [*orders, order("moves", purchased="2023-01-05")],
            "order_updates": [
                (
                    run,
                    dt.datetime(2024, 10, 5 + run),
                    *order("moves", purchased=purchase_date),
                )
            ],
        }
        raw_dir = write_parquet(tmp_path / f"raw{run}", tables)
        monthly_df = incremental.kpi_incremental_refresh(
            spark, raw_dir, str(tmp_path / "output")
        )
    expected = [
        ("2023-01", 1, True),
        ("2023-02", 1, False),
        ("2023-03", 2, True),
        ("2023-04", 1, False),
    ]
    assert_same_rows(monthly_df.select("month", "order_count", "refreshed"), expected)


def test_late_arriving_update_is_inserted_into_history_in_event_time_order(
    spark, tmp_path
):
    earlier_ts = dt.datetime(2024, 10, 5)
    later_ts = dt.datetime(2024, 10, 6)
    late_updates = [
        (1, earlier_ts, *order("a", "invoiced")),
        (2, earlier_ts, *order("a", "canceled", "2023-01-05")),
    ]
    for run, updates in enumerate(
        [[(3, later_ts, *order("a", "shipped"))], late_updates, late_updates]
    ):
        raw_dir = write_parquet(
            tmp_path / f"raw{run}",
            {"orders": [order("a", "shipped")], "order_updates": updates},
        )
        history_df = history.order_version_history(
            spark, raw_dir, str(tmp_path / "output")
        )
        assert history_df.count() == (3 if run else 1)
    expected = [
        (1, "shipped", None, earlier_ts, False),
        (2, "canceled", earlier_ts, later_ts, False),
        (3, "shipped", later_ts, None, True),
    ]
    assert_same_rows(
        history_df.select(
            "version", "order_status", "valid_from", "valid_to", "is_current"
        ),
        expected,
    )
    assert_same_rows(
        history.orders_as_of(history_df, earlier_ts).select("order_status"),
        [("canceled",)],
    )
    assert (
        VersionedTable(spark, f"{tmp_path}/output/stored/order_history")
        .latest()
        .version
        == 3
    )
