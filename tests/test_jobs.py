"""Tests for batch job outputs and failure recovery, starting from raw CSV files."""

import csv
import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from orderloom import cli
from orderloom.jobs import analysis, etl, inspection, publication, refresh, validation
from orderloom.plans.quality import coercion_loss_report
from orderloom.sources.exports import ExportFolder
from orderloom.sources.raw import RawFolder
from orderloom.sql_catalog import stated_tables
from tests.support.comparing import assert_same_rows
from tests.support.marketplace import (
    make_dirty_marketplace,
    order,
    write_csv,
    write_parquet,
)

EXPORTS_WITH_REFERENCE_SQL = [
    name
    for stage in refresh.STAGES
    for name in stage.outputs
    if Path(name).name in stated_tables()
]


def read_export_records(export_dir: Path) -> list[dict]:
    rows = []
    for part in sorted(export_dir.glob("*.csv")):
        with open(part, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory) -> str:
    return write_csv(tmp_path_factory.mktemp("raw_csv"), make_dirty_marketplace())


@pytest.fixture(scope="module")
def refreshed(spark, csv_dir, tmp_path_factory) -> Path:
    """Run a full refresh through the CLI and return its output directory."""
    output_dir = tmp_path_factory.mktemp("refreshed")
    raw_files = read_folder_contents(Path(csv_dir))
    cli.main(["full_refresh", csv_dir, str(output_dir)])
    assert read_folder_contents(Path(csv_dir)) == raw_files
    return output_dir


@pytest.fixture
def output(refreshed, tmp_path) -> Path:
    """Return a copy of the full refresh output that a test can safely modify."""
    return shutil.copytree(refreshed, tmp_path / "output")


@pytest.mark.parametrize(
    ("export", "order_key"),
    [
        ("kpi_monthly", lambda row: row["month"]),
        (
            "kpi_by_category",
            lambda row: (-float(row["total_revenue"]), row["product_category"]),
        ),
        ("kpi_by_state", lambda row: (-int(row["order_count"]), row["state"])),
        ("kpi_by_payment_type", lambda row: row["payment_type"]),
        (
            "kpi_by_seller_state",
            lambda row: (float(row["avg_delivery_days"]), row["seller_state"]),
        ),
    ],
)
def test_kpi_exports_are_sorted(refreshed, export, order_key):
    rows = read_export_records(refreshed / export)
    assert rows and rows == sorted(rows, key=order_key)


def test_extraction_samples_three_rows_of_each_transaction_table(refreshed):
    for name in inspection.TRANSACTION_TABLES:
        assert (
            len(
                read_export_records(
                    refreshed / "reports" / "extraction" / f"sample_{name}"
                )
            )
            == 3
        )


def test_missing_input_is_reported_and_fails_etl_before_writing(spark, tmp_path):
    raw_dir = write_csv(tmp_path / "raw", {})
    (tmp_path / "raw" / "shop_sellers_dataset.csv").unlink()
    with pytest.raises(FileNotFoundError, match="sellers"):
        etl.order_etl_job(spark, raw_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()

    with pytest.raises(FileNotFoundError, match="sellers"):
        refresh.full_refresh(spark, raw_dir, str(tmp_path / "output"))
    inventory = read_export_records(tmp_path / "output" / inspection.INVENTORY_EXPORT)
    assert [row["table_name"] for row in inventory if row["is_present"] == "false"] == [
        "sellers"
    ]


def test_downstream_jobs_reject_export_without_success_marker(spark, output):
    (output / etl.DELIVERED_EXPORT / "_SUCCESS").unlink()
    for job in (
        analysis.explore_export,
        analysis.analyse_export,
        publication.publish_kpis,
    ):
        with pytest.raises(FileNotFoundError, match=etl.DELIVERED_EXPORT):
            job(spark, str(output))


def make_stub_stages(
    output_dir: Path, failing: str | None = None
) -> tuple[refresh.Stage, ...]:
    """Stub each refresh stage to only write _SUCCESS markers. The ``failing`` stage raises after writing them."""

    def stub_stage(stage: refresh.Stage):
        def job(*_args):
            for export_dir in filter(
                Path.is_dir, (output_dir / name for name in stage.outputs)
            ):
                (export_dir / "_SUCCESS").touch()
            if stage.name == failing:
                raise RuntimeError("stopped")

        return replace(stage, job=job)

    return tuple(map(stub_stage, refresh.STAGES))


def test_failure_stops_downstream_stages_and_rerun_resumes_from_failed_stage(
    spark, csv_dir, output
):
    raw = RawFolder(spark, csv_dir)
    exports = ExportFolder(spark, str(output))
    (output / "geo_lookup" / "_SUCCESS").unlink()
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.run_stages(
            raw, exports, make_stub_stages(output, failing="exploration")
        )
    assert refresh.run_stages(raw, exports, make_stub_stages(output)) == [
        "exploration",
        "statistics",
        "publication",
    ]


def test_missing_part_file_or_truncated_receipt_reruns_stage(spark, csv_dir, output):
    next((output / publication.DASHBOARD_EXPORT).glob("*.csv")).unlink()
    (output / "receipts" / ".audit.json.crc").unlink()
    (output / "receipts" / "audit.json").write_text('{"input": ')
    executed_stages = refresh.run_stages(
        RawFolder(spark, csv_dir),
        ExportFolder(spark, str(output)),
        make_stub_stages(output),
    )
    assert executed_stages == ["audit", "publication"]


def test_new_raw_files_rerun_all_stages(spark, output, tmp_path):
    raw = RawFolder(spark, write_csv(tmp_path / "raw", {"orders": [order("new")]}))
    executed_stages = refresh.run_stages(
        raw, ExportFolder(spark, str(output)), make_stub_stages(output)
    )
    assert executed_stages == [stage.name for stage in refresh.STAGES]


def test_join_validation_reports_grain_violation_without_deduplicating(spark, tmp_path):
    duplicate_customers = [
        ("customer-a", "person", 1, city, "SP") for city in ("here", "there")
    ]
    raw_dir = write_parquet(
        tmp_path, {"orders": [order("a"), order("b")], "customers": duplicate_customers}
    )
    report = (
        validation.join_validation(spark, raw_dir)
        .filter("dataset = 'order_master'")
        .collect()
    )
    metrics = {row.metric: row.value for row in report}
    assert (
        metrics["rows"],
        metrics["unique_order_ids"],
        metrics["duplicate_order_ids"],
    ) == (3, 2, 1)


def test_unparseable_values_are_quarantined_verbatim(spark, tmp_path):
    orders = [
        order("a", received=" pending"),
        order("a", received=" pending"),
        order("b", received="N/A"),
    ]
    coercion_loss_report(
        spark,
        write_parquet(tmp_path / "raw", {"orders": orders}),
        str(tmp_path / "output"),
    )
    rejected_rows = [
        row.values()
        for row in read_export_records(
            tmp_path / "output" / "rejected" / "unreadable_values"
        )
    ]
    assert_same_rows(
        rejected_rows,
        [("orders", "order_delivered_customer_date", "a", " pending", "1")],
    )
