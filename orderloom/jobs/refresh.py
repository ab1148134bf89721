"""Resumable pipeline that runs all seven batch jobs in order, from raw files to dashboard tables.

Each completed stage writes a manifest identifying its input: the raw file fingerprint or the upstream stage's run ID.
A stage is skipped if its input and output sizes still match the manifest.
"""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numeric import money_sum, null_to_zero
from orderloom.jobs import analysis, etl, inspection, publication, validation
from orderloom.jobs.summary import SUMMARY_FILE
from orderloom.operators.reshaping import union_with_source_label
from orderloom.runtime import run_concurrently
from orderloom.sources import files
from orderloom.sources.csv_input import scan_csv
from orderloom.sources.exports import ExportFolder
from orderloom.sources.raw import RawFolder

log = logging.getLogger(__name__)

_ORDER_TABLES = (etl.MASTER_EXPORT, etl.DELIVERED_EXPORT, publication.DASHBOARD_EXPORT)
_REVENUE_TABLES = (
    "kpi_monthly",
    "kpi_by_category",
    "kpi_by_state",
    "kpi_by_payment_type",
)


@dataclass(frozen=True)
class Stage:
    """A job and its outputs. Reads the exports of the upstream stage ``builds_on`` if set, otherwise the raw data."""

    name: str
    job: Callable[..., DataFrame]
    outputs: tuple[str, ...]
    builds_on: str | None = None


STAGES = (
    Stage(
        "extraction",
        inspection.raw_extraction_profile,
        (inspection.INVENTORY_EXPORT, *inspection.EXTRACTION_REPORTS.export_names),
    ),
    Stage(
        "audit", inspection.data_quality_audit, inspection.AUDIT_REPORTS.export_names
    ),
    Stage(
        "cleaning",
        validation.cleaning_run_metrics,
        (*etl.EXPORTS, SUMMARY_FILE, *validation.CLEANING_REPORTS.export_names),
    ),
    Stage(
        "validation",
        validation.validate_exports,
        validation.VALIDATION_REPORTS.export_names,
        "cleaning",
    ),
    Stage(
        "exploration",
        analysis.explore_export,
        analysis.EXPLORATION_REPORTS.export_names,
        "cleaning",
    ),
    Stage(
        "statistics",
        analysis.analyse_export,
        (*analysis.STATISTICS_REPORTS.export_names, analysis.TEST_RESULTS_EXPORT),
        "cleaning",
    ),
    Stage(
        "publication",
        publication.publish_kpis,
        (*publication.KPI_TABLES, publication.DASHBOARD_EXPORT),
        "cleaning",
    ),
)


def full_refresh(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the output directory from the raw data and return its :func:`control_totals`."""
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    run_stages(RawFolder(spark, raw_dir), exports)
    return control_totals(exports)


def run_stages(
    raw: RawFolder, exports: ExportFolder, stages: tuple[Stage, ...] = STAGES
) -> list[str]:
    """Run the out-of-date stages and return their names. A failure aborts all remaining stages."""
    raw_version = raw.fingerprint()
    run_ids: dict[str, str] = {}
    executed = []
    for stage in stages:
        input_version = run_ids[stage.builds_on] if stage.builds_on else raw_version
        manifest = _read_stage_manifest(exports, stage)
        if manifest.get("input") == input_version and manifest[
            "bytes"
        ] == _output_sizes(exports, stage):
            log.info("Stage %s is up to date", stage.name)
        else:
            log.info("Running stage %s", stage.name)
            _write_stage_manifest(exports, stage, {})
            job_dirs = [exports.path] if stage.builds_on else [raw.path, exports.path]
            stage.job(exports.spark, *job_dirs)
            manifest = {
                "input": input_version,
                "run": uuid.uuid4().hex,
                "bytes": _output_sizes(exports, stage),
            }
            _write_stage_manifest(exports, stage, manifest)
            executed.append(stage.name)
        run_ids[stage.name] = manifest["run"]
    return executed


def control_totals(exports: ExportFolder) -> DataFrame:
    """Compute row counts, order counts and revenue from the written files.

    A KPI table's totals equal those of the delivered orders, excluding orders with a null grouping key.
    """

    def compute_totals(name: str) -> DataFrame:
        if name in _ORDER_TABLES:
            schema = {"order_value": "double"}
            order_count = F.count("*")
            revenue_col = "order_value"
        else:
            schema = {"order_count": "bigint", "total_revenue": "double"}
            order_count = null_to_zero(F.sum("order_count"))
            revenue_col = "total_revenue"
        return scan_csv(exports.spark, exports.path_of(name), schema).agg(
            F.count("*").alias("row_count"),
            order_count.alias("order_count"),
            money_sum(revenue_col).alias("revenue"),
        )

    tasks = {
        name: partial(compute_totals, name)
        for name in (*_ORDER_TABLES, *_REVENUE_TABLES)
    }
    return union_with_source_label(
        run_concurrently(exports.spark, tasks), "export_name"
    )


def _output_sizes(exports: ExportFolder, stage: Stage) -> dict[str, int]:
    """Return the size in bytes of each fully written stage output."""
    complete_outputs = filter(exports.has, stage.outputs)
    return {
        name: files.total_bytes(exports.spark, exports.path_of(name))
        for name in complete_outputs
    }


def _read_stage_manifest(exports: ExportFolder, stage: Stage) -> dict:
    """Read a stage's manifest, returning an empty dict if it is missing or truncated by an interrupted write."""
    name = f"receipts/{stage.name}.json"
    try:
        return (
            files.read_json(exports.spark, exports.path_of(name))
            if exports.has(name)
            else {}
        )
    except json.JSONDecodeError:
        return {}


def _write_stage_manifest(exports: ExportFolder, stage: Stage, manifest: dict) -> None:
    files.write_json(
        exports.spark, exports.path_of(f"receipts/{stage.name}.json"), manifest
    )
