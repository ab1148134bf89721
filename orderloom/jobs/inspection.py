"""Profiling and data quality jobs that run on the raw tables before cleaning."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.jobs.reports import ReportSet
from orderloom.operators.ranking import top_n_rows
from orderloom.plans import quality
from orderloom.sources.exports import ExportFolder
from orderloom.sources.raw import RawFolder

# Tables that describe purchases, as opposed to customers, sellers and locations.
TRANSACTION_TABLES = ("orders", "order_items", "payments", "reviews", "products")


def sample_rows(raw: RawFolder, name: str, rows: int = 3) -> DataFrame:
    """Return the first rows of a raw table, sorted by all columns so the sample is deterministic."""
    df = raw.scan(name)
    return top_n_rows(df, rows, *map(F.asc_nulls_last, df.columns))


EXTRACTION_REPORTS = ReportSet(
    "reports/extraction",
    {
        "table_profile": quality.profile_tables,
        "columns_with_gaps": quality.columns_with_gaps,
        **{
            f"sample_{name}": partial(sample_rows, name=name)
            for name in TRANSACTION_TABLES
        },
    },
)
INVENTORY_EXPORT = EXTRACTION_REPORTS.export_name("inventory")

AUDIT_REPORTS = ReportSet(
    "reports/audit",
    {
        "table_profile": partial(quality.profile_tables, names=TRANSACTION_TABLES),
        "missing_values": quality.columns_with_gaps,
        "status_audit": quality.audit_statuses,
        "join_risk": quality.measure_fan_out,
    },
)


def raw_extraction_profile(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that all nine inputs exist, report missing values and sample rows, and return the table profile.

    The inventory is written first so that missing inputs can be identified if the job fails.
    """
    raw = RawFolder(spark, raw_dir)
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    exports.write(INVENTORY_EXPORT, raw.inventory().coalesce(1))
    raw.require()
    return EXTRACTION_REPORTS.write(raw, exports)["table_profile"]


def data_quality_audit(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit duplicates, missing data by status and join fan-out, and return the missing values report.

    These findings are the basis for the cleaning rules.
    """
    raw = RawFolder(spark, raw_dir)
    exports = ExportFolder.for_run(spark, raw_dir, output_dir)
    raw.require(TRANSACTION_TABLES)
    return AUDIT_REPORTS.write(raw, exports)["missing_values"]
