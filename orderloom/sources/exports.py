"""Read and write the CSV exports consumed by downstream jobs and dashboards."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.cleaning import normalize_missing_values
from orderloom.runtime import run_concurrently, new_scratch_path
from orderloom.sources import files
from orderloom.sources.csv_input import CSV_READ_OPTIONS
from orderloom.sources.raw import RawFolder
from orderloom.sources.tables import to_ddl_schema

log = logging.getLogger(__name__)

CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

# Null is written as an empty field and an empty string as "". Spark only distinguishes them on read if nullValue
# is non-empty, so it is set to a sentinel that never occurs in the data.
_READ_BACK_OPTIONS = {
    **CSV_READ_OPTIONS,
    "enforceSchema": False,
    "nullValue": " \uffff ",
    "mode": "FAILFAST",
}

# Exports whose size scales with the raw tables. KPI tables and reports stay small and are never compressed.
BULK_EXPORTS = (
    "order_master",
    "delivered_orders",
    "dashboard_dataset",
    "order_items_enriched",
    "customers_clean",
    "sellers_clean",
    "products_clean",
    "geo_lookup",
)
COMPRESSION_SETTING = "spark.orderloom.export.compression"
MAX_PLAIN_RAW_BYTES = 8 * 2**20


class ExportFolder:
    """Named exports, each a folder of UTF-8 CSV files with headers that Spark writes in parallel.

    The :data:`BULK_EXPORTS` are gzipped when the tables in ``raw_dir`` exceed :data:`MAX_PLAIN_RAW_BYTES`. Without
    ``raw_dir``, they are gzipped if the existing ``order_master`` export is. Set :data:`COMPRESSION_SETTING` to
    ``gzip`` or ``none`` to override this.
    """

    def __init__(self, spark: SparkSession, path: str, raw_dir: str | None = None):
        self.spark = spark
        self.path = str(path)
        self._raw_dir = raw_dir

    @classmethod
    def for_run(
        cls, spark: SparkSession, raw_dir: str, output_dir: str | None
    ) -> ExportFolder:
        """Return the export folder for a job on ``raw_dir``: ``output_dir``, or a new shared scratch folder if None."""
        if output_dir is None:
            output_dir = new_scratch_path(spark, "output")
            log.info("Writing to %s", output_dir)
        elif files.is_within(spark, raw_dir, output_dir) or files.is_within(
            spark, output_dir, raw_dir
        ):
            raise ValueError(
                f"The output folder {output_dir} overlaps the raw folder {raw_dir}"
            )
        return cls(spark, output_dir, raw_dir)

    def path_of(self, name: str) -> str:
        """Return the path of the named export or document."""
        return files.join(self.path, name)

    def has(self, name: str) -> bool:
        """Return whether the named export has a ``_SUCCESS`` marker, or the named JSON document exists."""
        return files.exists(
            self.spark,
            self.path_of(name if name.endswith(".json") else f"{name}/_SUCCESS"),
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite any complete or partial export of this name and return the data read back from its files."""
        compression = self._bulk_compression() if name in BULK_EXPORTS else "none"
        df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
            self.path_of(name), compression=compression
        )
        return self.read_verbatim(name, dict(df.dtypes))

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and :meth:`write` several independent exports concurrently."""
        actions = {
            name: lambda name=name: self.write(name, builders[name]())
            for name in builders
        }
        return run_concurrently(self.spark, actions)

    def read(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Read an export as a generic CSV consumer would, treating empty strings and missing-value markers as null."""
        return normalize_missing_values(self.read_verbatim(name, columns))

    def read_verbatim(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Read an export's values exactly as written. Raise ``FileNotFoundError`` if it is missing or incomplete."""
        if not self.has(name):
            raise FileNotFoundError(
                f"The export {self.path_of(name)} is absent or unfinished"
            )
        return (
            self.spark.read.schema(to_ddl_schema(columns))
            .options(**_READ_BACK_OPTIONS)
            .csv(self.path_of(name))
        )

    def _bulk_compression(self) -> str:
        if self._raw_dir is None:
            is_large = bool(
                files.list_names(self.spark, self.path_of("order_master"), "*.gz")
            )
        else:
            is_large = (
                RawFolder(self.spark, self._raw_dir).total_bytes() > MAX_PLAIN_RAW_BYTES
            )
        return self.spark.conf.get(COMPRESSION_SETTING, "gzip" if is_large else "none")
