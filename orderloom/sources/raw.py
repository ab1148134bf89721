"""Access to the landing folder for the marketplace's raw tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.cleaning import normalize_missing_values
from orderloom.runtime import create_small_dataframe
from orderloom.sources import files
from orderloom.sources.csv_input import scan_csv, stream_csv
from orderloom.sources.tables import SOURCE_NAMES, TABLES, to_ddl_schema


class RawFolder:
    """Finds and reads raw tables; it never writes.

    The table ``orders`` resolves to the file or folder ``raw_orders.csv`` or ``raw_orders.parquet``, falling back
    to one whose stem ends in ``orders`` or ``orders_dataset``, such as ``shop_orders.csv``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def find(self, name: str) -> str | None:
        """Return the name of the file or folder that holds a table, or None if there is no match."""
        for stem in (f"raw_{name}", f"*{name}", f"*{name}_dataset"):
            matches = files.list_names(self.spark, self.path, stem + ".{csv,parquet}")
            if len(matches) > 1:
                raise ValueError(
                    f"Several inputs in {self.path} could be the table {name}: {matches}"
                )
            if matches:
                return matches[0]
        return None

    def require(self, names: Iterable[str] = SOURCE_NAMES) -> dict[str, str]:
        """Return the path of each table, or raise ``FileNotFoundError`` listing all missing tables."""
        entries = {name: self.find(name) for name in names}
        missing_tables = [name for name, entry in entries.items() if entry is None]
        if missing_tables:
            raise FileNotFoundError(
                f"{self.path} lacks the raw tables: {', '.join(missing_tables)}"
            )
        return {name: files.join(self.path, entry) for name, entry in entries.items()}

    def fingerprint(self) -> dict[str, str]:
        """Return the file count, size and modification time of each available source table, for change detection."""
        entries = filter(None, map(self.find, SOURCE_NAMES))
        return {
            entry: files.fingerprint(self.spark, files.join(self.path, entry))
            for entry in entries
        }

    def total_bytes(self) -> int:
        """Return the total size in bytes of the available source tables."""
        entries = filter(None, map(self.find, SOURCE_NAMES))
        return sum(
            files.total_bytes(self.spark, files.join(self.path, entry))
            for entry in entries
        )

    def inventory(self) -> DataFrame:
        """Return one row per source table with a presence flag and its file name."""
        entries = {name: self.find(name) for name in SOURCE_NAMES}
        rows = [(name, entry is not None, entry) for name, entry in entries.items()]
        return create_small_dataframe(
            self.spark, rows, "table_name string, is_present boolean, file_name string"
        )

    def scan(self, name: str) -> DataFrame:
        """Read a table with its declared schema, nulling NaN and missing-value markers without further cleaning."""
        path = self.require([name])[name]
        columns = TABLES[name].columns
        if path.endswith(".csv"):
            return scan_csv(self.spark, path, columns)
        return normalize_missing_values(
            self.spark.read.schema(to_ddl_schema(columns)).parquet(path)
        )

    def deliveries(self) -> DataFrame:
        """Read the unparsed CSV deliveries, one whole file per row: ``file_name``, ``table_name``, ``content``."""
        schema = "file_name string, table_name string, content string"
        return self.spark.read.schema(schema).parquet(
            self.require(["csv_files"])["csv_files"]
        )

    def stream(self, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Read a table as a file stream; the streaming equivalent of :meth:`scan`."""
        folder, _, entry = self.require([name])[name].rpartition("/")
        # Spark's streaming file source needs a folder or glob pattern; the braces make a single file a glob.
        pattern = files.join(folder, "{" + entry + "}")
        columns = TABLES[name].columns
        # With the default maxFileAge, Spark would ignore files more than a week older than the newest one.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
        )
        if entry.endswith(".csv"):
            return stream_csv(reader, pattern, columns)
        return normalize_missing_values(
            reader.schema(to_ddl_schema(columns)).parquet(pattern)
        )
