"""A versioned Parquet table with atomic partition-level updates.

Overwriting Parquet in place loses rows if the job stops midway. Instead, each update writes its partitions to a
new folder and then publishes a small commit file that maps every partition to its current folder. Until that
file exists, readers see the previous version.
"""

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.reshaping import union_all
from orderloom.sources import files
from orderloom.sources.tables import to_ddl_schema

RETAINED_VERSIONS = 5

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Commit:
    """One version of a table: its schema, the folder of each partition, and writer-defined metadata in ``notes``.

    The ``appended`` folders are applied oldest first, and their rows replace those with the same ``key``.
    """

    version: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping = field(default_factory=dict)
    appended: Sequence[str] = field(default_factory=list)
    key: str | None = None

    @property
    def paths(self) -> set[str]:
        """The commit file and data folders of this version, relative to the table root."""
        return {
            f"commits/{self.version:010}.json",
            *self.folders.values(),
            *self.appended,
        }


class VersionedTable:
    """A single-writer table at ``path``. ``partition`` is a low-cardinality expression, such as a row's month.

    The writer deletes its own files once none of the last ``RETAINED_VERSIONS`` versions references them, so a
    running stream's storage stays bounded. Stale files from earlier runs are only listed, by :meth:`superseded`.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = spark
        self.path = str(path)
        partition_value = (
            F.lit("all") if partition is None else partition.cast("string")
        )
        self.partition = F.when(partition_value != "", partition_value).otherwise(
            "none"
        )
        self._own_paths: set[str] = set()
        self._recent: list[Commit] = []

    def latest(self) -> Commit:
        """Return the latest commit, or an empty version 0 if the table was never written."""
        commit_files = files.list_names(
            self.spark, files.join(self.path, "commits"), "*.json"
        )
        if not commit_files:
            return Commit()
        return Commit(
            **files.read_json(
                self.spark, files.join(self.path, "commits", commit_files[-1])
            )
        )

    def exists(self) -> bool:
        """Return whether the table has been written at least once."""
        return self.latest().version > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of all or the given partitions. It stays valid while its version is retained."""
        current = self.latest()
        if not current.version:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        df = self._partitions(current, partitions)
        if not current.appended:
            return df
        changes = self._newest_appended(current)
        df = changes.unionByName(df.join(changes, current.key, "left_anti"))
        return (
            df
            if partitions is None
            else df.filter(self.partition.isin(list(partitions)))
        )

    def overwrite(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Replace all rows."""
        self._commit(
            Commit(self.latest().version, dict(df.dtypes), self._write(df), notes or {})
        )

    def upsert(
        self,
        changes: DataFrame,
        key: str,
        leaving: Collection[str],
        notes: Mapping | None = None,
    ) -> None:
        """Upsert rows by ``key``, reading and rewriting only the affected partitions.

        ``leaving`` lists the partitions that hold the rows being replaced, which the caller knows from computing the
        changes. ``changes`` is evaluated several times, so it should be cheap to read.
        """
        current = self.latest()
        if current.appended:
            raise ValueError(f"Compact {self.path} before an upsert")
        if affected := {*leaving, *self.partitions_of(changes)}:
            self._rewrite(
                replace(current, notes=current.notes if notes is None else notes),
                changes,
                key,
                affected,
            )

    def append(self, changes: DataFrame, key: str) -> None:
        """Upsert rows, one per ``key``, without reading the table. They are merged on read until :meth:`compact`."""
        current = self.latest()
        folder = f"data/{uuid.uuid4().hex}"
        changes.write.parquet(files.join(self.path, folder))
        self._own_paths.add(folder)
        self._commit(
            replace(
                current,
                columns=dict(changes.dtypes),
                appended=[*current.appended, folder],
                key=key,
            )
        )

    def compact(self) -> None:
        """Merge all appended rows into their partitions, with one pass over the stored keys."""
        current = self.latest()
        if current.appended:
            changes = self._newest_appended(current)
            replaced = self._partitions(current).join(changes, current.key, "left_semi")
            self._rewrite(
                current,
                changes,
                current.key,
                self.partitions_of(replaced.unionByName(changes)),
            )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {value for (value,) in df.select(self.partition).distinct().collect()}

    def superseded(self) -> list[str]:
        """List folders and commit files unused by the current version. They are safe to delete while no job runs."""
        referenced = self.latest().paths
        paths = {
            f"commits/{name}"
            for name in files.list_names(
                self.spark, files.join(self.path, "commits"), "*.json"
            )
        }
        for name in files.list_names(self.spark, files.join(self.path, "data")):
            in_use = any(path.startswith(f"data/{name}") for path in referenced)
            paths.update(
                self._partition_folders(f"data/{name}").values()
                if in_use
                else [f"data/{name}"]
            )
        return [files.join(self.path, path) for path in sorted(paths - referenced)]

    def _scan(self, commit: Commit, folders: Collection[str]) -> DataFrame:
        paths = [files.join(self.path, folder) for folder in folders]
        return self.spark.read.schema(to_ddl_schema(commit.columns)).parquet(*paths)

    def _partitions(
        self, commit: Commit, partitions: Collection[str] | None = None
    ) -> DataFrame:
        folders = [
            folder
            for value, folder in commit.folders.items()
            if partitions is None or value in partitions
        ]
        return self._scan(commit, folders)

    def _newest_appended(self, commit: Commit) -> DataFrame:
        indexed_folders = enumerate(commit.appended)
        batches = [
            self._scan(commit, [folder]).withColumn("_turn", F.lit(index))
            for index, folder in indexed_folders
        ]
        latest_row = F.max_by(F.struct(*commit.columns), "_turn").alias("_row")
        return union_all(batches).groupBy(commit.key).agg(latest_row).select("_row.*")

    def _rewrite(
        self, current: Commit, changes: DataFrame, key: str, partitions: Collection[str]
    ) -> None:
        unchanged_df = self._partitions(current, partitions).join(
            changes, key, "left_anti"
        )
        unaffected = {
            value: folder
            for value, folder in current.folders.items()
            if value not in partitions
        }
        self._commit(
            replace(
                current,
                folders=unaffected | self._write(unchanged_df.unionByName(changes)),
                appended=[],
            )
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = f"data/{uuid.uuid4().hex}"
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        rebalanced = df.withColumn(_PARTITION_COLUMN, self.partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(
            files.join(self.path, folder)
        )
        partition_folders = self._partition_folders(folder)
        self._own_paths.update([folder, *partition_folders.values()])
        return partition_folders

    def _partition_folders(self, folder: str) -> dict[str, str]:
        names = files.list_names(
            self.spark, files.join(self.path, folder), f"{_PARTITION_COLUMN}=*"
        )
        return {
            unquote(name.partition("=")[2]): files.join(folder, name) for name in names
        }

    def _commit(self, pending: Commit) -> None:
        """Publish ``pending`` as the next version and delete this writer's files that no retained version uses."""
        commit = replace(pending, version=pending.version + 1)
        name = f"{commit.version:010}.json"
        files.publish_json(
            self.spark, files.join(self.path, "commits"), name, asdict(commit)
        )
        self._own_paths.add(f"commits/{name}")
        self._recent = [*self._recent, commit][-RETAINED_VERSIONS:]
        referenced = {
            ref
            for recent in self._recent
            for path in recent.paths
            for ref in (path, path.rpartition("/")[0])
        }
        for path in self._own_paths - referenced:
            files.remove(self.spark, files.join(self.path, path))
        self._own_paths &= referenced
