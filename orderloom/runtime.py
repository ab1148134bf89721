"""Runtime utilities for Spark jobs: session setup, shared scratch storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources import files

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16
# Intermediate tables are mostly IDs and hashes, which Spark's default codec fails to compress.
SCRATCH_COMPRESSION = "zstd"

SOURCE_BYTES_PER_BUCKET = 32 * 2**20
# Each task writes one file per bucket. Above this bucket count, a shuffle is cheaper than the small files.
MAX_UNSHUFFLED_BUCKETS = 512
# A bucket is skewed if its row count exceeds both this threshold and twice the mean bucket size.
CROWDED_BUCKET_ROWS = 500_000

_SCOPED_TABLES: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("scoped_tables")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution, which the joins rely on to handle skew."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # A job generates several hundred classes; the default cache size of 100 causes repeated recompilation.
        "spark.sql.codegen.cache.maxEntries": "4000",
        # Recording the Python call site of each expression makes wide plans several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("orderloom").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _create_local_temp_folder() -> str:
    return "file://" + tempfile.mkdtemp(prefix="orderloom-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors, without modifying the session config.

    The folder must be configured except in local mode, which falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _create_local_temp_folder()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return files.join(
        get_shared_folder(spark), f"orderloom-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss and gives the optimizer size statistics for choosing join
    strategies. It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path, compression=SCRATCH_COMPRESSION)
    return _read_scratch(df, path)


def estimate_bucket_count(spark: SparkSession, source_bytes: int) -> int:
    """Estimate from the input size how many buckets are needed to use all cores and fit each in task memory."""
    return max(
        spark.sparkContext.defaultParallelism,
        -(-source_bytes // SOURCE_BYTES_PER_BUCKET),
    )


def materialize_bucketed(
    df: DataFrame, key: str, buckets: int
) -> tuple[DataFrame, bool]:
    """:func:`materialize` ``df`` bucketed by ``key``, so that aggregations and joins on that key avoid a shuffle.

    Returns the DataFrame and whether it is bucketed. If hot keys skew a bucket, the files are read as an
    unbucketed table instead, which Spark partitions as usual.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    table_name = f"orderloom_step_{uuid.uuid4().hex}"
    output_df = df.repartition(buckets, key) if buckets > MAX_UNSHUFFLED_BUCKETS else df
    output_df.write.bucketBy(buckets, key).saveAsTable(
        table_name, "parquet", path=path, compression=SCRATCH_COMPRESSION
    )
    try:
        bucketed_df = spark.table(table_name)
    finally:
        # Spark only reads bucketing metadata from the catalog. The plan and files remain valid after the drop.
        spark.sql(f"DROP TABLE {table_name}")
    unbucketed_df = _read_scratch(df, path)
    bucket_sizes = unbucketed_df.groupBy(F.pmod(F.hash(key), F.lit(buckets))).count()
    max_bucket_rows, total_rows = bucket_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    is_balanced = total_rows is None or max_bucket_rows <= max(
        CROWDED_BUCKET_ROWS, 2 * total_rows / buckets
    )
    return (bucketed_df if is_balanced else unbucketed_df), is_balanced


def _read_scratch(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    files.remove_at_exit(spark, path)
    _SCOPED_TABLES.get([]).append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in a block or decorated job on exit. Its result must not depend on them."""
    tables = []
    token = _SCOPED_TABLES.set(tables)
    try:
        yield
    finally:
        _SCOPED_TABLES.reset(token)
        for spark, path in tables:
            files.remove(spark, path)


def materialize_result(build_plan: Callable[[], DataFrame]) -> DataFrame:
    """Build and :func:`materialize` a DataFrame, then delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_plan())


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it doesn't start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Returns the results keyed by name. Exceptions are raised only after all actions have finished, so no writes
    are still in progress when the caller retries.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
