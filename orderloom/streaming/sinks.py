"""Write streams to tables without losing or duplicating rows on restart."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom.runtime import is_local, create_small_dataframe
from orderloom.sources import files
from orderloom.sources.stored import VersionedTable

# Each default applies only if the session doesn't already set it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


class StreamSink:
    """A folder that holds a stream's ``table`` and its ``checkpoint``. Each method runs a stream and returns the table.

    By default a run processes all available data and stops. If ``every`` is set, for example to ``"1 minute"``, it
    instead polls for new files at that interval until it is stopped.
    """

    def __init__(self, spark: SparkSession, folder: str, every: str | None = None):
        self.spark = spark
        self.table_path = files.join(folder, "table")
        self._checkpoint = files.join(folder, "checkpoint")
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def append(self, stream: DataFrame) -> DataFrame:
        """Append the stream's rows exactly once to a Parquet table."""
        self._run(stream.writeStream.format("parquet").option("path", self.table_path))
        return self.spark.read.schema(stream.schema).parquet(self.table_path)

    def upsert(
        self, aggregate: DataFrame, key: str, partition: Column, compact_every: int = 60
    ) -> DataFrame:
        """Upsert a large streaming aggregate into a table with one current row per key.

        Each micro-batch only appends its changed rows. They are compacted into their partitions every ``compact_every``
        batches, and when the run ends. A batch holds the full new state of its keys, so replays are idempotent.
        """
        table = VersionedTable(self.spark, self.table_path, partition)

        def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
            table.append(batch, key)
            if len(table.latest().appended) >= compact_every:
                table.compact()

        self._run(aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch))
        table.compact()
        return (
            table.read()
            if table.exists()
            else create_small_dataframe(self.spark, [], aggregate.schema)
        )

    def replace(
        self,
        aggregate: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Overwrite the table after each micro-batch with ``transform`` applied to an aggregate that stays small."""
        table = VersionedTable(self.spark, self.table_path)
        writer = aggregate.writeStream.outputMode("complete")
        self._run(
            writer.foreachBatch(
                lambda batch, _batch_id: table.overwrite(transform(batch))
            )
        )
        return (
            table.read()
            if table.exists()
            else transform(create_small_dataframe(self.spark, [], aggregate.schema))
        )

    def _run(self, writer: DataStreamWriter) -> None:
        with _use_state_store_defaults(self.spark):
            query = writer.trigger(**self._trigger).start(
                checkpointLocation=self._checkpoint
            )
        query.awaitTermination()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults to the session. A query copies the settings at start and keeps them."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Streaming never coalesces small shuffle partitions, and 200 state stores would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
