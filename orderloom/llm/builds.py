"""Run pipeline stages with checkpoints in a persistent folder, so that an interrupted build can resume.

Each attempt at a step writes to its own folder. The step is complete once its commit marker, ``<step>.json``, points
to that folder. Nothing is overwritten or deleted; folders without a marker are orphans from interrupted attempts.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.corpus import read_table
from orderloom.llm.sharding import read_shards, shard_manifest, write_shards
from orderloom.runtime import scratch_scope, create_small_dataframe
from orderloom.sources import files

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
Writer = Callable[[DataFrame, str], None]

_INPUT_GLOB = "{documents,labels,benchmark}.parquet"
_BUILD_PLAN_FILE = "build.json"


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


class CorpusBuild:
    """Manages a corpus build's output folder: each stage's documents, the final shards and their manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def run(self, stages: Sequence[tuple[str, Stage]], corpus_dir: str) -> DataFrame:
        """Run any incomplete steps and return each stage's ``rows_in`` and ``rows_out``.

        The last stage must assign shards. Raises ``ValueError`` if the build was started with different stages
        or inputs.
        """
        docs, stage_counts = read_table(self.spark, corpus_dir, "documents"), []
        self._claim([name for name, _ in stages], corpus_dir)
        for name, stage in stages:
            self._once(name, partial(stage, self.spark, docs, corpus_dir))
            output_df = self.table(name)
            stage_counts.append((name, docs.count(), output_df.count()))
            docs = output_df
        self._once("shards", lambda: docs, write_shards)
        self._once("manifest", partial(shard_manifest, docs))
        return create_small_dataframe(
            self.spark, stage_counts, "stage string, rows_in long, rows_out long"
        )

    def folder_of(self, step: str) -> str:
        """Return the output path of a completed step: a stage name, ``shards`` or ``manifest``."""
        return files.join(
            self.path,
            files.read_json(self.spark, files.join(self.path, f"{step}.json"))[
                "folder"
            ],
        )

    def table(self, step: str) -> DataFrame:
        """Read the output of a completed step."""
        return self.spark.read.parquet(self.folder_of(step))

    def select(self, ranges: Mapping[str, tuple]) -> DataFrame:
        """Query the shards with :func:`read_shards`. The build must be complete and contain at least one document."""
        return read_shards(self.folder_of("shards"), self.table("manifest"), ranges)

    def _claim(self, stage_names: list[str], corpus_dir: str) -> None:
        input_names = files.list_names(self.spark, corpus_dir, _INPUT_GLOB)
        fingerprints = {
            name: files.fingerprint(self.spark, files.join(corpus_dir, name))
            for name in input_names
        }
        plan = {"stages": stage_names, "inputs": fingerprints}
        plan_path = files.join(self.path, _BUILD_PLAN_FILE)
        if not files.exists(self.spark, plan_path):
            files.publish_json(self.spark, self.path, _BUILD_PLAN_FILE, plan)
        elif files.read_json(self.spark, plan_path) != plan:
            raise ValueError(
                f"{self.path} was begun with other stages or inputs; build into a new folder"
            )

    def _once(
        self,
        step: str,
        builder: Callable[[], DataFrame],
        writer: Writer = _write_parquet,
    ) -> None:
        if files.exists(self.spark, files.join(self.path, f"{step}.json")):
            log.info("%s is already done", step)
            return
        log.info("Running %s", step)
        attempt_folder = f"{step}-{uuid.uuid4().hex[:12]}"
        with scratch_scope():
            writer(builder(), files.join(self.path, attempt_folder))
        files.publish_json(
            self.spark, self.path, f"{step}.json", {"folder": attempt_folder}
        )
