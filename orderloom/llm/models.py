"""Save and load trained models so they can be applied to other corpora in later sessions.

Each model is saved to a new folder on any file system Spark can write to. ``model.json`` is written last and
atomically, so a folder without it is incomplete. Nothing is pickled, and saved lexicons are human-readable.
"""

from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from orderloom.llm.backoff import NgramCounts
from orderloom.llm.quality import ByteConvNet
from orderloom.llm.toxicity import Lexicon
from orderloom.sources import files

Model = Lexicon | ByteConvNet | NgramCounts

_METADATA_FILE = "model.json"
_COUNT_TABLE = "counts.parquet"


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a model to ``folder``, which must not already contain one."""
    match model:
        case Lexicon():
            metadata = {"kind": "lexicon", **asdict(model)}
        case ByteConvNet():
            metadata = {
                "kind": "network",
                **{name: array.tolist() for name, array in asdict(model).items()},
            }
        case NgramCounts():
            model.table.write.parquet(files.join(folder, _COUNT_TABLE))
            metadata = {
                "kind": "ngram_counts",
                "order": model.order,
                "buckets": model.buckets,
            }
        case _:
            raise TypeError(f"Cannot store a {type(model).__name__}")
    files.publish_json(spark, folder, _METADATA_FILE, metadata)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model written by :func:`save_model`. It reproduces the original model's scores exactly."""
    metadata = files.read_json(spark, files.join(folder, _METADATA_FILE))
    match metadata.pop("kind"):
        case "lexicon":
            return Lexicon(
                metadata["weights"],
                tuple(metadata["exceptions"]),
                metadata["half_load"],
            )
        case "network":
            return ByteConvNet(
                **{
                    name: np.array(values, np.float32)
                    for name, values in metadata.items()
                }
            )
        case "ngram_counts":
            return NgramCounts(
                spark.read.parquet(files.join(folder, _COUNT_TABLE)), **metadata
            )
        case kind:
            raise ValueError(f"{folder} holds a model of the unknown kind {kind!r}")
