"""Corpus readers and settings shared by the reports and the pipeline.

A corpus folder contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.labelled import in_fold
from orderloom.llm.toxicity import Lexicon, learn_lexicon
from orderloom.sources import files

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 24

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
# The number of folds, and the index of the fold held out from training.
TOXICITY_HELD_OUT = (5, 0)
QUALITY_HELD_OUT = (4, 2)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus folder."""
    return spark.read.parquet(files.join(corpus_dir, f"{name}.parquet"))


def read_training_labels(
    spark: SparkSession, corpus_dir: str, held_out: tuple[int, int]
) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, corpus_dir, "labels").filter(~in_fold(*held_out))


def train_toxicity_lexicon(spark: SparkSession, corpus_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the corpus's training labels."""
    labels_df = read_training_labels(spark, corpus_dir, TOXICITY_HELD_OUT)
    return learn_lexicon(read_table(spark, corpus_dir, "documents"), labels_df)
