"""Training examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row belongs to ``fold``, using the CRC-32 of its ``doc_id`` string modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, label, text)`` for at most ``max_examples`` documents whose ``labels[label_col]`` is 0 or 1.

    Documents with the smallest id hashes are selected, so the sample is uniform and deterministic.
    """
    valid = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sampled = (
        valid.distinct().orderBy(F.xxhash64("doc_id"), "label").limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", "label").agg(
        F.max(F.col("text").cast("string")).alias("text")
    )
