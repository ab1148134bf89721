"""Five-stage pipeline that transforms a raw corpus into sharded training data.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. Texts are never truncated, and empty input produces empty output.

Run ``spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR`` to write the shards; run it again to resume.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import corpus
from orderloom.llm.builds import CorpusBuild
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.minhash import drop_near_duplicates
from orderloom.llm.mixing import cycling_weights, mix_sources
from orderloom.llm.sharding import hilbert_shards
from orderloom.llm.toxicity import drop_toxic
from orderloom.runtime import build_session, materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the corpus labels.

    Null texts, empty texts and duplicate rows are retained.
    """
    return drop_toxic(
        docs, corpus.train_toxicity_lexicon(spark, sf_dir), corpus.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Duplicate ids are reduced to one row. Texts without words and rows with a null id are retained unclustered.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null texts, empty texts and duplicate rows are retained.

    The entire document is dropped because the text around a leaked question often reveals the answer.
    """
    return drop_contaminated(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the word count."""
    return mix_sources(docs, cycling_weights(corpus.SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a shard slot, adding or replacing ``size``, ``curve_index``, ``shard`` and ``slot``."""
    return hilbert_shards(docs, corpus.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage to read."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Build a corpus in a persistent output directory and show each stage's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="a new folder, or that of a stopped build of the same corpus"
    )
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    CorpusBuild(build_session(), options.output_dir).run(
        STAGES, options.corpus_dir
    ).show(truncate=False)


if __name__ == "__main__":
    main()
