"""Reports that run each operator on a full corpus table and return one flat row per document or vector."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import corpus, personal_data, secret_scan
from orderloom.llm.backoff import score_against_rest
from orderloom.llm.corpus import read_table
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.labelled import in_fold
from orderloom.llm.minhash import OddSketchMinHash, near_duplicate_classes
from orderloom.llm.mixing import cycling_weights, plan_mix
from orderloom.llm.pivots import near_duplicate_vectors
from orderloom.llm.quality import score_quality, train_quality_model
from orderloom.llm.sharding import hilbert_shards
from orderloom.llm.toxicity import score_toxicity


def _to_predictions(
    scored: DataFrame, score_col: str, threshold: float, held_out_fold: tuple[int, int]
) -> DataFrame:
    return scored.select(
        "doc_id",
        in_fold(*held_out_fold).alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    )


def _summarize_spans(annotated: DataFrame, basic_kinds: Sequence[str]) -> DataFrame:
    """Return span counts per basic kind, a digest of those spans, and all spans formatted as ``kind:start:end,...``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return annotated.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in basic_kinds
        ),
        F.sha2(format_spans(filter_spans(*basic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document's class of near duplicates, by word pairs and a similarity of 0.8."""
    return near_duplicate_classes(
        read_table(spark, corpus_dir, "documents"), OddSketchMinHash(shingle_words=2)
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, along with its source's size and target."""
    mix_plan = plan_mix(
        read_table(spark, corpus_dir, "documents"),
        cycling_weights(corpus.SOURCE_WEIGHTS),
    )
    sampled_words = F.col("size") * F.col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        read_table(spark, corpus_dir, "documents"),
        corpus.train_toxicity_lexicon(spark, corpus_dir),
    )
    return _to_predictions(
        scored, "toxicity", corpus.TOXICITY_THRESHOLD, corpus.TOXICITY_HELD_OUT
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the locations of plaintext and encoded secrets in each document, without exposing their values."""
    return _summarize_spans(
        secret_scan.find_secrets(read_table(spark, corpus_dir, "documents")),
        secret_scan.PLAIN_KINDS,
    )


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each vector's links and class of near duplicates, by a cosine of 0.9."""
    return near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a trigram model trained on all other documents."""
    return score_against_rest(read_table(spark, corpus_dir, "documents"))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and a summary of the matched items."""
    contamination = find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, corpus_dir, "documents")
    network = train_quality_model(
        docs, corpus.read_training_labels(spark, corpus_dir, corpus.QUALITY_HELD_OUT)
    )
    scored = score_quality(docs, network)
    return _to_predictions(
        scored, "quality_score", corpus.QUALITY_THRESHOLD, corpus.QUALITY_HELD_OUT
    )


def personal_data_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the locations of personal data in each document, without exposing the values."""
    annotated = personal_data.find_personal_data(
        read_table(spark, corpus_dir, "documents")
    )
    return _summarize_spans(annotated, personal_data.BASIC_KINDS)


def shard_assignments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot. ``grown_shard`` is null because adding a shard moves every boundary."""
    return hilbert_shards(
        read_table(spark, corpus_dir, "documents"), corpus.SHARDS, balance="bytes"
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
