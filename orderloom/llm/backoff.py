"""Stupid Backoff language model scoring (Brants et al., 2007), implemented as a count, a join and a sum.

::

    documents -> n-grams by hash bucket -> count table of each bucket
                          '--------- join on the n-gram ---------'  -> log scores summed per document

A corpus has several n-grams per word, so one Spark row per n-gram would be many times larger than the input.
Instead, documents are hash-partitioned into shards. Each shard pre-aggregates its n-gram counts, which also avoids
skew from frequent n-grams, and emits one row of packed keys per bucket. Shards are assigned up front, so task
retries produce the same rows. Counts are never broadcast, and only the corpus size is collected to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import deduplicate_by_id, get_shuffle_partitions
from orderloom.llm.packing import pack, pack_ascending, unpack, unpack_ascending
from orderloom.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    extend_hashes,
    split_words,
)
from orderloom.runtime import materialize

SHARD_BYTES = 4 << 20
SHARDS_PER_BUCKET = 2
KEY_BITS = 40
"""Number of hash bits that identify an n-gram within a bucket. About one in a million collides and shares a count."""

_KEY_MASK = np.uint64(2**KEY_BITS - 1)
_TOTAL_WORDS_KEY = np.zeros(1, np.uint64)
"""Reserved key for the empty n-gram, whose count is the total number of words."""


@dataclass(frozen=True)
class NgramCounts:
    """Counts of all n-grams up to ``order``. ``table`` has one row of packed ``keys`` and ``counts`` per ``bucket``."""

    table: DataFrame
    order: int
    buckets: int


def _count_within_document(
    ngram_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return each n-gram's frequency within its own document. ``doc_indices`` must be sorted ascending."""
    # Sorting the IDs with their positions packed into the low bits is several times faster than an argsort.
    sorted_keys = np.sort(ngram_ids << 32 | np.arange(len(ngram_ids)))
    positions = sorted_keys & (2**32 - 1)
    run_starts = np.flatnonzero(
        np.diff(sorted_keys - positions + doc_indices[positions], prepend=-1)
    )
    run_lengths = np.diff(run_starts, append=len(ngram_ids))
    counts = np.empty_like(ngram_ids)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


@dataclass(frozen=True)
class _NgramShardProcessor:
    """Counts n-grams and scores documents within a single shard."""

    order: int
    buckets: int

    def _keys(self, words: TokenizedTexts) -> list[np.ndarray]:
        """Return hash keys for each n-gram length, skipping n-grams that cross a document boundary.

        A key's high bits identify its bucket.
        """
        word_hashes = words.hashes()
        word_positions = words.places()
        ngram_hashes = np.zeros_like(word_hashes)
        keys = []
        for context_length in range(self.order):
            ngram_hashes = extend_hashes(np.roll(ngram_hashes, 1), word_hashes)
            keys.append(
                ngram_hashes[word_positions >= context_length]
                % np.uint64((self.buckets << KEY_BITS) - 1)
                + np.uint64(1)
            )
        return keys

    def explode(self, shard: pa.Table) -> pa.Table:
        """Return the shard's distinct n-grams and their counts, packed into one row per bucket."""
        words = split_words(shard["text"], NOT_ALPHANUMERIC)
        keys, counts = np.unique(
            np.concatenate([_TOTAL_WORDS_KEY, *self._keys(words)]), return_counts=True
        )
        counts[0] = len(words.symbols)
        bucket_ids = (keys >> np.uint64(KEY_BITS)).astype(np.int64)
        offsets = np.append(np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(keys))
        packed = {
            "keys": pack_ascending(keys & _KEY_MASK, offsets),
            "counts": pack(counts, offsets),
        }
        shard_ids = pa.repeat(shard["shard"][0], len(offsets) - 1)
        return pa.table(
            {"shard": shard_ids, "bucket": bucket_ids[offsets[:-1]], **packed}
        )

    def score(
        self, shard: pa.Table, joined_counts: pa.Table, discount: float, leave_out: bool
    ) -> pa.Table:
        """Sum the log scores per document. ``joined_counts`` holds the corpus counts in :meth:`explode` order."""
        words = split_words(shard["text"], NOT_ALPHANUMERIC)
        doc_indices = words.owners()
        word_positions = words.places()
        keys_by_length = self._keys(words)
        all_ngram_ids = np.unique(
            np.concatenate([_TOTAL_WORDS_KEY, *keys_by_length]), return_inverse=True
        )[1][1:]
        corpus_counts = unpack(joined_counts.sort_by("bucket")["counts"])[0].astype(
            np.int64
        )

        total_words = np.maximum(
            corpus_counts[0] - words.counts[doc_indices] * leave_out, 1
        )
        scores = 1 / total_words
        context_counts = total_words
        for context_length, ngram_ids in enumerate(
            np.split(
                all_ngram_ids,
                np.cumsum([len(keys) for keys in keys_by_length[:-1]], dtype=int),
            )
        ):
            indices = np.flatnonzero(word_positions >= context_length)
            counts = corpus_counts[ngram_ids] - (
                _count_within_document(ngram_ids, doc_indices[indices])
                if leave_out
                else 0
            )
            scores[indices] = np.where(
                counts > 0,
                counts / np.maximum(context_counts[indices], counts.clip(1)),
                discount * scores[indices],
            )
            context_counts = np.zeros(len(word_positions) + 1, np.int64)
            context_counts[indices + 1] = counts
        log_scores = np.bincount(doc_indices, np.log10(scores), len(shard)).astype(
            float
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_words": words.counts,
                "log10_score": log_scores,
            }
        )


def assign_shards(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with a ``shard`` column, and a bucket count based on the corpus size."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    total_bytes, null_id_count = docs.agg(
        F.sum(row_bytes), F.count_if(F.isnull("doc_id"))
    ).first()
    num_shards = max(
        math.ceil((total_bytes or 0) / shard_bytes), get_shuffle_partitions(docs)
    )
    num_buckets = min(math.ceil(num_shards / SHARDS_PER_BUCKET), 2 ** (64 - KEY_BITS))

    def add_shard_column(rows: DataFrame, shard_key: Column) -> DataFrame:
        return rows.withColumn("shard", F.pmod(F.xxhash64(shard_key), num_shards))

    sharded_df = add_shard_column(deduplicate_by_id(docs, "doc_id"), F.col("doc_id"))
    if null_id_count:
        # Identical texts with null IDs are indistinguishable, so use a surrogate key and materialize to keep it stable.
        null_id_df = materialize(
            add_shard_column(
                docs.filter("doc_id IS NULL"), F.monotonically_increasing_id()
            )
        )
        sharded_df = sharded_df.filter("doc_id IS NOT NULL").union(null_id_df)
    return sharded_df, num_buckets


def _explode_ngrams(
    sharded_df: DataFrame, processor: _NgramShardProcessor
) -> DataFrame:
    if processor.order < 1:
        raise ValueError("The order is at least 1")
    schema = "shard long, bucket long, keys binary, counts binary"
    return sharded_df.groupBy("shard").applyInArrow(
        lambda shard: processor.explode(shard), schema
    )


def _aggregate_counts(exploded_df: DataFrame, min_count: int) -> DataFrame:
    def sum_bucket_counts(rows: pa.Table) -> pa.Table:
        keys, ngram_ids = np.unique(
            unpack_ascending(rows["keys"])[0], return_inverse=True
        )
        counts = np.bincount(ngram_ids, unpack(rows["counts"])[0])
        keys = keys[counts >= min_count]
        counts = counts[counts >= min_count]
        offsets = np.array([0, len(keys)])
        packed = {
            "keys": pack_ascending(keys, offsets),
            "counts": pack(counts, offsets),
        }
        return pa.table({"bucket": rows["bucket"][:1], **packed})

    return exploded_df.groupBy("bucket").applyInArrow(
        sum_bucket_counts, "bucket long, keys binary, counts binary"
    )


def _join_bucket(rows: pa.Table, table: pa.Table) -> pa.Table:
    """Left-join one bucket's exploded n-grams to its count table. Keys are dropped to avoid shuffling them back."""
    lookup_keys, offsets = unpack_ascending(rows["keys"])
    keys = np.append(unpack_ascending(table["keys"])[0], _KEY_MASK + np.uint64(1))
    counts = np.append(unpack(table["counts"])[0], np.uint64(0))
    indices = np.searchsorted(keys, lookup_keys)
    return rows.select(["shard", "bucket"]).append_column(
        "counts", pack(counts[indices] * (keys[indices] == lookup_keys), offsets)
    )


def _score_shards(
    sharded_df: DataFrame,
    exploded_df: DataFrame,
    model: NgramCounts,
    discount: float,
    leave_out: bool,
) -> DataFrame:
    processor = _NgramShardProcessor(model.order, model.buckets)
    by_bucket = exploded_df.groupBy("bucket").cogroup(model.table.groupBy("bucket"))
    joined_df = by_bucket.applyInArrow(
        _join_bucket, "shard long, bucket long, counts binary"
    )
    scores_df = (
        sharded_df.groupBy("shard")
        .cogroup(joined_df.groupBy("shard"))
        .applyInArrow(
            lambda shard, counts: processor.score(shard, counts, discount, leave_out),
            "doc_id long, n_words long, log10_score double",
        )
    )
    return scores_df.withColumn(
        "perplexity", F.pow(F.lit(10), -F.try_divide("log10_score", "n_words"))
    )


def count_ngrams(
    docs: DataFrame, order: int = 3, min_count: int = 1, shard_bytes: int = SHARD_BYTES
) -> NgramCounts:
    """Count n-grams across all documents. Save the result with :mod:`orderloom.llm.models` to score several corpora."""
    sharded_df, num_buckets = assign_shards(docs, shard_bytes)
    return NgramCounts(
        _aggregate_counts(
            _explode_ngrams(sharded_df, _NgramShardProcessor(order, num_buckets)),
            min_count,
        ),
        order,
        num_buckets,
    )


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    discount: float = 0.4,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score each document with ``model``, returning ``doc_id``, ``n_words``, ``log10_score`` and ``perplexity``.

    Words are runs of letters and digits, with A-Z lowercased. A word's score is the count of the longest known
    n-gram ending in it, divided by the count of that n-gram's context and multiplied by ``discount`` for each
    available context word dropped. An out-of-vocabulary word backs off once more, to 1 / total word count.

    A text that is null or has no words scores 0, with a null perplexity. Texts are never truncated. Rows are
    deduplicated by ID, keeping the longest text; rows with a null ID are scored individually. Other columns are
    ignored, and empty input produces empty output.
    """
    sharded_df, _ = assign_shards(docs, shard_bytes)
    return _score_shards(
        sharded_df,
        _explode_ngrams(sharded_df, _NgramShardProcessor(model.order, model.buckets)),
        model,
        discount,
        leave_out=False,
    )


def score_against_rest(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.4,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Compute leave-one-out scores: like :func:`score_documents`, but using the counts from all other documents.

    If its own n-grams were counted, a document would never back off and gibberish would score as highly probable.
    Singleton n-grams are pruned from the count table because their leave-one-out count is always zero.
    """
    sharded_df, num_buckets = assign_shards(docs, shard_bytes)
    exploded_df = _explode_ngrams(sharded_df, _NgramShardProcessor(order, num_buckets))
    return _score_shards(
        sharded_df,
        exploded_df,
        NgramCounts(_aggregate_counts(exploded_df, 2), order, num_buckets),
        discount,
        leave_out=True,
    )
