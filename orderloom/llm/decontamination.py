"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. Benchmark n-grams are matched
by backward search, and their occurrences are located and merged into spans. The corpus is not shuffled.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.fm_index import FMIndex
from orderloom.llm.frames import annotate, restore_columns, stash_columns
from orderloom.llm.spans import merge_ranges
from orderloom.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize

SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_FINDINGS_SCHEMA = """n_words long, n_hit long, item_ids array<string>, word_ranges array<array<long>>,
    spans array<struct<start: long, end: long>>, clean_text string"""
_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2


def _remove_byte_ranges(
    text: bytes, byte_ranges: list[tuple[int, int]]
) -> tuple[list[tuple[int, int]], str]:
    """Remove ascending byte ranges from ``text``. Return the ranges as code point offsets, and the remaining text."""
    spans = []
    clean_segments = []
    byte_offset = 0
    char_offset = 0
    for start, end in byte_ranges:
        clean_segments.append(text[byte_offset:start].decode(errors="replace"))
        span_start = char_offset + len(clean_segments[-1])
        byte_offset = end
        char_offset = span_start + len(text[start:end].decode(errors="replace"))
        spans.append((span_start, char_offset))
    return spans, "".join(
        [*clean_segments, text[byte_offset:].decode(errors="replace")]
    )


class _BenchmarkNgramIndex:
    """Sliding-window n-grams for one block of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"], NOT_ALPHANUMERIC)
        lengths = np.minimum(words.counts, window)[words.owners()]
        last_word_indices = np.flatnonzero(words.places() + 1 >= lengths)
        self.symbols = words.symbols
        self.vocabulary = words.vocabulary
        self.item_ids = items["item_id"].to_pylist()
        self.ends = last_word_indices + 1
        self.lengths = lengths[last_word_indices]
        self.items = words.owners()[last_word_indices]

    def _occurrences(self, words: TokenizedTexts) -> dict[int, tuple[list, set]]:
        """Map the index of each matching document to its matched word ranges and benchmark item IDs."""
        fm_index = FMIndex(
            np.insert(words.symbols + _FIRST_WORD, words.bounds[1:], _BETWEEN_DOCUMENTS)
        )
        shard_symbol_map = (
            pc.index_in(self.vocabulary, words.vocabulary)
            .fill_null(-_FIRST_WORD)
            .to_numpy()
            + _FIRST_WORD
        )
        rows, counts = fm_index.search(
            shard_symbol_map[self.symbols], self.ends, self.lengths
        )

        # Identical n-grams from different items share FM-index rows, so deduplicate them and locate each only once.
        item_ids_by_ngram = defaultdict(set)
        for *ngram, item_index in np.column_stack(
            [rows, counts, self.lengths, self.items]
        )[counts > 0].tolist():
            item_ids_by_ngram[tuple(ngram)].add(self.item_ids[item_index])
        rows, counts, lengths = (
            np.array(list(item_ids_by_ngram), np.int64).reshape(-1, 3).T
        )
        doc_offsets = words.bounds + np.arange(len(words.bounds))
        positions = fm_index.locate(rows, counts)
        ngram_indices = np.repeat(np.arange(len(rows)), counts)
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        starts = positions - doc_offsets[doc_indices]

        matches = defaultdict(lambda: ([], set()))
        items = list(item_ids_by_ngram.values())
        for doc_index, start, end in zip(
            doc_indices.tolist(),
            starts.tolist(),
            (starts + lengths[ngram_indices]).tolist(),
            strict=True,
        ):
            matches[doc_index][0].append((start, end))
        for doc_index, ngram in set(
            zip(doc_indices.tolist(), ngram_indices.tolist(), strict=True)
        ):
            matches[doc_index][1].update(items[ngram])
        return matches

    def search_shard(self, texts: pa.Array, previous_matches: pa.Array) -> dict:
        """Return the ``_FINDINGS_SCHEMA`` columns for a shard, merged with the matches from previous blocks.

        ``clean_text`` is null for unchanged texts.
        """
        words = split_words(texts, NOT_ALPHANUMERIC)
        matches = self._occurrences(words)
        for doc_index, previous in enumerate(previous_matches.to_pylist()):
            if previous:
                matches[doc_index][0].extend(map(tuple, previous["word_ranges"]))
                matches[doc_index][1].update(previous["item_ids"])

        defaults = {
            "n_hit": 0,
            "item_ids": [],
            "word_ranges": [],
            "spans": [],
            "clean_text": None,
        }
        result = {name: [value] * len(texts) for name, value in defaults.items()}
        for doc_index, (ranges, item_ids) in matches.items():
            merged_ranges = merge_ranges(ranges)
            word_offsets = (
                words.extents[words.bounds[doc_index] : words.bounds[doc_index + 1]]
                - words.text_starts[doc_index]
            )
            byte_ranges = [
                (word_offsets[start, 0], word_offsets[end - 1, 1])
                for start, end in merged_ranges
            ]
            result["spans"][doc_index], result["clean_text"][doc_index] = (
                _remove_byte_ranges(
                    texts[doc_index].as_buffer().to_pybytes(), byte_ranges
                )
            )
            result["word_ranges"][doc_index], result["item_ids"][doc_index] = (
                merged_ranges,
                sorted(item_ids - {None}),
            )
            result["n_hit"][doc_index] = sum(
                end - start for start, end in merged_ranges
            )
        return {"n_words": words.counts, **result}


def _match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Stash the documents' original columns and add match results. Only matches are materialized between blocks."""
    if window < 1:
        raise ValueError("A window holds at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).filter("text != ''")
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 32)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    texts_df = stash_columns(
        docs, text=F.col("text"), digest=F.sha2(F.col("text").cast("string"), 256)
    )
    null_matches = F.lit(None).cast(
        "struct<word_ranges: array<array<long>>, item_ids: array<string>>"
    )
    annotated_df = texts_df.withColumn("earlier", null_matches)
    for block in range(num_blocks):
        block_items_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        ).distinct()
        ngram_index = _BenchmarkNgramIndex(block_items_df.toArrow(), window)
        annotated_df = annotate(
            annotated_df,
            _FINDINGS_SCHEMA,
            ngram_index.search_shard,
            F.col("earlier"),
            piece_bytes=shard_bytes,
        )
        if block + 1 < num_blocks:
            matches_df = materialize(
                annotated_df.select(
                    "digest",
                    "n_hit",
                    F.struct("word_ranges", "item_ids").alias("earlier"),
                )
            )
            annotated_df = lookup_join(
                texts_df,
                matches_df.filter("n_hit > 0").drop("n_hit").distinct(),
                "digest",
            )
    return annotated_df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``clean_text`` for a benchmark ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is contaminated if
    it is part of a sequence matching ``window`` consecutive words of an item, or an entire shorter item. ``spans``
    gives the contaminated ranges as end-exclusive code point offsets, and ``clean_text`` has them removed.
    ``item_ids`` are sorted as strings.

    The benchmark's size is computed first, then it is sent to the tasks in blocks of about ``block_bytes``, with
    one corpus scan per block. A shard holds about ``shard_bytes`` of whole texts, or one longer text. Neither size
    affects the result.

    A null text has no words and stays null. Every row gets its own result, regardless of its ID. Duplicate items
    count once; an item with a null ID still matches but is not listed. An empty benchmark matches nothing.
    """
    annotated_df = _match_benchmark(docs, benchmark, window, block_bytes, shard_bytes)
    annotated_df = annotated_df.withColumn(
        "clean_text", F.coalesce("clean_text", "text")
    )
    return restore_columns(
        annotated_df, docs, ["n_words", "n_hit", "item_ids", "spans", "clean_text"]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    return restore_columns(
        _match_benchmark(
            docs, benchmark, window, BENCHMARK_BLOCK_BYTES, SHARD_BYTES
        ).filter("n_hit = 0"),
        docs,
        [],
    )
