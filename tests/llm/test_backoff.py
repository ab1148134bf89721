import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import reports
from orderloom.llm.backoff import (
    count_ngrams,
    assign_shards,
    score_against_rest,
    score_documents,
)
from orderloom.llm.packing import pack, pack_ascending, unpack, unpack_ascending
from tests.llm.corpora import make_text

TEXTS = [
    *(make_text(3 * i, i, vocabulary=25) for i in range(60)),
    None,
    "",
    "Rare, RARE words",
    "é-ü é ü",
    "ba " * 50,
]


def tokens(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def ngrams(texts, order):
    return Counter(
        tuple(words[start : start + n])
        for words in map(tokens, texts)
        for n in range(order + 1)
        for start in range(len(words) - max(n, 1) + 1)
    )


def reference_backoff_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = tokens(text)
    return sum(
        math.log10(score(tuple(words[max(0, end - order) : end])))
        for end in range(1, len(words) + 1)
    )


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 1 << 20), (3, 1 << 20), (5, 1000)]
)
def test_leave_one_out_scores_match_reference(corpus, order, shard_bytes):
    rows = (
        score_against_rest(corpus(TEXTS), order, shard_bytes=shard_bytes)
        .orderBy("doc_id")
        .collect()
    )
    counts = ngrams(TEXTS, order)
    expected = [
        reference_backoff_score(text, counts - ngrams([text], order), order)
        for text in TEXTS
    ]
    assert [row.log10_score for row in rows] == pytest.approx(expected)
    assert [row.n_words for row in rows] == [len(tokens(text)) for text in TEXTS]
    assert [row.perplexity is None for row in rows] == [
        row.n_words == 0 for row in rows
    ]


def test_model_scores_separate_corpus(corpus):
    model = count_ngrams(corpus(["a b c", "a b d", "b c"]))
    rows = (
        score_documents(corpus(["a b c", "d b c", "a z"]), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        2 / 8 * 1 * 1 / 2,
        1 / 8 * (0.4 * 3 / 8) * (0.4 * 2 / 3),
        2 / 8 * (0.4 * 0.4 / 8),
    ]
    assert [10**row.log10_score for row in rows] == pytest.approx(expected)
    assert rows[0].perplexity == pytest.approx(2)


def test_empty_model_treats_all_words_as_out_of_vocabulary(corpus):
    (row,) = score_documents(corpus(["a b"]), count_ngrams(corpus([]))).collect()
    assert 10**row.log10_score == pytest.approx(0.4**3)


def test_duplicate_texts_with_null_ids_are_sharded_without_skew_and_all_scored(table):
    rows = [(None, "a b c")] * 400 + [(1, "a b d")]
    docs = table("doc_id long, text string", rows)
    shard_sizes = [
        row["count"]
        for row in assign_shards(docs, 1 << 20)[0].groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) < 100

    texts = [text for _, text in rows]
    expected = [
        reference_backoff_score(text, ngrams(texts, 3) - ngrams([text], 3), 3)
        for text in ("a b c", "a b d")
    ]
    scores = [
        row.log10_score for row in score_against_rest(docs).orderBy("doc_id").collect()
    ]
    assert scores == pytest.approx(expected[:1] * 400 + expected[1:])


def test_texts_and_ngrams_are_each_shuffled_once(spark, sample_dir):
    report = reports.language_model_scores(spark, sample_dir)
    assert (
        len(report.collect())
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
    plan = (
        report._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**56 - 1)).map(sorted)))
def test_packing_round_trips(lists):
    values = np.array([value for cell in lists for value in cell], np.uint64)
    offsets = np.cumsum([0, *map(len, lists)])
    for encode, decode in ((pack, unpack), (pack_ascending, unpack_ascending)):
        assert [part.tolist() for part in decode(encode(values, offsets))] == [
            values.tolist(),
            offsets.tolist(),
        ]


def test_unpack_handles_sliced_and_chunked_arrays():
    packed = pack(np.array([1, 300, 2**40, 7]), np.array([0, 1, 3, 3, 4]))
    cases = [
        (packed[1:3], [[300, 2**40], [0, 2, 2]]),
        (pa.chunked_array([packed[3:], packed[:1]]), [[7, 1], [0, 1, 2]]),
        (pa.chunked_array([], pa.binary()), [[], [0]]),
    ]
    for column, expected in cases:
        assert [part.tolist() for part in unpack(column)] == expected


def test_unpack_handles_mixed_encoding_orders():
    lists = [
        [0, 0, 0],
        [],
        [2**56 - 1] * 3,
        [1, 1, 2**56 - 3],
        [2**53 + 1, 2**54 - 1, 0],
        [7],
    ]
    packed = pa.chunked_array(
        [
            pack(np.array(values, np.uint64), np.array([0, len(values)]))
            for values in lists
        ]
    )
    values, offsets = unpack(packed)
    assert [part.tolist() for part in np.split(values, offsets[1:-1])] == lists


@pytest.mark.parametrize("count", [1000, 3000, 100_000])
def test_hashed_keys_compress_close_to_entropy_bound(count):
    keys = np.sort(
        np.random.default_rng(0).integers(2**40, size=count, dtype=np.uint64)
    )
    (packed,) = pack_ascending(keys, np.array([0, count])).to_pylist()
    assert 8 * len(packed) / count < math.log2(math.e * 2**40 / count) + 0.5
