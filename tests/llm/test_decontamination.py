import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.decontamination import drop_contaminated, find_contamination
from orderloom.llm.fm_index import FMIndex
from tests.llm.corpora import LONG_TEXT, make_text

BENCHMARK_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(
        st.lists(st.integers(0, 9), min_size=1, max_size=4), min_size=1, max_size=20
    ),
    st.integers(1, 9),
)
def test_fm_index_matches_naive_search(text, phrases, sample_every):
    index = FMIndex(np.array(text, int), sample_every)
    lengths = np.array([len(phrase) for phrase in phrases])
    rows, counts = index.search(np.concatenate(phrases), np.cumsum(lengths), lengths)
    actual = [
        sorted(starts)
        for starts in np.split(index.locate(rows, counts), np.cumsum(counts)[:-1])
    ]
    assert actual == [
        [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
        for phrase in phrases
    ]


def brute_force_overlap(text, items, window):
    def tokenize(value):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (value or "").encode().lower())

    doc_tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        n = min(window, len(item_tokens))
        item_ngrams = {
            tuple(item_tokens[i : i + n]) for i in range(len(item_tokens) - n + 1)
        } - {()}
        for start in (
            i
            for i in range(len(doc_tokens))
            if tuple(doc_tokens[i : i + n]) in item_ngrams
        ):
            hit_positions.update(range(start, start + n))
            item_ids.add(str(item_id))
    return len(doc_tokens), len(hit_positions), sorted(item_ids - {"None"})


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 600, "shard_bytes": 1500}], ids=["whole", "in blocks"]
)
def test_contamination_hits_match_brute_force(table, corpus, sizes):
    items = [(i, make_text(2 + i % 9, i, vocabulary=9)) for i in range(25)]
    items += [
        items[3],
        (100, items[4][1]),
        (None, make_text(5, 99, vocabulary=9)),
        (101, None),
        (102, "?!"),
    ]
    texts = [
        *(make_text(2 * i, 1000 + i, vocabulary=9) for i in range(80)),
        None,
        *[items[7][1].upper()] * 3,
    ]
    rows = (
        find_contamination(
            corpus(texts), table(BENCHMARK_SCHEMA, items), window=4, **sizes
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == [
        brute_force_overlap(text, items, 4) for text in texts
    ]


def test_spans_use_code_point_offsets_and_are_merged_and_removed(table, corpus):
    benchmark = table(
        BENCHMARK_SCHEMA, [(10, "one two three"), (9, "three, föur"), (8, "end start")]
    )
    texts = [
        "😀 é: One two-THREE föur; so one two three. end",
        "start one two",
        None,
        f"{LONG_TEXT} one two three",
    ]
    rows = find_contamination(
        corpus(texts).coalesce(1).sortWithinPartitions("doc_id"), benchmark
    ).collect()
    assert [texts[0][start:end] for start, end in rows[0].spans] == [
        "One two-THREE föur",
        "one two three",
    ]
    assert [row.clean_text for row in rows] == [
        "😀 é: ; so . end",
        texts[1],
        None,
        f"{LONG_TEXT} ",
    ]
    assert [row.item_ids for row in rows] == [["10", "9"], [], [], ["10"]]
    assert sorted(
        row.doc_id for row in drop_contaminated(corpus(texts), benchmark).collect()
    ) == [1, 2]


def test_empty_benchmark_drops_no_documents(table, corpus):
    assert (
        drop_contaminated(corpus(["a b", None]), table(BENCHMARK_SCHEMA, [])).count()
        == 2
    )
