"""Contract tests for all operators and stages: nulls, long texts, duplicates, empty tables and column name collisions."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm.backoff import score_against_rest
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.minhash import near_duplicate_classes
from orderloom.llm.mixing import cycling_weights, plan_mix
from orderloom.llm.personal_data import find_personal_data
from orderloom.llm.quality import ByteConvNet, score_quality
from orderloom.llm.secret_scan import find_secrets
from orderloom.llm.sharding import hilbert_shards
from orderloom.llm.toxicity import Lexicon, score_toxicity
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS

CLASHING_COLUMNS = (
    "id group weight count first row rows size shard slot copies target spans toxicity n_hit n_words digest earlier "
    "draw slice origin expected quality_score _carried_0 a.b"
).split()

ANNOTATORS = {
    "toxicity": lambda docs: score_toxicity(docs, Lexicon({"one": 1})),
    "secrets": find_secrets,
    "personal_data": find_personal_data,
    "quality": lambda docs: score_quality(
        docs, ByteConvNet.untrained(np.random.default_rng(0))
    ),
    "leaks": lambda docs: find_contamination(
        docs, docs.sparkSession.sql("SELECT 1 AS item_id, 'one' AS text")
    ),
    "mixing": lambda docs: plan_mix(docs, cycling_weights([1, 2])),
    "sharding": lambda docs: hilbert_shards(docs, 3),
}


def with_clashing_columns(docs):
    return docs.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def count_document_rows(rows) -> Counter:
    return Counter(tuple(row[:5]) for row in rows)


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotators_preserve_rows_and_overwrite_only_their_output_columns(
    table, odd_docs, name
):
    empty_df = ANNOTATORS[name](table(DOCUMENT_SCHEMA, []))
    assert empty_df.collect() == []

    result = ANNOTATORS[name](with_clashing_columns(odd_docs))
    rows = result.collect()
    assert count_document_rows(rows) == Counter(EDGE_CASE_ROWS)
    assert sorted(result.columns) == sorted({*empty_df.columns, *CLASHING_COLUMNS})
    assert all(
        (row[column] == "mine") == (column not in empty_df.columns)
        for row in rows
        for column in CLASHING_COLUMNS
    )


@pytest.mark.parametrize("operator", [near_duplicate_classes, score_against_rest])
def test_reports_return_one_row_per_id_and_preserve_null_id_rows(
    table, odd_docs, operator
):
    assert operator(table(DOCUMENT_SCHEMA, [])).collect() == []
    rows = operator(with_clashing_columns(odd_docs)).collect()
    assert Counter(row.doc_id for row in rows) == {
        **{row[0]: 1 for row in EDGE_CASE_ROWS},
        None: 2,
    }
    sizes = {row.doc_id: row[1] for row in rows}
    assert [sizes[doc_id] for doc_id in (9000, 9001, 9002, 9003)] == [0, 0, 0, 1]
    assert sizes[9004] > 399_000 and sizes[9011] > 50


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_pass_through_clean_edge_case_rows(
    spark, table, odd_docs, sample_dir, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_clashing_columns(odd_docs)
    assert stage(spark, table(DOCUMENT_SCHEMA, []), sample_dir).collect() == []

    result = stage(spark, docs, sample_dir)
    rows = result.collect()
    if name != "sharding":
        assert result.columns == docs.columns
        assert {value for row in rows for value in row[5:]} == {"mine"}
    if name == "mixing":
        assert set(count_document_rows(rows)) <= set(EDGE_CASE_ROWS)
    elif name == "near_duplicates":
        assert count_document_rows(rows) == Counter(
            set(EDGE_CASE_ROWS) - {EDGE_CASE_ROWS[8]}
        )
    else:
        assert count_document_rows(rows) == Counter(EDGE_CASE_ROWS)
