from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from orderloom.llm import reports, stated_sql
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_document_rows,
    replace_random_words,
    make_text,
)


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reports.near_duplicate_documents, stated_sql.NEAR_DUPLICATE_DOCUMENTS),
        (reports.benchmark_leaks, stated_sql.BENCHMARK_LEAKS),
    ],
    ids=["near duplicates", "leaks"],
)
def test_reports_match_reference_sql(spark, sample_dir, report, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    actual = report(spark, sample_dir)
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


def test_pipeline_applies_every_stage(spark, table, tmp_path):
    clean = [make_text(150, seed) for seed in range(240)]
    question = make_text(15, 999)
    # The insults are synthetic test data.
    toxic = [f"{make_text(60, 300 + i)} zorch blargh" for i in range(40)]
    texts_to_drop = [
        *toxic,
        *clean[:10],
        *(replace_random_words(text, 1, 0) for text in clean[10:20]),
        f"{make_text(90, 500)} {question}",
    ]
    tables = {
        "documents": table(DOCUMENT_SCHEMA, make_document_rows(clean + texts_to_drop)),
        "labels": table(
            "doc_id long, toxic int", [(i, int(i >= 240)) for i in range(270)]
        ),
        "benchmark": table("item_id long, text string", [(1, question)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    df = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(row.doc_id < 240 and row.text == clean[row.doc_id] for row in df)
    assert Counter(row.source for row in df) == {"src0": 40, "src1": 80, "src2": 120}
    assert {row.doc_id for row in df} >= {i for i in range(240) if i % 3}
    assert len({(row.shard, row.slot) for row in df}) == len(df)
    assert {row.shard for row in df} == set(range(24))
