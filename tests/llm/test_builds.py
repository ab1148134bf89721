from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.llm.builds import CorpusBuild
from orderloom.llm.sharding import hilbert_shards
from tests.llm.corpora import DOCUMENT_SCHEMA, make_document_rows, make_text

ROWS = make_document_rows([make_text(5 + number % 50, number) for number in range(600)])


def make_counting_stages(calls: Counter, fail_once: bool = False) -> list:
    def halve(spark, docs, corpus_dir):
        calls["halve"] += 1
        return docs.filter("doc_id < 300")

    def shard(spark, docs, corpus_dir):
        calls["shard"] += 1
        if fail_once and calls["shard"] == 1:
            return docs.withColumn(
                "shard", F.raise_error("stopped while writing").cast("int")
            )
        return hilbert_shards(docs, 12)

    return [("halve", halve), ("shard", shard)]


@pytest.fixture
def corpus_dir(table, tmp_path):
    table(DOCUMENT_SCHEMA, ROWS).write.parquet(
        str(tmp_path / "corpus" / "documents.parquet")
    )
    return str(tmp_path / "corpus")


def test_build_resumes_from_failed_stage_and_rejects_changed_stages_or_inputs(
    spark, table, corpus_dir, tmp_path
):
    build = CorpusBuild(spark, tmp_path / "out")
    calls = Counter()
    stages = make_counting_stages(calls, fail_once=True)
    with pytest.raises(Exception, match="stopped while writing"):
        build.run(stages, corpus_dir)
    for _ in range(2):
        assert build.run(stages, corpus_dir).collect() == [
            ("halve", 600, 300),
            ("shard", 300, 300),
        ]
    assert calls == {"halve": 1, "shard": 2}
    assert (
        sorted(tuple(row[:5]) for row in build.table("shards").collect()) == ROWS[:300]
    )

    with pytest.raises(ValueError, match="other stages or inputs"):
        build.run(stages[1:], corpus_dir)
    table(DOCUMENT_SCHEMA, ROWS[:1]).write.mode("append").parquet(
        f"{corpus_dir}/documents.parquet"
    )
    with pytest.raises(ValueError, match="other stages or inputs"):
        build.run(stages, corpus_dir)


def test_select_returns_all_matches_without_reading_pruned_shards(
    spark, corpus_dir, tmp_path
):
    build = CorpusBuild(spark, tmp_path / "out")
    build.run(make_counting_stages(Counter()), corpus_dir)
    selected_df = build.select({"lang": ("en", "en"), "n_chars": (0, 150)})
    no_match_df = build.select({"lang": ("xx", "xx")})

    pruned_shards = (
        build.table("manifest").filter("max_lang < 'en' OR min_n_chars > 150").collect()
    )
    assert len(pruned_shards) >= 4
    for row in pruned_shards:
        # Deliberately corrupt the pruned files so that any attempt to read them fails.
        for file in Path(build.folder_of("shards"), f"shard={row.shard}").glob(
            "*.parquet"
        ):
            file.write_bytes(b"unreadable")
    expected = [row for row in ROWS[:300] if row[2] == "en" and row[4] <= 150]
    assert sorted(tuple(row[:5]) for row in selected_df.collect()) == expected
    assert no_match_df.isEmpty()


def test_empty_corpus_builds_empty_manifest(spark, table, tmp_path):
    table(DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    build = CorpusBuild(spark, tmp_path / "out")
    assert build.run(make_counting_stages(Counter()), str(tmp_path)).collect() == [
        ("halve", 0, 0),
        ("shard", 0, 0),
    ]
    assert build.table("manifest").isEmpty()
