"""Tests for the toxicity and quality classifiers. The insults and obfuscated spellings are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm import reports
from orderloom.llm.corpus import TOXICITY_HELD_OUT, train_toxicity_lexicon
from orderloom.llm.labelled import in_fold
from orderloom.llm.quality import (
    FILTER_WIDTH,
    ByteConvNet,
    chunk_texts,
    score_quality,
    train_quality_model,
)
from orderloom.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpora import LONG_TEXT, replace_random_words, make_text

LEXICON = Lexicon(
    {"loser": 1, "idiot*": 1, "idiots": 2, "trash": 0.3, "go away": 1, "año": 1}
)


def test_terms_match_obfuscated_spellings_but_not_substrings_or_exceptions(corpus):
    expected = {
        "what a LOSER!": ["loser"],
        "1o$3r": ["loser"],
        "l\N{CYRILLIC SMALL LETTER O}s\N{CYRILLIC SMALL LETTER IE}r": ["loser"],
        "ｌｏ\u200bｓｅｒ": ["loser"],
        "lósér$$$": ["loser"],
        "closer losers": [],
        "1d10tic": ["idiot*"],
        "idiots": ["idiots"],
        "just GO,\n away": ["go away"],
        "a trash can and idiot-proof": [],
        "trash trash can": ["trash"],
        "AÑO": ["año"],
        "ano": [],
        None: [],
    }
    rows = score_toxicity(corpus(list(expected)), LEXICON).collect()
    assert {row.text: row.toxic_terms for row in rows} == expected
    assert all(
        (row.toxicity > 0) == bool(row.toxic_terms) and row.toxicity < 1 for row in rows
    )


def test_toxic_load_is_length_normalized_and_covers_full_text(corpus):
    texts = [f"{make_text(97, 0)} loser trash loser", f"{LONG_TEXT} loser", ""]
    rows = score_toxicity(corpus(texts), LEXICON).orderBy("doc_id").collect()
    assert [row.toxic_load for row in rows] == pytest.approx(
        [2.3 / 2**0.75, 1 / 4001.01**0.75, 0]
    )
    assert sorted(
        row.doc_id for row in drop_toxic(corpus(texts), LEXICON).collect()
    ) == [1, 2]


def test_learn_lexicon_finds_stems_and_exceptions_despite_near_duplicates(
    table, corpus
):
    clean = [f"{make_text(60, i)} {'zorch pie' if i < 4 else ''}" for i in range(300)]
    toxic = [
        f"{make_text(60, 1000 + i)} zorch {make_text(1, i)} xylq{make_text(1, i)} xylq{make_text(1, -i)}"
        for i in range(40)
    ]
    toxic += [
        replace_random_words(
            f"{make_text(300, 7)} innocent zorch xylqa xylqe xylqo xylqu", 1, i
        )
        for i in range(60)
    ]
    labels = table(
        "doc_id long, toxic int",
        [*((i, int(i >= 300)) for i in range(400)), (None, 1), (0, None)],
    )
    lexicon = learn_lexicon(corpus(clean + toxic), labels)

    unseen = [
        f"{make_text(50, 5000)} xylqnew zorch xylqother",
        "zorch pie",
        "innocent",
        make_text(200, 5001),
    ]
    assert sorted(
        row.doc_id for row in drop_toxic(corpus(unseen), lexicon).collect()
    ) == [1, 2, 3]


def test_empty_labels_yield_no_toxic_documents_and_neutral_quality_scores(
    table, corpus
):
    docs = corpus(["some text", None])
    labels = table("doc_id long, toxic int, quality int", [])
    assert drop_toxic(docs, learn_lexicon(docs, labels)).count() == 2
    assert {
        row.quality_score
        for row in score_quality(docs, train_quality_model(docs, labels)).collect()
    } == {0.5}


@pytest.mark.parametrize(
    ("report", "label"),
    [(reports.toxicity_scores, "toxic"), (reports.quality_scores, "quality")],
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, sample_dir, report, label
):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out = report(spark, sample_dir).filter("held_out").join(labels, "doc_id")
    recalls = (
        held_out.groupBy(label)
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) > 0.8


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped = F.when(in_fold(*TOXICITY_HELD_OUT), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped).write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert train_toxicity_lexicon(spark, str(tmp_path)) == train_toxicity_lexicon(
        spark, sample_dir
    )


@pytest.mark.parametrize("size", [4, 127, 128, 129, 248, 249, 5000])
def test_chunks_cover_every_convolution_window(size):
    text = np.random.default_rng(size).integers(32, 127, size, np.uint8).tobytes()

    def sliding_windows(data):
        return {data[i : i + FILTER_WIDTH] for i in range(len(data) - FILTER_WIDTH + 1)}

    chunks, counts = chunk_texts(pa.array([None, text.decode(), "next"]))
    assert counts[0] == counts[2] == 1
    assert set().union(
        *(sliding_windows(chunk.tobytes().rstrip(b"\xff")) for chunk in chunks[1:-1])
    ) == sliding_windows(text)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteConvNet(
        *(
            rng.normal(0, 0.2, array.shape)
            for array in ByteConvNet.untrained(rng).weights()
        )
    )
    examples = chunk_texts(pa.array([make_text(50, 1), "", make_text(9, 2)]))
    labels = np.array([1, 0, 1])

    def loss(weights):
        return -np.log(
            np.abs(1 - labels - ByteConvNet(*weights).predict(*examples))
        ).mean()

    for index, gradient in enumerate(network.gradients(*examples, labels)):
        weights = network.weights()
        delta = rng.normal(0, 1e-7, weights[index].shape)
        weights[index] = weights[index] + delta
        assert loss(weights) - loss(network.weights()) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )
