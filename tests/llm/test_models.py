import pytest

from orderloom.llm.backoff import count_ngrams, score_documents
from orderloom.llm.models import load_model, save_model
from orderloom.llm.quality import score_quality, train_quality_model
from orderloom.llm.toxicity import Lexicon
from tests.llm.corpora import make_text

TEXTS = [*(make_text(40, seed, vocabulary=30) for seed in range(6)), "#" * 200, None]


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load(model):
        save_model(spark, model, str(tmp_path / "model"))
        return load_model(spark, str(tmp_path / "model"))

    return save_and_load


def test_lexicon_round_trips_and_cannot_be_overwritten(spark, reloaded, tmp_path):
    # The insults are synthetic test data.
    lexicon = Lexicon({"zorch*": 1 / 3, "blärgh": 2}, ("zorch pie",), 0.1 + 0.2)
    assert reloaded(lexicon) == lexicon
    with pytest.raises(FileExistsError):
        reloaded(Lexicon({}))
    assert load_model(spark, str(tmp_path / "model")) == lexicon


def test_reloaded_quality_model_produces_same_scores(table, corpus, reloaded):
    docs = corpus(TEXTS)
    labels = table("doc_id long, quality int", [(0, 1), (1, 1), (6, 0)])
    network = train_quality_model(docs, labels, steps=10)
    expected = sorted(score_quality(docs, network).collect())
    assert len({row.quality_score for row in expected}) > 1
    assert sorted(score_quality(docs, reloaded(network)).collect()) == expected


def test_reloaded_ngram_counts_produce_same_scores(corpus, reloaded):
    docs = corpus(TEXTS)
    counts = count_ngrams(corpus(TEXTS[:4]), order=2)
    assert sorted(score_documents(docs, reloaded(counts)).collect()) == sorted(
        score_documents(docs, counts).collect()
    )
