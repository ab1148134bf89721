"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on folded (normalized) text.

A lexicon can be written by hand or learned from labelled documents. Scoring requires no shuffle.
"""

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderloom.llm.folding import fold, spelling_variants
from orderloom.llm.frames import (
    MAX_BATCH_BYTES,
    annotate,
    restore_columns,
    split_by_weight,
    stash_columns,
    get_shuffle_partitions,
    to_python_strings,
)
from orderloom.llm.labelled import labelled_sample
from orderloom.runtime import materialize

# Common phrases in which an otherwise insulting word is harmless.
ALLOWLISTED_PHRASES = (
    "clown fish",
    "dumb waiter",
    "fool proof",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "kill switch",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash can",
)

REFERENCE_WORDS = 100
LENGTH_EXPONENT = 0.75
STEEPNESS = 4

MIN_ODDS_RATIO = 4
"""Minimum ratio of a term's frequency in toxic text to its frequency in clean text."""
MIN_EVIDENCE = math.log(1e6)
"""Log-likelihood ratio at which a term is significant on its own: one in a million terms reaches it by chance."""
STEM_LENGTHS = range(3, 9)
STEM_GAIN = 1.2


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases in which they are ignored, and the load at which a text scores 0.5.

    A term is a word or phrase; a trailing ``*`` makes it a prefix match. A text's load is the total weight of its
    matches divided by ``(1 + words / REFERENCE_WORDS) ** LENGTH_EXPONENT``. If several matches start at the same word,
    only the highest weight counts. A term without accents also matches accented words.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    half_load: float = 0.5


class _LexiconMatcher:
    """Aho-Corasick matcher for a lexicon's terms and exceptions. Spaces in its patterns mark word boundaries."""

    def __init__(self, lexicon: Lexicon):
        self.half_load = lexicon.half_load
        self.automaton = ahocorasick.Automaton()
        by_weight = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for term, weight in [
            *by_weight,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if folded := fold(term):
                pattern = f" {folded}" if term.endswith("*") else f" {folded} "
                self.automaton.add_word(pattern, (folded.count(" ") + 1, term, weight))
        self.automaton.make_automaton()

    def matches(self, folded: str) -> dict[int, tuple[float, str]]:
        """Map each word index in a folded text to the best non-allowlisted ``(weight, term)`` match starting there."""
        hits, allowlist_ends = [], {}
        for spelling in spelling_variants(folded) if len(self.automaton) else ():
            offset, word_idx = 0, 0
            for end, (num_words, term, weight) in self.automaton.iter(f" {spelling} "):
                offset, word_idx = end - 1, word_idx + spelling.count(
                    " ", offset, end - 1
                )
                if weight is None:
                    allowlist_ends.update(
                        dict.fromkeys(
                            range(word_idx + 1 - num_words, word_idx + 1), word_idx
                        )
                    )
                else:
                    hits.append((weight, term, word_idx + 1 - num_words, word_idx))
        return {
            start: (weight, term)
            for weight, term, start, end in sorted(hits)
            if allowlist_ends.get(start, -1) < end
        }

    def score(self, texts: pa.Array) -> dict:
        loads, terms = [], []
        for folded in map(fold, to_python_strings(texts)):
            matches, length_norm = (
                self.matches(folded).values(),
                1 + (folded.count(" ") + 1) / REFERENCE_WORDS,
            )
            loads.append(
                max(0.0, sum(weight for weight, _ in matches))
                / length_norm**LENGTH_EXPONENT
            )
            terms.append(sorted({term for _, term in matches}))
        odds = (np.array(loads) / self.half_load) ** STEEPNESS
        return {
            "toxicity": odds / (1 + odds),
            "toxic_load": loads,
            "toxic_terms": terms,
        }

    def contexts(self, texts: pa.Array) -> dict:
        """Return the bigrams that each matched word forms with its adjacent words."""
        phrases = []
        for folded in map(fold, to_python_strings(texts)):
            words, starts = folded.split(), {
                start for idx in self.matches(folded) for start in (idx - 1, idx)
            }
            phrases.append(
                list(
                    {
                        " ".join(words[i : i + 2])
                        for i in starts
                        if 0 <= i < len(words) - 1
                    }
                )
            )
        return {"phrases": phrases}


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, the underlying ``toxic_load`` and the distinct matched ``toxic_terms``.

    Texts are never truncated; a null or empty text scores 0. Each row is scored using only its text, so ids may be
    duplicated or null. Empty input gives empty output, and an empty lexicon scores every row 0.
    """
    return annotate(
        docs,
        "toxicity double, toxic_load double, toxic_terms array<string>",
        _LexiconMatcher(lexicon).score,
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    scored = score_toxicity(stash_columns(docs, text=F.col("text")), lexicon)
    return restore_columns(scored.filter(F.col("toxicity") < threshold), docs, [])


def _compute_trigram_minhash(texts: pa.Array) -> dict:
    """Compute each text's word count and a single MinHash of its word trigrams, which most near duplicates share."""
    minhashes, word_counts = [], []
    for text in to_python_strings(texts):
        words = text.encode().split()
        trigrams = map(b" ".join, zip(words, words[1:], words[2:], strict=False))
        minhashes.append(
            min(map(zlib.crc32, trigrams), default=zlib.crc32(b" ".join(words)))
        )
        word_counts.append(len(words))
    return {"family": minhashes, "words": word_counts}


def _stems(word: str) -> list[str]:
    return [word[:length] + "*" for length in STEM_LENGTHS if length <= len(word)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of words and stems, overall and in toxic documents. A word counts once per document."""
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            for start, stop in split_by_weight(
                pc.binary_length(texts).fill_null(0).to_numpy(), 2 * MAX_BATCH_BYTES
            ):
                doc_freqs = Counter(
                    word
                    for text in to_python_strings(texts[start:stop])
                    for word in set(fold(text).split())
                )
                counts = Counter()
                for word, doc_freq in doc_freqs.items():
                    for term in {
                        term
                        for spelling in spelling_variants(word)
                        for term in (spelling, *_stems(spelling))
                    }:
                        counts[term] += doc_freq
                terms = pa.array(list(counts), pa.string())
                totals = np.array(list(counts.values()), np.int64)
                yield pa.record_batch(
                    {"term": terms, "seen": totals, "toxic": totals * label}
                )


def _prune_redundant_stems(candidates: Sequence[Row]) -> list[Row]:
    """Keep a stem only if its toxic count is at least ``STEM_GAIN`` times that of every longer term it covers.

    Otherwise, learning "loser" would also add "lose*".
    """
    max_longer_count = defaultdict(int)
    for row in candidates:
        for stem in set(_stems(row.term.rstrip("*"))) - {row.term}:
            max_longer_count[stem] = max(max_longer_count[stem], row.toxic)
    return [
        row for row in candidates if row.toxic >= STEM_GAIN * max_longer_count[row.term]
    ]


def _select_terms(
    candidates: Sequence[Row],
    toxic_doc_terms: Iterable[Sequence[str]],
    base_rate: float,
) -> set[str]:
    """Select terms reaching ``MIN_EVIDENCE``, then greedily cover other toxic documents with terms reaching half."""

    def log_likelihood_ratio(row: Row) -> float:
        outcomes = [(row.toxic, base_rate), (row.seen - row.toxic, 1 - base_rate)]
        return sum(
            count * math.log(count / row.seen / expected)
            for count, expected in outcomes
            if count
        )

    scores = {
        row.term: log_likelihood_ratio(row) if row.toxic / row.seen > base_rate else 0
        for row in candidates
    }
    selected = {term for term, score in scores.items() if score >= MIN_EVIDENCE}
    uncovered = [
        [term for term in terms if scores[term] >= MIN_EVIDENCE / 2]
        for terms in toxic_doc_terms
    ]
    while uncovered := [
        terms for terms in uncovered if terms and selected.isdisjoint(terms)
    ]:
        coverage = Counter(term for terms in uncovered for term in terms)
        selected.add(
            max((count * scores[term], term) for term, count in coverage.items())[1]
        )
    return selected


def _learn_weights(sample: DataFrame, max_terms: int) -> dict[str, float]:
    rates = sample.agg(
        F.avg("label"),
        F.try_divide(F.sum(F.col("words") * F.col("label")), F.sum("words")),
    ).first()
    base_rate = max(rate or 0 for rate in rates)
    if not 0 < base_rate < 1:
        return {}
    partial_counts = sample.select("label", "text").mapInArrow(
        _count_terms, "term string, seen long, toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )
    predictive = counts.filter(
        f"toxic >= greatest(2, {MIN_ODDS_RATIO * base_rate / (1 - base_rate)} * (seen - toxic))"
    )
    candidates = _prune_redundant_stems(
        predictive.orderBy(F.desc("toxic"), "term").limit(max_terms).collect()
    )
    weights = {row.term: row.toxic / (row.seen + 2) for row in candidates}
    matched = (
        score_toxicity(sample.filter("label = 1"), Lexicon(weights, ()))
        .select("toxic_terms")
        .collect()
    )
    return {
        term: weights[term]
        for term in sorted(
            _select_terms(candidates, [row[0] for row in matched], base_rate)
        )
    }


def _learn_exceptions(sample: DataFrame, lexicon: Lexicon, max_terms: int) -> list[str]:
    """Return the bigrams around matches that occur in at least two clean documents and no toxic ones."""
    contexts = annotate(
        sample, "phrases array<string>", _LexiconMatcher(lexicon).contexts
    )
    by_phrase = contexts.select("label", F.explode("phrases").alias("phrase")).groupBy(
        "phrase"
    )
    harmless = by_phrase.agg(
        F.count("*").alias("seen"), F.sum("label").alias("toxic")
    ).filter("seen >= 2 AND toxic = 0")
    return [
        row.phrase
        for row in harmless.orderBy(F.desc("seen"), "phrase").limit(max_terms).collect()
    ]


def _learn_score_midpoint(sample: DataFrame, lexicon: Lexicon) -> float:
    """Return the threshold, midway between two adjacent loads, with the fewest classification errors on the sample."""
    scored = score_toxicity(sample, lexicon).select("toxic_load", "label").toArrow()
    loads, load_indices = np.unique(
        np.append(scored["toxic_load"], 0.0), return_inverse=True
    )
    if len(loads) < 2:
        return lexicon.half_load
    best_split = np.cumsum(
        np.bincount(load_indices[:-1], 2 * scored["label"].to_numpy() - 1)
    )[:-1].argmin()
    return float(loads[best_split] + loads[best_split + 1]) / 2


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 10_000,
    max_terms: int = 20_000,
    base: Lexicon = Lexicon({}),
) -> Lexicon:
    """Extend the ``base`` lexicon using at most ``max_examples`` documents labelled 0 or 1 in ``labels[label_col]``.

    Spark counts the words and stems in each class. The ``max_terms`` most frequent terms typical of toxic documents
    become candidates, and each selected term is weighted by its smoothed precision. Near duplicates count as one
    example; otherwise every rare word in a heavily duplicated toxic text would be learned as toxic. Null labels and
    ids are skipped, and no terms are added unless both classes have examples.
    """
    examples = annotate(
        labelled_sample(docs, labels, label_col, max_examples),
        "family long, words long",
        _compute_trigram_minhash,
    )
    deduplicated = examples.groupBy("family", "label").agg(
        F.min_by(F.struct("words", "text"), "doc_id").alias("first")
    )
    sample = materialize(
        deduplicated.select("label", "first.*").repartition(
            get_shuffle_partitions(docs), "text"
        )
    )
    lexicon = replace(
        base, weights={**_learn_weights(sample, max_terms), **base.weights}
    )
    lexicon = replace(
        lexicon,
        exceptions=(*base.exceptions, *_learn_exceptions(sample, lexicon, max_terms)),
    )
    return replace(lexicon, half_load=_learn_score_midpoint(sample, lexicon))
