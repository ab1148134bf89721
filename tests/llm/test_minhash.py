import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.components import connected_components
from orderloom.llm.minhash import (
    OddSketchMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from orderloom.llm.tiles import filter_shared_groups, spanning_links
from tests.llm.corpora import (
    replace_random_words,
    make_text,
    reference_connected_components,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_clusters(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicates around the similarity threshold, a long edit chain, texts sharing a passage and short texts."""
    base = make_text(150, 1)
    passage = make_text(60, 2)
    chain = [make_text(200, 3)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 3, step))
    samples = (
        [replace_random_words(base, 1 + i % 14, i) for i in range(150)]
        + [base] * 20
        + chain
    )
    samples += [f"{passage} {make_text(1 + i % 25, 100 + i)}" for i in range(80)] + [
        make_text(80, 200 + i) for i in range(30)
    ]
    samples += [
        None,
        "",
        " ",
        "",
        "a",
        "A",
        "a b",
        "A\tb\n",
        "é",
        "É",
        "a b",
        "a b c d e",
        "a b c d e f",
        "x x x",
        "x x",
    ]
    random.Random(0).shuffle(samples)
    return samples


@pytest.mark.parametrize(
    "scheme",
    [OddSketchMinHash(2), OddSketchMinHash(5, block_sketches=16, block_bytes=25_000)],
    ids=["pairs", "tiled"],
)
def test_clusters_match_brute_force(corpus, texts, scheme):
    actual = sorted(map(tuple, near_duplicate_classes(corpus(texts), scheme).collect()))
    assert actual == brute_force_clusters(texts, scheme.shingle_words)


def test_large_sparse_cluster_is_verified_per_band(corpus, texts, monkeypatch):
    monkeypatch.setattr("orderloom.llm.tiles.MAX_LOOSE_BLOCKS", 3)
    revisions = [make_text(200, 4)]
    for step in range(150):
        revisions.append(
            replace_random_words(
                revisions[-1], 12 if step % 40 == 0 else 8, 1000 + step
            )
        )
    clusters = near_duplicate_classes(
        corpus(texts + revisions), OddSketchMinHash(2, block_bytes=15_000)
    )
    assert sorted(map(tuple, clusters.collect())) == brute_force_clusters(
        texts + revisions, 2
    )


def test_deduplication_keeps_one_document_per_cluster_with_broadcast_disabled(
    corpus, texts, monkeypatch, configure
):
    monkeypatch.setattr("orderloom.llm.frames.BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_rows = drop_near_duplicates(corpus(texts)).collect()
    expected = [
        (i, texts[i]) for i, _, _, keep in brute_force_clusters(texts, 5) if keep
    ]
    assert sorted((row.doc_id, row.text) for row in deduplicated_rows) == expected


def test_sketches_estimate_high_jaccard_similarity_without_false_negatives():
    scheme = OddSketchMinHash(2)
    originals = [make_text(200, seed) for seed in range(600)]
    variants = [
        replace_random_words(text, seed % 30, seed)
        for seed, text in enumerate(originals)
    ]
    left, right = (scheme.sign(pa.array(side)) for side in (originals, variants))
    shingle_sets = [
        (shingles(a, 2), shingles(b, 2))
        for a, b in zip(originals, variants, strict=True)
    ]
    jaccard = np.array([len(a & b) / len(a | b) for a, b in shingle_sets])
    sketches = [
        np.frombuffer(b"".join(side["sketch"]), np.uint8).reshape(600, -1)
        for side in (left, right)
    ]
    estimates = scheme.estimate(np.bitwise_count(sketches[0] ^ sketches[1]).sum(axis=1))

    assert np.abs(estimates - jaccard)[jaccard >= 0.8].mean() < 0.02
    assert (estimates[jaccard >= 0.8] >= scheme.lowest_estimate).all()
    assert (estimates[jaccard < 0.6] < scheme.lowest_estimate).mean() > 0.85
    assert (
        (np.array(left["bands"]) == np.array(right["bands"]))
        .any(axis=1)[jaccard >= 0.8]
        .all()
    )


def test_skewed_group_uses_linear_comparisons_and_bounded_tiles(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_comparator(rows, offsets):
        assert np.diff(offsets).max() < 1300
        ids = rows["id"].to_numpy()

        def is_similar(left, right):
            comparisons.add(len(left))
            return (ids[left] >= 3) & (ids[right] >= 3)

        return is_similar

    members = filter_shared_groups(
        spark.range(20_000).selectExpr("7L AS group", "id", "1 AS weight")
    )
    components = connected_components(spanning_links(members, make_comparator, 500))
    assert [
        tuple(row) for row in components.groupBy("component").count().collect()
    ] == [(3, 19_997)]
    assert comparisons.value < 6 * 20_000


def test_graph_contraction_finds_components_of_chains_and_stars(table):
    ids = random.Random(1).sample(range(-(10**12), 10**12), 700)
    edges = [
        *zip(ids[:299], ids[1:300], strict=True),
        *((ids[300], leaf) for leaf in ids[301:600]),
    ]
    edges += list(zip(ids[600::2], ids[601::2], strict=True))
    components = connected_components(
        table("a long, b long", edges + edges[:5] + [(5, 5)]), task_links=40
    )
    assert dict(components.collect()) == reference_connected_components(ids, edges)
