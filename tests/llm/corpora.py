"""Small synthetic text corpora for the tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate ``count`` random pronounceable pseudo-words."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(vocabulary) for _ in range(count)]
    return [
        "".join(
            "bdfgkmnprv"[int(digit)] + "aeou"[word_id % 4] for digit in str(word_id)
        )
        for word_id in word_ids
    ]


def make_text(count: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(words(count, seed, vocabulary))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_document_rows(texts, first_id: int = 0) -> list[tuple]:
    """Build one ``DOCUMENT_SCHEMA`` row per text."""
    return [
        (i, text, ("en", "de")[i % 2], f"src{i % 3}", len(text or ""))
        for i, text in enumerate(texts, first_id)
    ]


LONG_TEXT = make_text(400_000, seed=-1)

# Null, empty, blank and very long texts, a duplicate row, a duplicate id, a null id and an all-null row.
EDGE_CASE_ROWS = [
    *make_document_rows(
        [None, "", " \t\n", "one", LONG_TEXT, "Ünïcode 😀 and\x00nul"], first_id=9000
    ),
    *make_document_rows([make_text(40, seed=-2)], first_id=9010) * 2,
    *make_document_rows([make_text(30, seed=-3)], first_id=9011),
    *make_document_rows([make_text(60, seed=-4)], first_id=9011),
    (9012, make_text(50, seed=-5), None, None, None),
    (None, make_text(20, seed=-6), "en", "src0", 100),
    (None, None, None, None, None),
]


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest id in its connected component, propagating labels until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
