"""Near-duplicate detection: find candidates with MinHash LSH, filter by odd sketch, and verify on full shingle sets.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples shared by two
documents cancel in the XOR of their sketches, so its popcount gives a precise estimate when similarity is high.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import quoted
from orderloom.llm.components import connected_components
from orderloom.llm.frames import annotate, join_by_id, deduplicate_by_id
from orderloom.llm.tiles import PairPredicate, filter_shared_groups, spanning_links
from orderloom.llm.words import WHITESPACE, extend_hashes, split_words
from orderloom.operators.joins import lookup_join
from orderloom.runtime import materialize

SIGNATURE_SCHEMA = (
    "n_shingles long, fingerprint binary, bands array<long>, sketch binary"
)
SCREEN_DEVIATIONS = 5
ROW_OVERHEAD_BYTES = 512


@dataclass(frozen=True)
class OddSketchMinHash:
    """Which documents count as near duplicates, and how they are found.

    A document's set holds its distinct runs of ``shingle_words`` words, as 64-bit hashes. Words are split at ASCII
    white space, with A-Z lower-cased; fewer words make one shingle, and none make the empty set. Two documents are
    linked if their sets share at least ``percent`` of their union.

    Bands are as long as they can be while missing a pair at exactly that similarity with a chance of at most
    ``miss_rate``. ``block_sketches`` and ``block_bytes`` size the work of a task and don't affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 1e-5
    seed: int = 0
    block_sketches: int = 2048
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Expected shingle_words >= 1, percent in 1..100 and sketch_bits a multiple of 64"
            )

    @property
    def band_length(self) -> int:
        """Number of MinHash samples per LSH band."""
        miss_rates = {
            n: (1 - (self.percent / 100) ** n) ** (self.samples // n)
            for n in range(1, self.samples + 1)
        }
        return max(
            (length for length, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    def estimate(self, differing_bits: np.ndarray | float) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(
            1 - 2 * np.asarray(differing_bits, float) / self.sketch_bits, 1e-300
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    @property
    def lowest_estimate(self) -> float:
        """Minimum estimate for a pair to be verified: ``SCREEN_DEVIATIONS`` standard deviations below the threshold."""
        similarity = self.percent / 100
        bits = self.sketch_bits
        flips = 2 * self.samples * (1 - similarity)
        slope = math.exp(-2 * flips / bits)
        variance = bits / 4 * (1 - slope**2) + flips * slope**2 * (2 * similarity - 1)
        return float(
            self.estimate(
                bits / 2 * (1 - slope) + SCREEN_DEVIATIONS * math.sqrt(variance)
            )
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(texts, WHITESPACE)
        hashes, positions = words.hashes(), words.places()
        shingle_hashes = np.zeros_like(hashes)
        for lag in reversed(range(self.shingle_words)):
            shingle_hashes = extend_hashes(
                shingle_hashes, np.roll(hashes, lag) * (positions >= lag)
            )
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            first = max(start, min(start + self.shingle_words, stop) - 1)
            shingles = np.sort(shingle_hashes[first:stop])
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def sign(self, texts: pa.Array) -> dict:
        """Compute the ``SIGNATURE_SCHEMA`` columns for a batch of texts."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32) | np.uint32(
            1
        )
        nonempty = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[nonempty]
        factors = np.random.default_rng(self.seed).integers(
            2**32, size=self.samples, dtype=np.uint32
        ) | np.uint32(1)
        minhashes = np.zeros((self.samples, len(sets)), np.uint64)
        permuted = np.empty_like(values)
        for sample, factor in enumerate(factors):
            minhashes[sample, nonempty] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
        samples = extend_hashes(minhashes.T, np.arange(self.samples, dtype=np.uint64))

        length = self.band_length
        bands = np.zeros((len(sets), self.samples // length), np.uint64)
        for offset in range(length):
            bands = extend_hashes(
                bands, samples[:, offset : bands.shape[1] * length : length]
            )
        bits = (samples >> np.uint64(32)).astype(np.int64) % self.sketch_bits
        bits += np.arange(len(sets))[:, None] * self.sketch_bits
        is_odd = (
            np.bincount(bits.ravel(), minlength=len(sets) * self.sketch_bits) % 2 == 1
        )
        return {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
            ],
            "bands": list(np.ascontiguousarray(bands).view(np.int64)),
            "sketch": [
                row.tobytes() for row in np.packbits(is_odd).reshape(len(sets), -1)
            ],
        }

    def screen(self, rows: pa.Table, bounds: np.ndarray) -> PairPredicate:
        """Return a predicate that accepts pairs whose estimated similarity is at least ``lowest_estimate``."""
        sketches = np.frombuffer(
            b"".join(rows["sketch"].to_numpy()), np.uint64
        ).reshape(len(rows), -1)
        is_candidate = (
            self.estimate(np.arange(self.sketch_bits + 1)) >= self.lowest_estimate
        )
        return lambda left, right: is_candidate[
            np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
        ]

    def confirm(self, rows: pa.Table, bounds: np.ndarray) -> PairPredicate:
        """Return a predicate that checks exact Jaccard similarity, using bitmaps of shingles shared within a tile."""
        sets = self.shingle_sets(rows["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        bitmaps = []
        for start, stop in pairwise(bounds):
            _, shingles, counts = np.unique(
                np.concatenate(sets[start:stop]),
                return_inverse=True,
                return_counts=True,
            )
            bit_indices = np.cumsum(counts > 1) * (counts > 1)
            width = bit_indices.max() + 1
            for doc_bits in np.split(
                bit_indices[shingles], np.cumsum(sizes[start : stop - 1])
            ):
                present = np.zeros(width, bool)
                present[doc_bits] = True
                bitmaps.append(
                    int.from_bytes(np.packbits(present[1:]).tobytes(), "little")
                )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs = zip(left.tolist(), right.tolist(), strict=True)
            intersection_sizes = np.array(
                [(bitmaps[a] & bitmaps[b]).bit_count() for a, b in pairs]
            )
            return 100 * intersection_sizes >= self.percent * (
                sizes[left] + sizes[right] - intersection_sizes
            )

        return is_similar


def _compute_signatures(docs: DataFrame, scheme: OddSketchMinHash) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        "text",
        F.octet_length("text").alias("bytes"),
    )
    return materialize(annotate(texts, SIGNATURE_SCHEMA, scheme.sign).drop("text"))


def _find_duplicate_components(
    docs: DataFrame, signatures: DataFrame, scheme: OddSketchMinHash
) -> DataFrame:
    """Return ``(id, component)`` for documents that have at least one near duplicate."""
    valid = signatures.filter("n_shingles > 0 AND id IS NOT NULL")
    id_ranges = valid.groupBy("fingerprint").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    matches = lookup_join(
        valid.select("id", "fingerprint"),
        id_ranges.filter("first < last"),
        "fingerprint",
        "inner",
    )
    copies = materialize(matches.filter("id != first").select("id", "first"))
    distinct = join_by_id(valid, copies, "id", "left_anti")

    buckets = filter_shared_groups(
        distinct.select(
            F.explode("bands").alias("group"), "id", F.lit(1).alias("weight")
        )
    )
    candidates = buckets.join(valid.select("id", "sketch"), "id")
    clusters = connected_components(
        spanning_links(candidates, scheme.screen, scheme.block_sketches)
    )

    # Every link lies within one candidate cluster, so each text is shuffled once rather than once per band.
    weights = valid.select(
        "id", (F.col("bytes").cast("long") + ROW_OVERHEAD_BYTES).alias("weight")
    )
    to_verify = materialize(
        filter_shared_groups(
            join_by_id(weights, clusters.toDF("id", "group"), "id", "inner")
        )
    )
    texts = join_by_id(
        docs.select(F.col("doc_id").cast("long").alias("id"), "text"),
        to_verify,
        "id",
        "inner",
    )

    def group_by_band(members: DataFrame) -> DataFrame:
        """Regroup by LSH band, which is cheaper for huge clusters of mostly dissimilar texts (e.g. revision chains)."""
        postings = members.join(valid, "id").select(
            F.explode("bands").alias("group"), "id", "weight", "label"
        )
        return filter_shared_groups(postings, distinct="label").join(
            members.select("id", "text"), "id"
        )

    return connected_components(
        spanning_links(texts, scheme.confirm, scheme.block_bytes, group_by_band).union(
            copies
        )
    )


def near_duplicate_classes(
    docs: DataFrame, scheme: OddSketchMinHash = OddSketchMinHash()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Null texts
    and texts with no words are never linked. Neither are rows with a null id, which are kept with a null component.
    Duplicate ids are resolved by keeping the longest row. Texts are never truncated, other columns are ignored,
    and empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
    signatures = _compute_signatures(docs, scheme)
    classes = join_by_id(
        signatures, _find_duplicate_components(docs, signatures, scheme), "id", "left"
    )
    return classes.selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: OddSketchMinHash = OddSketchMinHash()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` keeps, deduplicated by id and with all input columns."""
    unique = deduplicate_by_id(docs, "doc_id")
    to_drop = _find_duplicate_components(
        unique, _compute_signatures(unique, scheme), scheme
    ).filter("id != component")
    deduped = join_by_id(
        unique, to_drop.select(F.col("id").alias("doc_id")), "doc_id", "left_anti"
    )
    return deduped.select(*map(quoted, docs.columns))
