"""A byte-level quality classifier, implemented as a small convolutional network in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max-pooling and a hidden layer,
and the activations are averaged across chunks to produce one probability. Scoring requires no shuffle.
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.frames import annotate
from orderloom.llm.labelled import labelled_sample
from orderloom.llm.words import expand_ranges

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 32
PADDING = 0xFF
"""Padding for texts shorter than one chunk. This byte never occurs in UTF-8."""

_POSITIONS = CHUNK_BYTES - FILTER_WIDTH + 1
_CHUNKS_IN_CACHE = 1024


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of all chunks and the chunk count per text. The last chunk is aligned to the end of the text."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    padded = [text.ljust(CHUNK_BYTES, bytes([PADDING])) for text in raw]
    sizes = np.array([len(text) for text in padded])
    counts = 1 + -(-(sizes - CHUNK_BYTES) // CHUNK_STRIDE)
    offsets = np.minimum(
        expand_ranges(0 * counts, counts) * CHUNK_STRIDE,
        np.repeat(sizes - CHUNK_BYTES, counts),
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
    )
    return windows[np.repeat(np.cumsum(sizes) - sizes, counts) + offsets], counts


@dataclass(frozen=True)
class ByteConvNet:
    """Weights of the byte-level network. Each filter has one weight per position and byte value."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteConvNet":
        """Initialize a network with random feature weights and a zero output layer, so every text scores 0.5."""
        weights = [
            rng.normal(0, 0.1, (FILTER_WIDTH, 256, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        ]
        return cls(*(array.astype(np.float32) for array in weights))

    def weights(self) -> list[np.ndarray]:
        """Return all weight arrays in the same order as :meth:`gradients`."""
        return [getattr(self, field.name) for field in fields(self)]

    def _responses(self, columns: np.ndarray, position: int) -> np.ndarray:
        """Compute every filter's response at ``position`` for a matrix with one chunk per column."""
        total = self.filters[0].take(columns[position], axis=0)
        for offset in range(1, FILTER_WIDTH):
            total += self.filters[offset].take(columns[position + offset], axis=0)
        return total

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden activations per chunk, their mean per text, and the probability per text."""
        activations = np.tanh(pooled.astype(float) @ self.hidden + self.hidden_bias)
        means = (
            np.add.reduceat(activations, np.cumsum(counts) - counts) / counts[:, None]
        )
        return (
            activations,
            means,
            (1 + np.tanh((means @ self.output + self.output_bias) / 2)) / 2,
        )

    def predict(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text, given the output of :func:`chunk_texts`."""
        pooled = np.full((len(chunks), FILTERS), -np.inf, self.filters.dtype)
        for start in range(0, len(chunks), _CHUNKS_IN_CACHE):
            block = slice(start, start + _CHUNKS_IN_CACHE)
            columns = np.ascontiguousarray(chunks[block].T, np.intp)
            for position in range(_POSITIONS):
                np.maximum(
                    pooled[block], self._responses(columns, position), out=pooled[block]
                )
        return self._combine(pooled, counts)[2]

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss. Max-pooling backpropagates only to each filter's argmax."""
        columns = np.ascontiguousarray(chunks.T, np.intp)
        responses = np.stack(
            [self._responses(columns, position) for position in range(_POSITIONS)]
        )
        pooled = responses.max(axis=0)
        argmax = (
            (responses == pooled) * np.arange(_POSITIONS, dtype=np.uint8)[:, None, None]
        ).max(axis=0)
        activations, means, probabilities = self._combine(pooled, counts)

        d_output = (probabilities - labels) / len(labels)
        d_hidden = (
            np.repeat(d_output / counts, counts)[:, None]
            * self.output
            * (1 - activations**2)
        )
        d_pooled = (d_hidden @ self.hidden.T).ravel()
        d_filters = []
        for offset in range(FILTER_WIDTH):
            weight_indices = np.take_along_axis(
                columns.T, argmax + offset, axis=1
            ) * FILTERS + np.arange(FILTERS)
            d_filters.append(
                np.bincount(weight_indices.ravel(), d_pooled, 256 * FILTERS).reshape(
                    256, FILTERS
                )
            )
        return [
            np.stack(d_filters),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_output @ means,
            d_output.sum(),
        ]


def _fit(
    examples: list[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteConvNet:
    """Train with Adam and linear learning rate decay. Each step samples 64 examples, with 1 to 6 random chunks each."""
    rng = np.random.default_rng(seed)
    network = ByteConvNet.untrained(rng)
    moments = [
        (np.zeros(param.shape), np.zeros(param.shape)) for param in network.weights()
    ]
    for step in range(1, steps + 1 if examples else 0):
        batch, counts = rng.integers(len(examples), size=64), rng.integers(
            1, 7, size=64
        )
        chunks = [
            examples[i][rng.integers(len(examples[i]), size=n)]
            for i, n in zip(batch, counts, strict=True)
        ]
        gradients = network.gradients(np.concatenate(chunks), counts, labels[batch])
        learning_rate = 0.02 * (1 - step / (steps + 1))
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            network.weights(), gradients, moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 4000,
    chunks_per_example: int = 32,
    steps: int = 600,
    seed: int = 0,
) -> ByteConvNet:
    """Train the network on at most ``max_examples`` documents labelled 0 or 1 in ``labels[label_col]``.

    Each document contributes at most ``chunks_per_example`` evenly spaced chunks, which limits the data collected to
    the driver (16 MB by default). Null labels and IDs are skipped. With no examples, every text scores 0.5.
    """

    def sample_chunks(texts: pa.Array) -> dict:
        chunks, counts = chunk_texts(texts)
        sampled_indices = [
            np.linspace(end - count, end - 1, min(count, chunks_per_example))
            .round()
            .astype(int)
            for end, count in zip(np.cumsum(counts), counts, strict=True)
        ]
        return {"chunks": [chunks[indices].tobytes() for indices in sampled_indices]}

    sample = annotate(
        labelled_sample(docs, labels, label_col, max_examples),
        "chunks binary",
        sample_chunks,
    )
    table = (
        sample.drop("text")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    examples = [
        np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)
        for chunks in table["chunks"].to_pylist()
    ]
    return _fit(examples, table["label"].to_numpy(), steps, seed)


def score_quality(docs: DataFrame, network: ByteConvNet) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, rounded to nine decimal places.

    Text is never truncated; null or empty text is scored as one chunk of padding. Rows are scored independently
    using only their text, so IDs may be duplicated or null. Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"quality_score": network.predict(*chunk_texts(texts)).round(9)}

    return annotate(docs, "quality_score double", score_batch)
