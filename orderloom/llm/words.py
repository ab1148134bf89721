"""Vectorized tokenization of text batches into flat NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    symbols: np.ndarray
    """Each word's index in ``vocabulary``."""
    vocabulary: pa.Array
    bounds: np.ndarray
    extents: np.ndarray
    """Each word's start and exclusive end byte offsets in the concatenated texts."""
    text_starts: np.ndarray
    """Each text's start byte offset in the concatenated texts."""

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.symbols)) - np.repeat(self.bounds[:-1], self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            self.symbols
        ]


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> TokenizedTexts:
    """Lowercase A-Z and split on ``separators``, ASCII bytes that must include the space. Null texts have no words."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    joined = b" ".join([b"", *raw, b""])
    in_word = np.frombuffer(
        joined.translate(bytes(code not in separators for code in range(256))), bool
    )
    extents = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    offsets = np.concatenate([[0], np.cumsum(extents[:, 1] - extents[:, 0])])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(joined.translate(bytes(range(256)).lower(), separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(extents), buffers
    ).dictionary_encode()
    text_starts = np.cumsum([0, *(len(text) + 1 for text in raw)])
    bounds = np.searchsorted(extents[:, 0], text_starts)
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        bounds,
        extents,
        text_starts[:-1],
    )


def extend_hashes(prefix_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute 64-bit sequence hashes by combining each prefix hash with the sequence's last value."""
    mixed = prefix_hashes * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed += values
    return mixed * _GOLDEN_RATIO


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one flat array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
