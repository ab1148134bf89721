"""Vectorized exponential-Golomb coding (Teuhola, 1978) of unsigned integer lists, one binary cell per list.

List ``i`` of a flat array is ``values[bounds[i]:bounds[i + 1]]``. Values must be less than ``2 ** 56``.

Each ``value + 2 ** order`` is encoded as a binary *suffix* (the bits below its leading one) and a unary *prefix* (a
zero for each suffix bit beyond ``order``, then a one). With the order derived from the median, a count of one takes
two bits, and a delta between hashed keys takes little more than its entropy. A cell stores a header, all prefixes
and then all suffixes, each section byte-aligned, so values can be located without sequential decoding.
"""

import numpy as np
import pyarrow as pa

from orderloom.llm.frames import split_by_weight
from orderloom.llm.words import expand_ranges

_HEADER_BYTES = 5
"""One byte for the order and four for the byte length of the prefix section."""

# Process cells in batches small enough for the working arrays to fit in the CPU cache.
_VALUES_PER_BATCH = 1 << 15
_BYTES_PER_BATCH = 1 << 16


def _prefix_sums(amounts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    totals = np.zeros(len(amounts) + 1, amounts.dtype)
    np.cumsum(amounts, out=totals[1:])
    return totals


def _field_bit_offsets(
    bits_before: np.ndarray, bounds: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Return each field's bit offset, given that a list's fields are contiguous from its byte offset."""
    return bits_before[:-1] + np.repeat(
        8 * byte_offsets - bits_before[bounds[:-1]], np.diff(bounds)
    )


def _write_fields(
    words: np.ndarray, bit_offsets: np.ndarray, fields: np.ndarray | int
) -> None:
    """Write bit fields into zeroed 64-bit words. Fields don't overlap, so addition never carries."""
    word_index = bit_offsets >> 6
    shift = bit_offsets & 63
    np.add.at(words, word_index, fields << shift)
    np.add.at(words, word_index + 1, fields >> 1 >> (63 - shift))


def _read_fields(
    data: np.ndarray, bit_offsets: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Read fields of up to 56 bits, each from the eight-byte window that contains it."""
    windows = np.ndarray(len(data) + 1, "<i8", np.pad(data, (0, 8)), strides=(1,))
    return windows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << widths) - 1


def _pack_batch(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    order = (int(np.median(values)) + 1).bit_length() - 1 if len(values) else 0
    shifted = values.astype(np.int64) + (1 << order)
    widths = np.frexp(shifted)[1].astype(np.int64) - 1
    # Float conversion may round a value wider than 53 bits up to the next power of two.
    widths -= shifted >> widths == 0

    prefix_offsets = _prefix_sums(widths - order + 1)
    suffix_offsets = _prefix_sums(widths)
    prefix_bytes, suffix_bytes = (
        (np.diff(bits[bounds]) + 7) // 8 for bits in (prefix_offsets, suffix_offsets)
    )
    offsets = _prefix_sums(_HEADER_BYTES + prefix_bytes + suffix_bytes)
    starts = offsets[:-1] + _HEADER_BYTES
    words = np.zeros(offsets[-1] // 8 + 2, "<i8")
    _write_fields(words, 8 * offsets[:-1], prefix_bytes << 8 | order)
    _write_fields(
        words, _field_bit_offsets(prefix_offsets, bounds, starts) + widths - order, 1
    )
    _write_fields(
        words,
        _field_bit_offsets(suffix_offsets, bounds, starts + prefix_bytes),
        shifted - (1 << widths),
    )
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each list as one binary cell."""
    cells = [pa.array([], pa.binary())]
    for start, stop in split_by_weight(np.diff(bounds), _VALUES_PER_BATCH):
        cells.append(
            _pack_batch(
                values[bounds[start] : bounds[stop]],
                bounds[start : stop + 1] - bounds[start],
            )
        )
    return pa.concat_arrays(cells)


def _flatten_binary(cells: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells' bytes and offsets. Avoids per-cell Python objects, since there may be many tiny cells."""
    combined = pa.chunked_array(cells).cast(pa.large_binary()).combine_chunks()
    _, offsets, data = combined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(combined) + 1, 8 * combined.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _read_unary_codes(
    data: np.ndarray, byte_offsets: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of zeros in each unary prefix and the bounds of each cell's prefixes."""
    ones = np.flatnonzero(
        np.unpackbits(data[expand_ranges(byte_offsets, sizes)], bitorder="little").view(
            bool
        )
    )
    cell_bit_offsets = 8 * _prefix_sums(sizes)
    bounds = np.searchsorted(ones, cell_bit_offsets)
    zero_counts = np.diff(ones, prepend=-1) - 1
    nonempty = np.flatnonzero(sizes)
    zero_counts[bounds[nonempty]] = ones[bounds[nonempty]] - cell_bit_offsets[nonempty]
    return zero_counts, bounds


def _unpack_batch(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a batch of cells into flat values and the length of each list."""
    prefix_bytes, orders = np.divmod(
        _read_fields(data, 8 * byte_offsets, 8 * _HEADER_BYTES), 256
    )
    starts = byte_offsets + _HEADER_BYTES
    zero_counts, bounds = _read_unary_codes(data, starts, prefix_bytes)
    orders = np.repeat(orders, np.diff(bounds))
    widths = orders + zero_counts
    suffixes = _read_fields(
        data,
        _field_bit_offsets(_prefix_sums(widths), bounds, starts + prefix_bytes),
        widths,
    )
    return (suffixes + (1 << widths) - (1 << orders)).view(np.uint64), np.diff(bounds)


def unpack(cells: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into values and bounds. The cells may come from different calls."""
    data, offsets = _flatten_binary(cells)
    batches = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for start, stop in split_by_weight(np.diff(offsets), _BYTES_PER_BATCH):
        batches.append(
            _unpack_batch(
                data[offsets[start] : offsets[stop]],
                offsets[start:stop] - offsets[start],
            )
        )
    values, lengths = map(np.concatenate, zip(*batches, strict=True))
    return values, _prefix_sums(lengths)


def pack_ascending(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each ascending list as one binary cell."""
    deltas = np.diff(values, prepend=values[:1])
    list_starts = bounds[:-1][np.diff(bounds) > 0]
    deltas[list_starts] = values[list_starts]
    return pack(deltas, bounds)


def unpack_ascending(
    cells: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_ascending` into values and bounds."""
    deltas, bounds = unpack(cells)
    sums = _prefix_sums(deltas)
    return sums[1:] - np.repeat(sums[bounds[:-1]], np.diff(bounds)), bounds
