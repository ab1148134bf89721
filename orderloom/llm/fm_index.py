"""FM-index (Ferragina and Manzini, 2000) over the words of one shard, with batched phrase search."""

import numpy as np

from orderloom.llm.words import expand_ranges


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the unique minimum."""
    order = np.arange(len(symbols))
    ranks = symbols.astype(np.int64)
    tied, prefix_len = np.arange(len(symbols)), 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_len, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.append(is_group_start[1:], True)))
        prefix_len = prefix_len * 2
    return order


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little").tobytes()
        self.words = np.frombuffer(packed + bytes(8 - len(packed) % 8), "<u8")
        self.ones_before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]
        )
        self.zeros = len(bits) - self.ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, is_one: np.ndarray) -> np.ndarray:
        """Map positions to the zero or one branch of the next level, a stable partition with the zeros first."""
        ranks = self.rank(positions)
        return np.where(is_one, self.zeros + ranks, positions - ranks)


class WaveletTree:
    """A wavelet tree stored as one bit vector per level (Claude, Navarro and Ordonez, 2015).

    Splitting on the least significant bit first sorts the leaves by symbol. A traversal therefore ends at the
    number of smaller symbols plus the rank, which is the LF mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = symbols & (1 << level) != 0
            self.levels.append(BitVector(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller entries plus the equal entries before the given position."""
        for level, bits in enumerate(self.levels):
            positions = bits.descend(positions, symbols & (1 << level) != 0)
        return positions

    def sorted_position(self, positions: np.ndarray) -> np.ndarray:
        """Return the :meth:`sorted_rank` of the symbol stored at each position."""
        for bits in self.levels:
            positions = bits.descend(positions, bits.at(positions))
        return positions


class FMIndex:
    """Burrows-Wheeler transform of positive symbols, with a suffix array sample every ``sample_every`` symbols."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self.rows = len(text)
        self.largest_symbol = text.max()
        self.transform = WaveletTree(text[suffixes - 1])
        self.sampled = BitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and occurrence count of each phrase ``symbols[end - length:end]``."""
        ranges = np.tile([[0], [self.rows]], len(ends))
        active, match_len = np.arange(len(ends)), 0
        while len(
            active := active[
                (lengths[active] > match_len) & (ranges[0, active] < ranges[1, active])
            ]
        ):
            match_len += 1
            query_symbols = symbols[ends[active] - match_len]
            in_alphabet = (query_symbols > 0) & (query_symbols <= self.largest_symbol)
            ranges[:, active] = (
                self.transform.sorted_rank(query_symbols, ranges[:, active])
                * in_alphabet
            )
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, first_rows: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
        """Return the start of each occurrence, grouped by phrase, by stepping back to a sampled position."""
        rows = expand_ranges(first_rows, occurrences)
        starts = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.at(rows)
            starts[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = self.transform.sorted_position(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts
