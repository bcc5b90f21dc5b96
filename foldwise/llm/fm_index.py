"""An FM-index (Ferragina and Manzini 2000) over one shard's symbols, with vectorised phrase search."""

import numpy as np

from foldwise.llm.arrays import lengths_to_offsets

# The suffix array is sampled at this interval of text positions; locating any position takes fewer steps than this.
SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. The text must end in a unique 0 sentinel."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    position_bits = size.bit_length()
    prefix_len = min((63 - position_bits) // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    slots = np.arange(size)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - offset] |= symbols[offset:]
    keys = np.sort(keys << position_bits | slots)
    keys, suffix_array = keys >> position_bits, keys & (1 << position_bits) - 1
    suffixes = suffix_array
    ranks = np.empty(size, np.int64)
    while len(slots):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        prefix_len = 2 * prefix_len
        suffix_array[slots] = suffixes
    return suffix_array


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, flags: np.ndarray):
        packed = np.packbits(flags, bitorder="little")
        self.blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.blocks))
        self.zeros = len(flags) - self.ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.blocks[positions >> 6] & low_bits_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level of a wavelet tree, where the zeros precede the ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FmIndex:
    """The Burrows-Wheeler transform of a text of positive symbols, stored as a wavelet tree.

    The tree is stored level by level and branches on the least significant bit first. Its leaves are therefore
    sorted by symbol, so one descent gives a symbol's rank plus the count of all smaller symbols (the LF mapping).
    """

    def __init__(self, text: np.ndarray, max_symbol: int):
        symbols = np.append(text, 0).astype(np.min_scalar_type(max_symbol))
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self.size = len(symbols)
        self.sampled = _RankBitVector(is_sampled)
        self.samples = suffix_array[is_sampled]
        self.levels, bwt = [], symbols[suffix_array - 1]
        for level in range(max_symbol.bit_length()):
            bits = bwt & 1 << level > 0
            self.levels.append(_RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and the occurrence count of each phrase `symbols[start : start + length]`."""
        row_ranges = np.tile([[0], [self.size]], len(starts))
        active, matched_len = np.arange(len(starts)), 0
        while len(active):
            matched_len += 1
            query_symbols = symbols[starts[active] + lengths[active] - matched_len]
            narrowed = row_ranges[:, active]
            for level, bit_vector in enumerate(self.levels):
                narrowed = bit_vector.descend(narrowed, query_symbols >> level & 1)
            row_ranges[:, active] = narrowed
            active = active[
                (narrowed[1] > narrowed[0]) & (lengths[active] > matched_len)
            ]
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for bit_vector in self.levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions
