"""An FM-index over word ids with vectorised phrase search."""

import numpy as np

from funnelspark.llm.arrays import run_start_mask

# Suffix array sampling interval. Other positions are recovered by LF-mapping back to a sample.
SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per tree level (the wavelet matrix layout).

    Each level applies a stable sort on one bit, least significant first, so the leaves are in
    symbol order. Traversing from a position to its leaf therefore yields the number of smaller
    symbols plus the symbol's rank, which is the LF-mapping an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)).astype(bool)
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each symbol, count all smaller symbols plus its occurrences before the position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, bits in enumerate(self._levels):
            go_right = bits.get(positions) if symbols is None else symbols >> level & 1
            ranks = bits.rank(positions)
            positions = np.where(go_right, bits.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform and sampled suffix array of a text of positive symbols."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase `symbols[start:start + length]`.

        Returns each phrase's first suffix array row and its occurrence count.
        Phrase symbols must not exceed the largest symbol in the indexed text.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        for n_matched in range(int(lengths.max(initial=0))):
            active = np.flatnonzero((low < high) & (n_matched < lengths))
            next_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            low[active] = self._transform.sorted_rank(low[active], next_symbols)
            high[active] = self._transform.sorted_rank(high[active], next_symbols)
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position for each suffix array row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text`, which must end with a unique 0 sentinel.

    Uses prefix doubling. The first pass sorts by as many symbols as fit in an int64 key. Each later
    pass doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(text)
    bits_per_symbol = max(int(text.max()).bit_length(), 8)
    prefix_len = 63 // bits_per_symbol
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys <<= bits_per_symbol
        keys[: max(size - shift, 0)] |= text[shift:]
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        is_run_start = run_start_mask(keys[sort_idx])
        order[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order
