"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelspark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    row_sums,
    splitmix64,
    run_start_mask,
)
from funnelspark.llm.words import WHITE_SPACE, split_words

_EMPTY = np.iinfo(np.uint64).max
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes. Set `i` is `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def overlap(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of non-empty set `row` with each other set."""
        row_hashes = self[row]
        sizes = self.offsets[other_rows + 1] - self.offsets[other_rows]
        other_hashes = self.hashes[concat_ranges(self.offsets[other_rows], sizes)]
        in_both = (
            row_hashes.take(np.searchsorted(row_hashes, other_hashes), mode="clip")
            == other_hashes
        )
        intersection_sizes = row_sums(in_both, lengths_to_offsets(sizes))
        return intersection_sizes, len(row_hashes) + sizes - intersection_sizes


def shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash each text's distinct word n-grams. Short non-empty texts yield a single shingle."""
    words = split_words(pc.ascii_lower(texts), WHITE_SPACE)
    lengths = words.lengths()
    # Zero-pad each text so that shingles don't cross text boundaries.
    starts = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.ids]
    rolling_hashes = padded.copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes[:-shift] += padded[shift:]

    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    hashes = rolling_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[distinct_mask], lengths_to_offsets(row_sums(distinct_mask, offsets))
    )


def compute_signatures(sets: ShingleSets, num_slots: int) -> np.ndarray:
    """Return a signature of 16-bit values per set. Slot match rate estimates Jaccard similarity.

    Each element permutes the slots using its hash as the seed, and generates the candidate value j
    plus a random fraction for the j-th slot of its permutation. Each slot keeps its minimum. An
    element ranks only one slot first, so the minima come from more distinct elements than with
    independent hashes, which lowers the variance. Candidate values increase with j, so a set can
    stop early once all its slots are filled.
    """
    signatures = np.full((len(sets.offsets) - 1, num_slots), _EMPTY)

    def sample_swap_indices(seeds: np.ndarray, rank: int) -> np.ndarray:
        """Sample indices in `[rank, num_slots)` for one step of a Fisher-Yates shuffle."""
        return rank + ((seeds >> 32) * np.uint64(num_slots - rank) >> 32).view(np.int64)

    def update_minima(
        seeds: np.ndarray, set_ids: np.ndarray, slot: np.ndarray, rank: int
    ) -> np.ndarray:
        """Update the slot minima and return the indices of elements whose set has empty slots."""
        values = seeds & 0xFFFFFFFF | np.uint64(rank << 32)
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slot, values)
        return np.flatnonzero((signatures == _EMPTY).any(axis=1)[set_ids])

    # Large sets fill every slot in the first pass, so their permutations are never materialized.
    seeds, set_ids = splitmix64(sets.hashes), offsets_to_row_ids(sets.offsets)
    first_slot = sample_swap_indices(seeds, 0)
    active = update_minima(seeds, set_ids, first_slot, 0)
    perms = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(active)
    )
    perm_starts = np.arange(len(active)) * num_slots
    perms[perm_starts + first_slot[active]] = 0

    rank = 1
    while len(active):
        seeds, set_ids = splitmix64(seeds[active]), set_ids[active]
        swap_indices = perm_starts + sample_swap_indices(seeds, rank)
        slot, perms[swap_indices] = perms[swap_indices], perms[perm_starts + rank]
        active = update_minima(seeds, set_ids, slot, rank)
        perm_starts, rank = perm_starts[active], rank + 1
    return signatures.astype("<u2")
