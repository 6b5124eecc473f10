"""Batched shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik 2006).

Sets are grouped into bands by size, and a pair is compared in the band of the smaller set. Each
band hash-partitions the shingle domain into parts, and each part into three cells. Every pair of
cells in a part yields a signature: a hash of the set's shingles in those cells. It takes two
differing shingles to change all three signatures of a part, and a band has more parts than a
similar pair's differences can change, so the pair always shares a signature.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.words import (
    Words,
    splitmix64,
    ngram_hashes,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)

CELLS = 3
# Maximum set size of each band. The last band also holds all larger sets.
BAND_LIMITS = np.ceil(8 * 1.7 ** np.arange(28)).astype(np.int64)
# Extra parts give a set enough slack to drop its empty and its most frequent signatures.
SPARE_SHARE, SPARE_PARTS = 0.1, 32
# A signature is its slot (band, part and cell pair) followed by a hash of its shingles.
CONTENT_BITS = 37
MAX_PARTS = 2**22


class Sets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text in a batch, concatenated."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "Sets":
        """Build ASCII-lowercased `n`-word shingles: one for a shorter text, none without words."""
        words = Words.of(pc.ascii_lower(texts))
        padded_lengths = np.maximum(words.counts, n)
        starts = counts_to_offsets(padded_lengths)[:-1]
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        counts = np.where(words.counts > 0, padded_lengths - n + 1, 0)
        shingles = ngram_hashes(padded, n)[concat_ranges(starts, counts)]
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.zeros(len(shingles) + 1, bool)
        is_first[run_starts(shingles)] = is_first[offsets] = True
        distinct = np.flatnonzero(is_first[:-1])
        return cls(shingles[distinct], np.diff(np.searchsorted(distinct, offsets)))


class SignatureBatch(NamedTuple):
    """One entry per (set, band) pair, plus the non-empty signatures of all entries.

    `spare` is an entry's slack: how far the number of differences needed to change all of its
    signatures may drop while a similar set is still guaranteed to share one.
    """

    entry_set: np.ndarray
    entry_slot: np.ndarray
    spare: np.ndarray
    signatures: np.ndarray
    signature_set: np.ndarray


@dataclass(frozen=True)
class SignatureScheme:
    """Signature generation and exact verification for `n`-word shingles at Jaccard `threshold`."""

    n: int
    threshold: Fraction

    def parts_by_band(self) -> np.ndarray:
        numer, denom = self.threshold.as_integer_ratio()
        max_distance = BAND_LIMITS * (denom - numer) // numer
        parts = (
            np.ceil((1 + SPARE_SHARE) * (max_distance + 1) / 2).astype(np.int64)
            + SPARE_PARTS
        )
        return np.where(parts <= MAX_PARTS, parts, SPARE_PARTS)

    def sign(self, sets: Sets) -> SignatureBatch:
        numer, denom = self.threshold.as_integer_ratio()
        own_band = np.searchsorted(BAND_LIMITS[:-1], sets.sizes)
        min_band = np.searchsorted(BAND_LIMITS[:-1], -(-sets.sizes * numer // denom))
        n_bands = own_band - min_band + 1
        entry_set = np.repeat(np.arange(len(n_bands)), n_bands)
        band = concat_ranges(min_band, n_bands)
        sizes = sets.sizes[entry_set]
        parts = self.parts_by_band()[band]
        first_slot = counts_to_offsets(CELLS * self.parts_by_band())[band]
        first_cell = counts_to_offsets(CELLS * parts)

        shingles = sets.shingles[
            concat_ranges(counts_to_offsets(sets.sizes)[entry_set], sizes)
        ]
        cell = ((shingles >> 32).view(np.int64) * np.repeat(CELLS * parts, sizes)) >> 32
        cell += np.repeat(first_cell[:-1], sizes)
        sums = np.zeros(first_cell[-1], np.uint64)
        occupied = np.zeros(first_cell[-1], np.int8)
        np.add.at(sums, cell, shingles)
        occupied[cell] = 1

        # Leaving out one cell at a time enumerates the pairs of cells.
        part_sums, part_occupied = (
            sum(x[c::CELLS] for c in range(CELLS)) for x in (sums, occupied)
        )
        nonempty = np.flatnonzero(np.repeat(part_occupied, CELLS) > occupied)
        content_hash = splitmix64(part_sums[nonempty // CELLS] - sums[nonempty]) >> (
            64 - CONTENT_BITS
        )
        n_nonempty = np.diff(np.searchsorted(nonempty, first_cell))
        slots = nonempty + np.repeat(first_slot - first_cell[:-1], n_nonempty)
        signatures = (slots.view(np.uint64) << CONTENT_BITS) | content_hash

        min_mismatch_distance = np.diff(
            counts_to_offsets(np.minimum(part_occupied, 2))[first_cell // CELLS]
        )
        max_other_size = np.where(
            band == own_band[entry_set], sizes * denom // numer, BAND_LIMITS[band]
        )
        max_distance = (sizes + max_other_size) * (denom - numer) // (denom + numer)
        slack = min_mismatch_distance - max_distance - 1
        return SignatureBatch(
            entry_set, first_slot, slack, signatures, np.repeat(entry_set, n_nonempty)
        )

    def are_similar(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        numer, denom = self.threshold.as_integer_ratio()
        return (overlap > 0) & (overlap * denom >= (size_sum - overlap) * numer)


def signature_slots(signatures: np.ndarray) -> np.ndarray:
    return (signatures >> CONTENT_BITS).view(np.int64)


def select_prefix_signatures(
    entry: np.ndarray,
    slots: np.ndarray,
    sort_keys: tuple[np.ndarray, ...],
    slack: np.ndarray,
) -> np.ndarray:
    """Apply prefix filtering and return the indices of the signatures that each entry must keep.

    Each entry drops its highest signatures in a global ordering (`sort_keys`, last key first, then
    the slot) until its `slack` is used up. The lowest signature that two similar sets have in
    common is therefore kept by both.
    """
    order = np.lexsort((-slots, *(-key for key in sort_keys), entry))
    entry = entry[order]
    part_key = (entry << 32) | (slots[order] // CELLS)
    part_order = np.argsort(part_key, kind="stable")
    starts = run_starts(part_key[part_order])
    # One difference can change two signatures of a part, so dropping the second costs no slack.
    cost = np.empty(len(order), np.int64)
    cost[part_order] = concat_ranges(0, np.diff(starts, append=len(order))) != 1
    cum_cost = counts_to_offsets(cost)
    return order[cum_cost[1:] - cum_cost[np.searchsorted(entry, entry)] > slack[entry]]


class Block:
    """Exact Jaccard verification between the sets in one candidate block."""

    def __init__(self, texts: pa.Array, scheme: SignatureScheme):
        sets = Sets.of(texts, scheme.n)
        _, ids, counts = np.unique(
            sets.shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[ids] > 1
        self._scheme = scheme
        self._sizes = sets.sizes
        self._ids = ids[is_shared]
        self._bounds = counts_to_offsets(is_shared)[counts_to_offsets(sets.sizes)]
        self._n_shared = np.diff(self._bounds)
        self._marks = np.zeros(len(counts), np.int32)

    def similar_to(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose similarity to set `query` meets the threshold."""
        max_overlap = np.minimum(self._n_shared[query], self._n_shared[candidates])
        candidates = candidates[
            self._scheme.are_similar(
                max_overlap, self._sizes[query] + self._sizes[candidates]
            )
        ]
        if not len(candidates):
            return candidates
        query_ids = self._ids[self._bounds[query] : self._bounds[query + 1]]
        counts = self._n_shared[candidates]
        self._marks[query_ids] = 1
        hits = self._marks[self._ids[concat_ranges(self._bounds[candidates], counts)]]
        self._marks[query_ids] = 0
        overlap = np.add.reduceat(hits, counts_to_offsets(counts)[:-1], dtype=np.int64)
        return candidates[
            self._scheme.are_similar(
                overlap, self._sizes[query] + self._sizes[candidates]
            )
        ]
