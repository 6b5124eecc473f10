"""Vectorised word splitting and hashing for batches of texts, using NumPy."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.corpus import ASCII_WHITESPACE

# Texts are processed in chunks of about this size to bound each task's memory use.
CHUNK_BYTES = 4 * 2**20

IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(ASCII_WHITESPACE.encode()))
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about `chunk_bytes` of `text`, never splitting a text."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = run_starts(counts_to_offsets(lengths)[:-1] // chunk_bytes).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers bijectively to uniform 64-bit values using the SplitMix64 step."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of each sliding window of `n` consecutive values."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, n):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return splitmix64(combined)


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts`, which must be non-null, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Word `i` is `lengths[i]` bytes of `data` at `starts[i]`; `bounds` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: np.ndarray = IS_NON_WHITESPACE
    ) -> "Words":
        """Split texts into maximal runs of bytes for which `is_word_byte` is true."""
        data, offsets = to_flat_bytes(texts)
        # Insert a space before each text, and pad the end so eight-byte reads stay in bounds.
        data = np.insert(data, np.append(offsets, [offsets[-1]] * 7), ord(" "))
        in_word = is_word_byte.take(data)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(data, starts, edges[1::2] - starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = splitmix64(
            self.eight_bytes(self.starts, self.lengths)
        ) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_blocks)
        blocks = self.eight_bytes(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(splitmix64(blocks) + offsets.view(np.uint64)),
        )
        return hashes

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words, so that only identical words share an id."""
        words = from_flat_bytes(
            self.gather(self.starts, self.lengths), counts_to_offsets(self.lengths)
        )
        return words.dictionary_encode().indices.to_numpy()

    def gather(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Concatenate the bytes of the given spans, which must be sorted and non-overlapping."""
        edges = np.column_stack([starts, starts + lengths]).ravel()
        run_lengths = np.diff(edges, prepend=0, append=len(self.data))
        is_selected = np.zeros(len(run_lengths), bool)
        is_selected[1::2] = True
        return self.data[np.repeat(is_selected, run_lengths)]
