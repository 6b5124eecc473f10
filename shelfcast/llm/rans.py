"""Token id file format using static range asymmetric numeral systems (Duda 2013; Giesen 2014).

All numbers are little-endian. The file layout is:

    header        `HEADER_DTYPE`
    symbols       `SYMBOL_DTYPE` per distinct token id: the frequency table shared by all blocks
    documents     `DOCUMENT_DTYPE` per document, in the order their tokens are stored
    checkpoints   `CHECKPOINT_DTYPE` per block of `BLOCK_TOKENS` token ids
    index CRC-32  checksum of everything above
    words         the 32-bit encoder output of every block

Within a block, `LANES` interleaved rANS coders share one word stream. A checkpoint stores their
final states, the offset of their words and the CRC-32 of the block's token ids, so blocks can be
decoded and verified independently and in parallel.
"""

import zlib
from typing import NamedTuple

import numpy as np

MAGIC = b"TOKRANS1"
PRECISION, LANES, STEPS = 22, 16, 1024
BLOCK_TOKENS = LANES * STEPS
# Renormalization keeps each coder's state between this bound and 2**32 times this bound.
STATE_LOWER_BOUND = 2**31

HEADER_DTYPE = np.dtype(
    [("magic", "S8"), ("n_symbols", "<u8"), ("n_documents", "<u8"), ("n_blocks", "<u8")]
)
SYMBOL_DTYPE = np.dtype([("id", "<u4"), ("frequency", "<u4")])
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])
CHECKPOINT_DTYPE = np.dtype(
    [("first_word", "<i8"), ("states", "<u8", LANES), ("crc32", "<u4")]
)


class CorruptFileError(ValueError):
    """Raised when the data is not a valid token file or fails a checksum."""


def encode_file(
    doc_ids: np.ndarray, n_tokens: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Encode documents as a token file, given their concatenated `token_ids`."""
    token_ids = token_ids.astype("<u4", copy=False)
    frequencies = _normalize_frequencies(np.bincount(token_ids))
    states, n_words, words = _encode_blocks(token_ids, frequencies)

    symbols = np.rec.fromarrays(
        [np.flatnonzero(frequencies), frequencies[frequencies > 0]], SYMBOL_DTYPE
    )
    checkpoints = np.zeros(len(states), CHECKPOINT_DTYPE)
    checkpoints["first_word"], checkpoints["states"] = (
        n_words.cumsum() - n_words,
        states,
    )
    checkpoints["crc32"] = [
        zlib.crc32(token_ids[start : start + BLOCK_TOKENS])
        for start in range(0, len(token_ids), BLOCK_TOKENS)
    ]
    header = np.array((MAGIC, len(symbols), len(doc_ids), len(states)), HEADER_DTYPE)
    tables = (
        header,
        symbols,
        np.rec.fromarrays([doc_ids, n_tokens], DOCUMENT_DTYPE),
        checkpoints,
    )
    index = b"".join(table.tobytes() for table in tables)
    return index + zlib.crc32(index).to_bytes(4, "little") + words.tobytes()


def _normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale `counts` to sum to 2**PRECISION without rounding any nonzero count to zero."""
    nonzero = counts > 0
    if not nonzero.any():
        return counts
    frequencies = nonzero + counts * (2**PRECISION - nonzero.sum()) // counts.sum()
    frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies


def _encode_blocks(
    token_ids: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's final states and word count, and the concatenated output words."""
    # Pad the last block with a symbol of probability 1, which leaves the state unchanged.
    cum_freqs = np.append(frequencies.cumsum() - frequencies, 0).astype(np.uint64)
    freqs = np.append(frequencies, 2**PRECISION).astype(np.uint64)
    blocks = np.pad(
        token_ids, (0, -len(token_ids) % BLOCK_TOKENS), constant_values=len(frequencies)
    )
    blocks = blocks.reshape(-1, STEPS, LANES)
    states = np.full((len(blocks), LANES), STATE_LOWER_BOUND, np.uint64)
    words = np.empty(blocks.shape, "<u4")
    emitted = np.empty(blocks.shape, bool)
    for step in reversed(range(STEPS)):
        symbols = blocks[:, step].astype(np.intp)
        freq = freqs.take(symbols)
        needs_renorm = states >> (63 - PRECISION) >= freq
        words[:, step], emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(states >> (needs_renorm * np.uint64(32)), freq)
        states = (quotient << PRECISION) + remainder + cum_freqs.take(symbols)
    return states, np.count_nonzero(emitted, axis=(1, 2)), words[emitted]


class TokenFile(NamedTuple):
    """The parsed sections of a token file."""

    symbols: np.ndarray
    documents: np.ndarray
    checkpoints: np.ndarray
    words: np.ndarray

    @classmethod
    def parse(cls, content: bytes) -> "TokenFile":
        if len(content) < HEADER_DTYPE.itemsize or not content.startswith(MAGIC):
            raise CorruptFileError("This is not a token file")
        _, *counts = np.frombuffer(content, HEADER_DTYPE, 1).item()
        tables, pos = [], HEADER_DTYPE.itemsize
        for dtype, count in zip(
            (SYMBOL_DTYPE, DOCUMENT_DTYPE, CHECKPOINT_DTYPE), counts
        ):
            if pos + count * dtype.itemsize > len(content):
                raise CorruptFileError("The index is cut off")
            tables.append(np.frombuffer(content, dtype, count, pos))
            pos += count * dtype.itemsize
        if zlib.crc32(content[:pos]).to_bytes(4, "little") != content[pos : pos + 4]:
            raise CorruptFileError("The index fails its checksum")
        return cls(
            *tables,
            np.frombuffer(content, "<u4", (len(content) - pos) // 4 - 1, pos + 4),
        )

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the token ids from `start` to `end`, decoding only the blocks that hold them."""
        total = int(self.documents["n_tokens"].sum())
        end = total if end is None else min(end, total)
        start_block = start // BLOCK_TOKENS
        end_block = -(-end // BLOCK_TOKENS)
        checkpoints = self.checkpoints[start_block:end_block]
        offset = start_block * BLOCK_TOKENS
        token_ids = self._decode_blocks(checkpoints)[: total - offset]
        for block, checksum in enumerate(checkpoints["crc32"]):
            if (
                zlib.crc32(token_ids[block * BLOCK_TOKENS : (block + 1) * BLOCK_TOKENS])
                != checksum
            ):
                raise CorruptFileError(
                    f"Block {start_block + block} fails its checksum"
                )
        return token_ids[start - offset : end - offset]

    def _decode_blocks(self, checkpoints: np.ndarray) -> np.ndarray:
        symbol_to_id = self.symbols["id"].copy()
        freqs = self.symbols["frequency"].astype(np.int64)
        cum_freqs = freqs.cumsum() - freqs
        words = np.append(self.words, np.uint32(0))
        slot_to_symbol = np.repeat(
            np.arange(len(freqs), dtype=np.min_scalar_type(len(freqs))), freqs
        )
        states = checkpoints["states"].astype(np.int64)
        last_read = checkpoints["first_word"][:, None] - 1
        blocks = np.empty((len(checkpoints), STEPS, LANES), "<u4")
        for step in range(STEPS):
            slots = states & (2**PRECISION - 1)
            symbols = slot_to_symbol.take(slots).astype(np.intp)
            blocks[:, step] = symbol_to_id.take(symbols)
            states = (
                freqs.take(symbols) * (states >> PRECISION)
                + slots
                - cum_freqs.take(symbols)
            )
            needs_renorm = states < STATE_LOWER_BOUND
            last_read = last_read[:, -1:] + needs_renorm.cumsum(axis=1)
            states = (states << (32 * needs_renorm)) | (
                words.take(last_read, mode="clip") * needs_renorm
            )
        return blocks.ravel()
