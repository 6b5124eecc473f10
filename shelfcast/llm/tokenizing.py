"""Batch tokenization with a cache that avoids re-encoding repeated words.

A byte-level BPE tokenizer always starts a new token at a space followed by a visible character.
Texts are split into pieces at those boundaries, and only pieces missing from the task's cache are
sent to the tokenizer. The ids are identical to those from encoding the whole text. Other kinds of
tokenizer fall back to encoding whole texts.
"""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.words import (
    to_flat_bytes,
    from_flat_bytes,
    counts_to_offsets,
    concat_ranges,
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
MAX_REMEMBERED_BYTES = 64 * 2**20
PIECES_PER_CALL, CALLS_PER_BATCH = 64, 256


class Encoder:
    """Encodes texts with the tokenizer defined by `tokenizer_json`, adding no special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_piece = _safe_split_bytes(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._pieces = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.uint32)
        self._counts = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._starts_piece is None:
            return self._encode_strings(texts)
        data, text_offsets = to_flat_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[: max(len(data) - 1, 0)] = (
            data[:-1] == ord(" ")
        ) & self._starts_piece.take(data[1:])
        is_split[text_offsets] = True
        offsets = np.flatnonzero(is_split)
        pieces = from_flat_bytes(data, offsets).dictionary_encode()

        cache_indices = (
            pc.index_in(pieces.dictionary, self._pieces)
            .fill_null(-1)
            .to_numpy()
            .astype(int)
        )
        misses = pieces.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        ids, counts = map(
            np.concatenate, zip((self._ids, self._counts), self._encode_pieces(misses))
        )
        if (
            self._pieces.nbytes + misses.nbytes + ids.nbytes + counts.nbytes
            <= MAX_REMEMBERED_BYTES
        ):
            self._pieces = pa.concat_arrays([self._pieces, misses])
            self._ids, self._counts = ids, counts

        cache_indices = cache_indices.take(pieces.indices.to_numpy())
        lengths = counts.take(cache_indices)
        token_offsets = counts_to_offsets(lengths)[
            np.searchsorted(offsets, text_offsets)
        ]
        return ids.take(
            concat_ranges(counts_to_offsets(counts).take(cache_indices), lengths)
        ), np.diff(token_offsets)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces in concatenated groups, then map tokens back to pieces by byte offset."""
        data, offsets = to_flat_bytes(pieces)
        starts = offsets[:-1]
        joins_previous = (np.diff(offsets) > 1) & (data[starts] == ord(" "))
        joins_previous &= self._starts_piece[data.take(starts + 1, mode="clip")]
        joins_previous[::PIECES_PER_CALL] = False
        strings = from_flat_bytes(data, np.append(starts[~joins_previous], offsets[-1]))
        ids, _ = self._encode_strings(strings.cast(pa.large_string()))
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_strings(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(strings), CALLS_PER_BATCH):
            batch = strings.slice(start, CALLS_PER_BATCH).to_pylist()
            batch_ids = [
                e.ids
                for e in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts += map(len, batch_ids)
        return np.concatenate(ids), np.array(counts, np.int64)


def _safe_split_bytes(config: dict) -> np.ndarray | None:
    """Return a mask of bytes before which a space always starts a token, or None if unknown."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    flags = ("lstrip", "rstrip", "single_word")
    is_plain_bpe = (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(content.isascii() and " " not in content for content in added_tokens)
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )
    if not is_plain_bpe:
        return None
    is_safe = np.arange(256) > ord(" ")
    is_safe[
        [*UNICODE_SPACE_LEAD_BYTES, *(ord(content[0]) for content in added_tokens)]
    ] = False
    return is_safe
