"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is its smallest word trigram under a fixed ordering, so identical windows share
a minimiser. Consecutive windows with the same minimiser form a run, which is shuffled to that
minimiser's bucket as a single string. Each bucket then sorts its windows to find the first document
containing each one (Li et al. 2013, minimum substring partitioning; Deorowicz et al. 2015, KMC 2).
Matches are verified on the words themselves, not just their hashes.

Two steps limit the skew caused by common passages. Frequent trigrams rank last in the ordering, so
a window is partitioned by a rare trigram whenever it has one. Identical runs within a chunk are
also deduplicated map-side: only the first document's text is shuffled, and the other documents'
runs are marked as duplicates immediately.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, struct

from shelfcast.llm.corpus import documents, total_text_bytes
from shelfcast.llm.parcels import PAYLOAD_SCHEMA, Batches, Route
from shelfcast.llm.skew import bloom_join
from shelfcast.llm.words import (
    Words,
    iter_chunks,
    from_flat_bytes,
    splitmix64,
    ngram_hashes,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)
from shelfcast.sources.scratch import materialize

MINIMISER_WORDS = 3
MAX_RUN_WINDOWS = 128
# Number of most frequent trigrams to rank last. This affects only bucket balance, not the results.
FREQUENT_TRIGRAMS = 2**16
FREQUENT_IN_CHUNK = 4
FREQUENT_SLOTS = 2**22

# A run is `count` windows from word `start` of a document. Empty `words` marks a known duplicate.
RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "count": pa.int64(),
        "words": pa.large_binary(),
    }
)
SPAN_SCHEMA = "start long, end long"
OUTPUT_SCHEMA = f"doc_id long, text string, n_words long, n_removed long, removed array<struct<{SPAN_SCHEMA}>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 2 * 2**20
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns `doc_id`, `text` (the remaining words, joined by single spaces), `n_words`, `n_removed`
    and `removed` (the removed spans as word positions, end exclusive). Windows are matched against
    the original input. Passages repeated only within their first document are kept, as are texts
    shorter than one window. Texts are never truncated. Nulls, duplicate ids and extra columns are
    handled as in `shelfcast.llm.corpus`, and empty input gives empty output. Each bucket holds the
    windows from about `bucket_bytes` of text.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    docs = documents(docs)
    route = Route.sized(RUN_SCHEMA, total_text_bytes(docs), bucket_bytes)
    frequent = _find_frequent_minimisers(docs, min(MINIMISER_WORDS, window))
    # Sort so that chunks are deterministic across task retries and have their smallest ids first.
    runs = docs.sortWithinPartitions("doc_id").mapInArrow(
        partial(_emit_runs, window=window, frequent=frequent, route=route),
        PAYLOAD_SCHEMA,
    )
    repeats = route.deliver(
        runs,
        partial(_find_repeats_in_bucket, window=window, held_bytes=8 * bucket_bytes),
        f"doc_id long, {SPAN_SCHEMA}",
    )
    spans = repeats.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    docs_with_spans = bloom_join(docs, materialize(spans, "repeats"), keep_others=True)
    return docs_with_spans.mapInArrow(_remove_spans, OUTPUT_SCHEMA)


def _find_frequent_minimisers(docs: DataFrame, ngram_size: int) -> np.ndarray:
    def count_ngrams(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            hashes = ngram_hashes(Words.of(chunk["text"]).hashes(), ngram_size)
            values, counts = np.unique(hashes, return_counts=True)
            is_frequent = counts >= FREQUENT_IN_CHUNK
            slots = (values[is_frequent] % FREQUENT_SLOTS).view(np.int64)
            yield pa.record_batch({"slot": slots, "n": counts[is_frequent]})

    totals = (
        docs.mapInArrow(count_ngrams, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
    )
    return (
        totals.orderBy(desc("n"), "slot")
        .limit(FREQUENT_TRIGRAMS)
        .toArrow()["slot"]
        .to_numpy()
    )


def _compute_minimisers(
    hashes: np.ndarray, window: int, is_frequent: np.ndarray
) -> np.ndarray:
    """Return the minimiser (smallest trigram) of the window starting at each position."""
    ngram_size = min(MINIMISER_WORDS, window)
    ngrams = ngram_hashes(hashes, ngram_size)
    ranks_last = is_frequent[ngrams.view(np.int64) & (FREQUENT_SLOTS - 1)]
    minimisers = (ngrams >> 1) | (ranks_last.astype(np.uint64) << 63)
    n_covered = 1
    ngrams_per_window = window - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        n_covered += step
    return minimisers


def _emit_runs(
    batches: Batches, window: int, frequent: np.ndarray, route: Route
) -> Batches:
    is_frequent = np.zeros(FREQUENT_SLOTS, bool)
    is_frequent[frequent] = True
    for chunk in iter_chunks(batches):
        doc_ids = chunk["doc_id"].to_numpy()
        words = Words.of(chunk["text"])
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        doc_indices = np.repeat(np.arange(len(chunk)), words.counts)[window_starts]
        minimisers = _compute_minimisers(words.hashes(), window, is_frequent)[
            window_starts
        ]
        run_offsets = np.union1d(run_starts(minimisers), run_starts(doc_indices))
        n_parts = -(-np.diff(run_offsets, append=len(window_starts)) // MAX_RUN_WINDOWS)
        run_offsets = np.repeat(run_offsets, n_parts) + MAX_RUN_WINDOWS * concat_ranges(
            0, n_parts
        )
        counts = np.diff(run_offsets, append=len(window_starts))
        doc_indices = doc_indices[run_offsets]
        first_words = window_starts[run_offsets]

        last_words = first_words + counts + window - 2
        data = words.data.tobytes()
        ends = words.starts[last_words] + words.lengths[last_words]
        starts = words.starts[first_words]
        first_doc_by_text = {}
        run_texts = []
        for start, end, doc_index in zip(
            starts.tolist(), ends.tolist(), doc_indices.tolist()
        ):
            text = data[start:end]
            run_texts.append(
                text
                if first_doc_by_text.setdefault(text, doc_index) == doc_index
                else b""
            )
        run_texts = pa.array(run_texts, pa.large_binary())

        has_text = pc.binary_length(run_texts).to_numpy() > 0
        keys = np.where(
            has_text, minimisers[run_offsets], doc_ids.view(np.uint64)[doc_indices]
        )
        records = [
            doc_ids[doc_indices],
            first_words - words.bounds[doc_indices],
            counts,
            run_texts,
        ]
        yield route.send(records, route.bucket_of(keys), sender=doc_ids[0])


def _find_repeats_in_bucket(parcels: Batches, window: int, held_bytes: int) -> Batches:
    """Yield the word spans of duplicate windows, evicting fully duplicate runs above `held_bytes`."""
    buffer, buffer_bytes = [], 0
    for runs in parcels:
        buffer.append(runs)
        buffer_bytes += runs.nbytes
        if buffer_bytes > held_bytes:
            repeats, pending_runs = _find_repeats(pa.concat_batches(buffer), window)
            yield repeats
            buffer = [pending_runs]
            buffer_bytes = pending_runs.nbytes
            held_bytes = max(held_bytes, 2 * buffer_bytes)
    yield _find_repeats(pa.concat_batches(buffer), window)[0]


def _find_repeats(
    runs: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the spans of windows also found under a smaller id, and runs not fully duplicated."""
    doc_ids, starts, counts = (
        runs[name].to_numpy() for name in ("doc_id", "start", "count")
    )
    words = Words.of(runs["words"])
    run_indices = np.repeat(np.arange(len(runs)), counts)
    has_text = words.counts > 0
    is_repeat = ~has_text[run_indices]
    if has_text.any():
        positions = concat_ranges(words.bounds[:-1][has_text], counts[has_text])
        unchecked_windows = np.flatnonzero(~is_repeat)
        is_repeat[unchecked_windows] = _has_earlier_occurrence(
            words.ids(), positions, doc_ids[run_indices[unchecked_windows]], window
        )
    span_starts = run_starts(2 * run_indices + is_repeat)
    lengths = np.diff(span_starts, append=len(run_indices))[is_repeat[span_starts]]
    span_starts = span_starts[is_repeat[span_starts]]
    first_words = concat_ranges(starts, counts)[span_starts]
    spans = {"start": first_words, "end": first_words + lengths + window - 1}
    is_pending = np.bincount(run_indices[~is_repeat], minlength=len(runs)) > 0
    return pa.record_batch(
        {"doc_id": doc_ids[run_indices[span_starts]], **spans}
    ), runs.filter(is_pending)


def _has_earlier_occurrence(
    word_ids: np.ndarray, positions: np.ndarray, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Flag windows that occur under a smaller id, prefiltering by hash before comparing words."""
    hashes = ngram_hashes(splitmix64(word_ids), window)[positions]
    _, hash_indices, hash_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(hash_counts[hash_indices] > 1)
    window_word_ids = sliding_window_view(word_ids, window)[positions[candidates]]
    window_keys = window_word_ids.view(f"V{window * word_ids.itemsize}").ravel()
    distinct_keys, group_ids = np.unique(window_keys, return_inverse=True)
    min_doc_ids = np.full(len(distinct_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids[candidates])
    has_earlier = np.zeros(len(positions), bool)
    has_earlier[candidates] = min_doc_ids[group_ids] < doc_ids[candidates]
    return has_earlier


def _remove_spans(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        spans = chunk["spans"].flatten()
        n_spans = pc.list_value_length(chunk["spans"]).fill_null(0).to_numpy()
        doc_starts = np.repeat(words.bounds[:-1], n_spans)
        deltas = np.zeros(len(words.starts) + 1, int)
        np.add.at(deltas, doc_starts + spans.field("start").to_numpy(), 1)
        np.add.at(deltas, doc_starts + spans.field("end").to_numpy(), -1)
        is_removed = deltas.cumsum()[:-1] > 0

        kept_indices = np.flatnonzero(~is_removed)
        kept_bounds = np.searchsorted(kept_indices, words.bounds)
        needs_space = np.ones(len(kept_indices), bool)
        needs_space[kept_bounds[1:][np.diff(kept_bounds) > 0] - 1] = False
        offsets = counts_to_offsets(words.lengths[kept_indices] + needs_space)
        data = words.gather(words.starts[kept_indices], np.diff(offsets))
        data[offsets[1:][needs_space] - 1] = ord(" ")

        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": from_flat_bytes(data, offsets[kept_bounds]).cast(
                    chunk["text"].type, False
                ),
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_bounds),
                "removed": _merge_spans(is_removed, words.bounds),
            }
        )


def _merge_spans(is_removed: np.ndarray, bounds: np.ndarray) -> pa.Array:
    doc_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    edges = np.append(run_starts(2 * doc_indices + is_removed), len(is_removed))
    starts = edges[:-1][is_removed[edges[:-1]]]
    ends = edges[1:][is_removed[edges[:-1]]]
    doc_starts = bounds[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, bounds).astype(np.int32), spans
    )
