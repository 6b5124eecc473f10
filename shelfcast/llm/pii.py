"""PII detection with a character-level sequence tagger on top of regex patterns.

The network processes every text in full, in overlapping windows. Each character takes its tag from
the window in which it is furthest from the edge. Spans are then decoded from the document's whole
tag sequence, so they may cross window boundaries.
"""

import random
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    row_number,
    struct,
    transform,
    xxhash64,
)

from shelfcast.llm.corpus import documents, sample_by_hash
from shelfcast.llm.lstm_crf import Network, train
from shelfcast.llm.parcels import Batches
from shelfcast.llm.pii_patterns import (
    DIGIT,
    PII_KINDS,
    Span,
    is_plausible,
    find_pattern_spans,
    augment_format,
)
from shelfcast.llm.words import iter_chunks, counts_to_offsets

# The vocabulary has one symbol per ASCII character, plus one for all non-ASCII characters.
N_SYMBOLS, GAP = 129, "\n"
WINDOW, MARGIN, WINDOWS_PER_BATCH = 384, 24, 384
TRAINING_WINDOW, TRAINING_BATCH = 64, 48
MAX_KINDS = 63

SPANS_SCHEMA = "array<struct<kind string, start long, end long, by_model boolean>>"
SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_model": pa.bool_(),
    }
)


class PiiTagger(NamedTuple):
    """A BIO tagger: tag `2 * i + 1` begins a span of `kinds[i]`, and `2 * i + 2` continues it."""

    network: Network
    kinds: tuple[str, ...]

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text."""
        offsets = counts_to_offsets(
            np.array([len(text) + MARGIN for text in texts], np.int64)
        )
        tags = self._tags(
            _encode_characters("".join(text + GAP * MARGIN for text in texts)), offsets
        )
        tagged = np.flatnonzero(tags)
        kinds, is_inside = np.divmod(tags[tagged] - 1, 2)
        is_adjacent = np.diff(tagged, prepend=-2) == 1
        extends_span = (
            is_adjacent & (np.diff(kinds, prepend=-1) == 0) & (is_inside == 1)
        )
        span_starts = np.flatnonzero(~extends_span)
        predictions = [[] for _ in texts]
        for idx, length in zip(
            span_starts.tolist(), np.diff(span_starts, append=len(tagged)).tolist()
        ):
            text_idx = np.searchsorted(offsets, tagged[idx], "right") - 1
            start = int(tagged[idx] - offsets[text_idx])
            if start < (end := min(start + length, len(texts[text_idx]))):
                predictions[text_idx].append(Span(self.kinds[kinds[idx]], start, end))
        return predictions

    def _tags(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict tags. Windows align to each text's start, so adjacent texts never affect it."""
        stride = WINDOW - 2 * MARGIN
        lengths = np.diff(offsets)
        padded_offsets = counts_to_offsets(-(-lengths // stride) * stride)
        padded = np.full(padded_offsets[-1] + 2 * MARGIN, ord(GAP), np.uint8)
        for pos, start, length in zip(padded_offsets + MARGIN, offsets, lengths):
            padded[pos : pos + length] = symbols[start : start + length]
        windows = sliding_window_view(padded, WINDOW)[::stride]
        batches = np.array_split(windows, -(-len(windows) // WINDOWS_PER_BATCH))
        tags = np.concatenate(
            [self.network.decode(b.T)[MARGIN:-MARGIN].T.ravel() for b in batches]
        )
        return np.concatenate(
            [tags[pos : pos + n] for pos, n in zip(padded_offsets, lengths)]
        )


def detect_pii(docs: DataFrame, tagger: PiiTagger | None) -> DataFrame:
    """Return `doc_id`, `text` and `spans` of `kind`, `start`, `end` (code points) and `by_model`.

    Regex matches are always kept. A tagger span is added if it overlaps none of them and passes
    validation for its kind, such as a card's Luhn check. Spans are sorted by kind, then start.
    Null or empty texts have no spans, and long texts are never truncated. Duplicate ids and extra
    columns are handled as in `shelfcast.llm.corpus`, and empty input gives an empty result.
    """
    kind_order = {
        kind: i for i, kind in enumerate(tagger.kinds if tagger else PII_KINDS)
    }

    def merge_spans(text: str, model_spans: list[Span]) -> list[tuple]:
        pattern_spans = find_pattern_spans(text)
        covered = bytearray(len(text) if model_spans else 0)
        for _, start, end in pattern_spans if model_spans else ():
            covered[start:end] = b"\1" * (end - start)
        accepted = [
            (kind, start, end, True)
            for kind, start, end in model_spans
            if not any(covered[start:end]) and is_plausible(kind, text[start:end])
        ]
        return sorted(
            [(*span, False) for span in pattern_spans] + accepted,
            key=lambda s: (kind_order[s[0]], s[1]),
        )

    def detect_spans(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            texts = chunk["text"].to_pylist()
            model_spans = tagger.spans(texts) if tagger else [[]] * len(texts)
            spans = pa.array(map(merge_spans, texts, model_spans), pa.list_(SPAN_TYPE))
            yield chunk.append_column("spans", spans)

    sanitized_df = documents(docs).withColumn("text", make_valid_utf8("text"))
    return sanitized_df.mapInArrow(
        detect_spans, f"doc_id long, text string, spans {SPANS_SCHEMA}"
    )


def label_by_patterns(docs: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Weakly label a hash-based sample with regex matches, for when no span labels exist."""
    sample_ids = sample_by_hash(docs.select("doc_id"), max_documents, "doc_id")
    return detect_pii(docs.join(broadcast(sample_ids), "doc_id", "left_semi"), None)


def train_tagger(
    labelled: DataFrame, examples_per_kind: int = 500, n_steps: int = 300, seed: int = 0
) -> PiiTagger:
    """Train a tagger on rows of `text` and `spans` (`kind`, `start`, `end`), with arbitrary kinds.

    Spark extracts excerpts around spans, around unlabelled digits and from plain text, then
    collects a hash-based sample of at most `examples_per_kind` per category. Each span is
    reformatted with probability 0.5, so the tagger learns formats that the patterns miss.
    Incomplete spans are ignored; with no valid spans, the tagger predicts none.
    """
    spans = transform("spans", lambda s: struct(s["kind"], s["start"], s["end"]))
    excerpts = labelled.select(
        make_valid_utf8("text").alias("text"), spans.alias("spans")
    )
    excerpts = excerpts.filter("text != ''").mapInArrow(
        _extract_excerpts, f"topic string, text string, spans {SPANS_SCHEMA}"
    )
    row_num = row_number().over(
        Window.partitionBy("topic").orderBy(xxhash64("text"), "text")
    )
    sampled_df = excerpts.withColumn("turn", row_num).filter(
        col("turn") <= examples_per_kind
    )
    by_category = {}
    for row in (
        sampled_df.orderBy("topic", "turn")
        .limit(2 * MAX_KINDS * examples_per_kind)
        .collect()
    ):
        by_category.setdefault(row.topic, []).append(
            (row.text, [Span(*s[:3]) for s in row.spans])
        )

    seen_kinds = {
        span.kind
        for rows in by_category.values()
        for _, spans in rows
        for span in spans
    }
    kinds = (*PII_KINDS, *sorted(seen_kinds - set(PII_KINDS)))
    if len(kinds) > MAX_KINDS:
        raise ValueError(f"A tagger knows at most {MAX_KINDS} kinds")
    batches = _generate_training_batches(
        list(by_category.values()), kinds, random.Random(seed)
    )
    untrained = Network.untrained(N_SYMBOLS, 2 * len(kinds) + 1, seed)
    return PiiTagger(train(untrained, batches, n_steps if seen_kinds else 0), kinds)


def _encode_characters(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.minimum(code_points, N_SYMBOLS - 1).astype(np.uint8)


def _extract_excerpts(batches: Batches) -> Batches:
    schema = pa.schema(
        {"topic": pa.string(), "text": pa.string(), "spans": pa.list_(SPAN_TYPE)}
    )
    for chunk in iter_chunks(batches):
        rows = map(
            _extract_document_excerpts,
            chunk["text"].to_pylist(),
            chunk["spans"].to_pylist(),
        )
        yield pa.RecordBatch.from_pylist(list(chain.from_iterable(rows)), schema)


def _extract_document_excerpts(
    text: str, labelled: list[dict] | None
) -> Iterator[dict]:
    """Yield excerpts around each span, the text's midpoint and the first digit after all spans."""
    spans = [Span(*s.values()) for s in labelled or () if s and None not in s.values()]
    spans = sorted(
        (s for s in spans if 0 <= s.start < s.end <= len(text)), key=lambda s: s[1:]
    )
    starts = [s.start for s in spans]
    max_ends = list(accumulate((s.end for s in spans), max))
    anchors = [(f"kind {kind}", start, end) for kind, start, end in spans]
    anchors.append(("plain", len(text) // 2, len(text) // 2))
    if digit := DIGIT.search(text, max(max_ends, default=0)):
        anchors.append(("digits", *digit.span()))
    for category, start, end in anchors:
        low, high = max(start - TRAINING_WINDOW, 0), min(
            end + TRAINING_WINDOW, len(text)
        )
        clipped_spans = [
            (s.kind, max(s.start, low) - low, min(s.end, high) - low, False)
            for s in spans[bisect_right(max_ends, low) : bisect_left(starts, high)]
            if s.end > low
        ]
        yield {"topic": category, "text": text[low:high], "spans": clipped_spans}


def _generate_training_batches(
    excerpts_by_category: list[list], kinds: Sequence[str], rng: random.Random
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    while True:
        sampled = (
            rng.choice(rng.choice(excerpts_by_category)) for _ in range(TRAINING_BATCH)
        )
        texts, tags = zip(
            *(_sample_training_window(*excerpt, kinds, rng) for excerpt in sampled)
        )
        yield _encode_characters("".join(texts)).reshape(
            TRAINING_BATCH, -1
        ).T, np.array(tags).T


def _sample_training_window(
    excerpt: str, spans: list[Span], kinds: Sequence[str], rng: random.Random
) -> tuple[str, list[int]]:
    """Sample a window and its per-character tags near a span, or the midpoint if there is none."""
    text = GAP * TRAINING_WINDOW
    tags = [0] * TRAINING_WINDOW
    cursor = 0
    midpoints = []
    for kind, start, end in spans:
        if start >= cursor:
            value = excerpt[start:end]
            begin_tag = 2 * kinds.index(kind) + 1
            value = augment_format(kind, value, rng) if rng.random() < 0.5 else value
            text += excerpt[cursor:start] + value
            tags += (
                [0] * (start - cursor)
                + [begin_tag]
                + [begin_tag + 1] * (len(value) - 1)
            )
            midpoints.append(len(text) - len(value) // 2)
            cursor = end
    text += excerpt[cursor:] + GAP * TRAINING_WINDOW
    tags += [0] * (len(text) - len(tags))
    shift = rng.randint(TRAINING_WINDOW // 3, 2 * TRAINING_WINDOW // 3)
    offset = rng.choice(midpoints or [len(text) // 2]) - shift
    return (
        text[offset : offset + TRAINING_WINDOW],
        tags[offset : offset + TRAINING_WINDOW],
    )
