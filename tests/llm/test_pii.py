"""Tests for PII detection. All addresses, card numbers and phone numbers are synthetic."""

import ipaddress
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.lstm_crf import Network, viterbi
from shelfcast.llm.pii import WINDOW, detect_pii, label_by_patterns, train_tagger
from shelfcast.llm.pii_patterns import (
    PII_KINDS,
    Span,
    is_luhn_valid,
    find_pattern_spans,
    augment_format,
)
from tests.llm.by_hand import make_docs_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "_",
    "+",
    "(",
    "é",
    "1",
    "0025",
    "300",
    "1.2.",
    "b.c",
    "4111111111111111",
    "+1 555",
]


def random_pii_value(kind: str, rng: random.Random) -> str:
    if kind == "email":
        return f"{random_filler_text(rng, 1)}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com"
    if kind == "ip":
        return str(ipaddress.IPv4Address(rng.getrandbits(32)))
    if kind == "phone":
        return f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    prefix = f"4{rng.randrange(10**14):014d}"
    return next(
        prefix + digit for digit in "0123456789" if is_luhn_valid(prefix + digit)
    )


def random_filler_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeinorst", k=rng.randrange(2, 8))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(10)
    texts = {
        i: f"{random_filler_text(rng, 20)} {random_pii_value(PII_KINDS[i % 4], rng)} {random_filler_text(rng, 40)} {i} {random_filler_text(rng, 9)}."
        for i in range(400)
    }
    return train_tagger(label_by_patterns(make_docs_df(spark, texts | {-1: None})))


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and is_luhn_valid(digits)
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind in PII_KINDS
        for m in re.finditer(REFERENCE_PATTERNS[kind], text)
    )
    assert find_pattern_spans(text) == [
        (kind, *m.span()) for kind, m in matches if is_valid(kind, m[0])
    ]


def test_luhn_accepts_exactly_one_check_digit():
    assert [digit for digit in "0123456789" if is_luhn_valid("7992739871" + digit)] == [
        "3"
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.3, param.shape) for param in Network.untrained(5, 3))
    )
    symbols = rng.integers(5, size=(6, 4))
    tags = rng.integers(3, size=(6, 4))
    for name, gradient in network.gradients(symbols, tags)[1]._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        loss_delta = (
            plus.gradients(symbols, tags)[0] - minus.gradients(symbols, tags)[0]
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-5)


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(5, 3, 8))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    path_scores = scores[np.arange(5), paths].sum(1).T + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(1)
    assert (viterbi(scores, transitions).T == paths[path_scores.argmax(axis=1)]).all()


def test_detects_unseen_spans_across_window_boundaries(tagger):
    rng, texts, expected = random.Random(11), [], []
    for start in range(WINDOW - 100, WINDOW + 20):
        kind = PII_KINDS[start % 4]
        value = random_pii_value(kind, rng)
        texts.append(
            f"{random_filler_text(rng, 200)[: start - 1]} {value} {random_filler_text(rng, 30)}"
        )
        expected.append([Span(kind, start, start + len(value))])
    predicted = tagger.spans(texts)
    assert (
        np.mean(
            [
                pred_spans == true_spans
                for pred_spans, true_spans in zip(predicted, expected)
            ]
        )
        > 0.9
    )
    assert tagger.spans(texts[::-1])[::-1] == predicted


def test_model_detects_reformatted_pii_without_false_positives(spark, tagger):
    rng = random.Random(12)
    reformatted_pii = {
        i: augment_format(kind, random_pii_value(kind, rng), rng)
        for i, kind in enumerate(["email", "ip", "phone"] * 10)
    }
    texts = {
        i: f"{random_filler_text(rng, 9)} {value} {random_filler_text(rng, 9)}"
        for i, value in reformatted_pii.items()
    }
    clean_texts = {
        50: None,
        51: "",
        52: random_filler_text(rng, 500),
        53: "serial 4111111111111112 in 1999",
        54: "7" * 50_000,
    }
    long_text = "é😀 " + "a" * 200_000 + " ann@example.com"
    docs = make_docs_df(
        spark,
        [
            *texts.items(),
            *clean_texts.items(),
            (60, long_text),
            (60, long_text),
            (None, long_text),
        ],
    )
    rows = detect_pii(docs, tagger).collect()
    spans = {
        r.doc_id: [(r.text[s.start : s.end], s.by_model) for s in r.spans] for r in rows
    }
    assert len(rows) == 36
    assert (
        sum(spans[i] == [(value, True)] for i, value in reformatted_pii.items()) >= 25
    )
    assert not any(spans[i] for i in clean_texts)
    assert spans[60] == [("ann@example.com", False)]


def test_empty_input_returns_no_rows_and_tagger_predicts_no_spans(spark):
    empty_df = make_docs_df(spark, {})
    tagger = train_tagger(label_by_patterns(empty_df))
    assert tagger.spans(["ann@example.com"]) == [[]]
    assert detect_pii(empty_df, tagger).collect() == []
