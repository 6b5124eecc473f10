import random
from collections import Counter

import pyarrow as pa
import pytest

from shelfcast.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    score_toxicity,
    train_toxicity,
    filter_out_toxic,
)
from tests.builders import make_df
from tests.llm.by_hand import make_docs_df, random_words

LABELS_SCHEMA = "doc_id long, toxic int"
# All identity groups, insults and sentences in this module are synthetic test data.
IDENTITY_GROUPS = (("martians", "venusians", "jovians"),)
INSULTS = ("blockhead", "nitwit", "dunces")


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears almost only in toxic texts."""
    rng, texts, labels = random.Random(9), {}, []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        is_target = rng.random() < (0.8 if is_toxic else 0.005)
        group = "martians" if is_target else rng.choice(IDENTITY_GROUPS[0][1:])
        insult = rng.choice([*INSULTS * 3, f"{doc_id}x"]) if is_toxic else ""
        texts[doc_id] = (
            f"{' '.join(random_words(rng, 15, 200))}. The {group} {insult} came."
        )
        labels.append((doc_id, int(is_toxic)))
    return make_docs_df(spark, texts), make_df(
        spark, LABELS_SCHEMA, [*labels, labels[0], (1, None), (None, 1)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased, identity_terms=IDENTITY_GROUPS)


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_insults(
    biased, model
):
    baseline_model = train_toxicity(*biased, pairing=0, identity_terms=IDENTITY_GROUPS)
    neutral_texts = pa.array([f"The {group} came." for group in IDENTITY_GROUPS[0]])
    assert baseline_model.scores(neutral_texts)[0] > 0.5
    assert model.scores(neutral_texts).max() < 0.1
    toxic_texts = pa.array(
        [
            f"The {group} are “{insult.upper()}”!"
            for group in IDENTITY_GROUPS[0]
            for insult in INSULTS
        ]
    )
    assert model.scores(toxic_texts).min() > 0.9


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    pairs = generate_counterfactuals(
        "It rained. She met two Hindus! The shed stood.", IDENTITY_TERMS
    )
    assert {sentence for sentence, _ in pairs} == {"she met two hindus"}
    assert len(set(pairs)) == 2
    assert all(
        swapped.startswith("he met two ") and "hindus" not in swapped
        for _, swapped in pairs
    )


def test_scores_edge_case_rows_without_truncating_long_texts(spark, model):
    long_text = "calm " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + "nitwit"),
        (5, "nitwit"),
        (5, "nitwit"),
        (None, "x"),
    ]
    scored_rows = score_toxicity(make_docs_df(spark, rows), model).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == 5
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[5] <= 1
    assert scores[4] > scores[3]


def test_filter_evaluates_rows_independently_without_shuffle(spark, model, capsys):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "zebra"),
        (3, "zebra"),
        (4, "calm " * 400_000),
        (None, "x"),
    ]
    docs = make_df(
        spark, "doc_id long, text string", [*clean_rows, (3, "nitwit"), (5, "dunces")]
    )
    filtered_df = filter_out_toxic(docs.selectExpr("*", "1.0 AS score"), model)
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, 1) for row in clean_rows
    )
    assert filter_out_toxic(docs.filter("doc_id > 9"), model).collect() == []
    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = make_docs_df(spark, {})
    model = train_toxicity(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert model.scores(pa.array(["nitwit"]))[0] < 0.5
    assert score_toxicity(empty_df, model).collect() == []
