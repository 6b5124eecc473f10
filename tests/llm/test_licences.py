import random

import pytest

from shelfcast.llm.licences import (
    classify_licence_paragraphs,
    scan_licences,
    train_licence_model,
)
from tests.llm.by_hand import make_docs_df, random_words

# Notices absent from the training templates, plus hard negatives that only resemble notices.
LICENCE_BY_NOTICE = {
    "This work is licensed under the GNU General Public License, version 2.": "GPL",
    "The library is licensed under the GNU Lesser General\nPublic License, version 2.1.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License.": "AGPL",
    "Code RELEASED UNDER THE MIT LICENSE (see the file)": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Photos are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "Maps licensed under CC BY 4.0": "CC-BY",
    "Answers licensed under cc by-sa 4.0": "CC-BY-SA",
    "Copyright 2020 Example Ltd. All rights reserved.": "proprietary",
    "The pilot is licensed under aviation rules.": "unknown",
    "The general public had no rights, and tables were reserved.": "unknown",
    "Er ging mit dem Hund.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    return train_licence_model(
        make_docs_df(
            spark, {i: " ".join(random_words(rng, 30)) for i in range(100)} | {-1: None}
        )
    )


def test_classifies_unseen_notices_and_labels_hard_negatives_unknown(spark, model):
    texts = {
        i: f"An opening line.\n{notice}\n\nA closing line."
        for i, notice in enumerate(LICENCE_BY_NOTICE)
    }
    result = scan_licences(make_docs_df(spark, texts), model)
    assert [row.licence for row in sorted(result.collect())] == list(
        LICENCE_BY_NOTICE.values()
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_prediction_with_weak_template_match_is_not_confirmed(spark, model):
    docs = make_docs_df(
        spark,
        {1: "First.\nThe Free Software Foundation published the GNU General manual."},
    )
    (prediction,) = classify_licence_paragraphs(docs, model).collect()
    assert (
        prediction.paragraph == 1
        and 0 < prediction.template_match < 0.5
        and not prediction.confirmed
    )


def test_edge_case_input_returns_one_row_per_doc_id(spark, model):
    dual_licence_text = (
        "word " * 200_000 + ".\nAll rights reserved.\nReleased under the MIT License."
    )
    docs = make_docs_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, dual_licence_text),
            (3, dual_licence_text),
            (None, dual_licence_text),
        ],
    )
    rows = sorted(scan_licences(docs, model).collect())
    assert [(row.doc_id, row.licences) for row in rows] == [
        (1, []),
        (2, []),
        (3, ["MIT", "proprietary"]),
    ]
    assert (rows[0].licence, rows[0].probability) == ("unknown", None)
    assert rows[2].probability > 0.8 and rows[2].template_match == 1


def test_empty_input_returns_no_rows(spark):
    empty_df = make_docs_df(spark, {})
    model = train_licence_model(empty_df, {"MIT": ["Released under the MIT License."]})
    assert scan_licences(empty_df, model).collect() == []
