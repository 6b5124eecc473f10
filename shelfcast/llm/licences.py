"""Document licence detection at paragraph level, using only DataFrame operations.

A multinomial logistic regression on word n-grams predicts each paragraph's licence family, or
"unknown". Its temperature and its "unknown" logit shift are calibrated on held-out rows. A
detection is confirmed if the paragraph also overlaps enough with one of that family's templates.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.corpus import documents, sample_by_hash
from shelfcast.llm.licence_notices import HARD_NEGATIVES, TEMPLATES
from shelfcast.sources.scratch import materialize

UNKNOWN = "unknown"
# A paragraph ends at a blank line, or at a line that ends a sentence.
PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"
WORD_SEPARATOR_PATTERN = r"[^a-z0-9\u00c0-\u1fff]+"
# Corpus paragraphs that match may be licence notices, so they are not used as "unknown" examples.
KEYWORD_PATTERN = "licen[cs]|right|spdx|public domain|redistribut|permission|proprietary|gpl|cc.by|cc0"
# N-grams made up entirely of stop words are excluded from the features.
STOP_WORDS = "a and any are as at be by in is it of or that the this to with".split()
VARIANTS, DROPOUT, CALIBRATION_FOLDS = 24, 0.1, 4
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


class LicenceModel(NamedTuple):
    """A trained licence classifier. Family 0 is "unknown".

    `grams` holds each n-gram's `weights`, one per family, and the `templates` that contain it.
    Only template n-grams are used as features, which bounds the model size.
    """

    families: list[str]
    intercepts: list[float]
    grams: DataFrame
    words: list[str]
    template_families: list[int]
    template_sizes: list[int]


def train_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    max_background: int = 2000,
) -> LicenceModel:
    """Train the classifier on each family's `templates`, augmented with word dropout.

    The "unknown" class is trained on `hard_negatives` and on a hash-based sample of at most
    `max_background` paragraphs of `docs`.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *templates]
    labelled_texts = [
        (label, text)
        for label, texts in enumerate([hard_negatives, *templates.values()])
        for text in texts
    ]
    seed_df = _create_literal_df(
        spark,
        "id int, label int, text string",
        [(i, *row) for i, row in enumerate(labelled_texts)],
    )
    seed_df = seed_df.withColumn("words", _tokenize("text"))
    template_ngrams = (
        seed_df.filter("label > 0")
        .select("label", _extract_ngrams("words").alias("grams"))
        .collect()
    )
    template_ngrams = [
        (label, {g for g in ngrams if set(g.split()) - set(STOP_WORDS)})
        for label, ngrams in template_ngrams
    ]
    vocabulary = sorted(set().union(*(ngrams for _, ngrams in template_ngrams)))

    examples = _augment_templates(seed_df).unionByName(
        _sample_background(docs, max_background)
    )
    examples = examples.select(
        "label", "fitted", _extract_ngrams("words").alias("grams")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    examples = materialize(
        vectorizer.transform(examples).drop("grams").coalesce(1), "examples"
    )
    classifier = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=40
    )
    classifier = classifier.fit(examples.filter("fitted"))
    temperature, shift = _fit_calibration(
        classifier.transform(examples.filter("NOT fitted"))
    )

    weights = (classifier.coefficientMatrix.toArray().T / temperature).round(6).tolist()
    intercepts = (classifier.interceptVector.toArray() / temperature).tolist()
    intercepts[0] += shift
    rows = [
        (
            ngram,
            ngram_weights,
            [i for i, (_, ngrams) in enumerate(template_ngrams) if ngram in ngrams],
        )
        for ngram, ngram_weights in zip(vocabulary, weights)
    ]
    return LicenceModel(
        families,
        intercepts,
        materialize(
            _create_literal_df(
                spark, "gram string, weights array<double>, templates array<int>", rows
            ),
            "grams",
        ),
        sorted({word for ngram in vocabulary for word in ngram.split()}),
        [label for label, _ in template_ngrams],
        [len(ngrams) for _, ngrams in template_ngrams],
    )


def classify_licence_paragraphs(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.5
) -> DataFrame:
    """Return the paragraphs classified as licence notices.

    Returns `doc_id`, `paragraph` (zero-based), `family`, `probability`, `template_match` (the highest
    fraction of a template's n-grams found in the paragraph, within that family) and `confirmed`.
    """
    return _detect_notices(documents(docs), model, min_match)


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.5
) -> DataFrame:
    """Return each document's `licence`: its top confirmed detection, or "unknown".

    Detections are ranked by `template_match`, then `probability`, then family name, all descending;
    both scores are null for "unknown". `licences` lists all confirmed families, and `n_unconfirmed`
    counts the detections below `min_match`. Null or empty text is "unknown", and long text is never
    truncated. Duplicate ids and extra columns are handled as in `shelfcast.llm.corpus`. Empty input
    returns no rows.
    """
    docs = documents(docs)
    confirmed = col("confirmed")
    detections = (
        _detect_notices(docs, model, min_match)
        .groupBy("doc_id")
        .agg(
            F.max(
                when(confirmed, struct("template_match", "probability", "family"))
            ).alias("best"),
            sort_array(collect_set(when(confirmed, col("family")))).alias("licences"),
            count_if(~confirmed).alias("n_unconfirmed"),
        )
    )
    return docs.join(detections, "doc_id", "left").select(
        "doc_id",
        coalesce("best.family", lit(UNKNOWN)).alias("licence"),
        "best.probability",
        "best.template_match",
        coalesce("licences", array()).alias("licences"),
        zeroifnull("n_unconfirmed").alias("n_unconfirmed"),
    )


def _detect_notices(
    docs: DataFrame, model: LicenceModel, min_match: float
) -> DataFrame:
    tokenized = _split_paragraphs(docs).select(
        "doc_id", "paragraph", _split_words("text").alias("words")
    )
    tokens = tokenized.select("*", posexplode("words").alias("at", "word"))
    ngrams = tokens.filter(col("word").isin(model.words)).select(
        "doc_id",
        "paragraph",
        explode(_ngrams_at(col("words"), col("at"))).alias("gram"),
    )
    ngram_lookup = broadcast(model.grams)
    matched = (
        ngrams.join(ngram_lookup, "gram", "left_semi")
        .distinct()
        .join(ngram_lookup, "gram")
    )
    logits = (
        F.sum(col("weights")[i]) + bias for i, bias in enumerate(model.intercepts)
    )
    scored = matched.groupBy("doc_id", "paragraph").agg(
        array(*logits).alias("logits"), flatten(collect_list("templates")).alias("hits")
    )
    label = array_position("logits", array_max("logits")) - 1

    def template_coverage(template_id: Column) -> Column:
        n_matched = size(F.filter("hits", lambda hit: hit == template_id))
        is_same_family = lit(model.template_families)[template_id] == col("label")
        return when(
            is_same_family, n_matched / lit(model.template_sizes)[template_id]
        ).otherwise(0.0)

    notices = (
        scored.withColumn("label", label)
        .filter("label > 0")
        .select(
            "doc_id",
            "paragraph",
            lit(model.families)[col("label")].alias("family"),
            exp(_log_probability(col("logits"), col("label"))).alias("probability"),
            array_max(transform(array_distinct("hits"), template_coverage)).alias(
                "template_match"
            ),
        )
    )
    return notices.withColumn("confirmed", col("template_match") >= min_match)


def _create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from a single JSON literal, so reading it needs no Python worker."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    literal = lit(json.dumps([dict(zip(column_names, row)) for row in rows]))
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(literal, f"array<struct<{schema}>>"))
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        posexplode(split("text", PARAGRAPH_END_PATTERN)).alias("paragraph", "text"),
    )


def _split_words(text_col: str) -> Column:
    return split(lower(text_col), WORD_SEPARATOR_PATTERN)


def _tokenize(text_col: str) -> Column:
    return array_remove(_split_words(text_col), "")


def _ngrams_at(words: Column, pos: Column) -> Column:
    """Return the unigram, bigram and trigram at `pos`, with null for any that runs past the end."""
    first, second, third, space = *(
        get(words, pos + offset) for offset in range(3)
    ), lit(" ")
    return array(
        first, concat(first, space, second), concat(first, space, second, space, third)
    )


def _extract_ngrams(words_col: str) -> Column:
    return array_compact(
        flatten(transform(words_col, lambda _, pos: _ngrams_at(col(words_col), pos)))
    )


def _augment_templates(seed_df: DataFrame) -> DataFrame:
    def should_keep_word(_: Column, pos: Column) -> Column:
        draw = pmod(xxhash64("id", "variant", pos), 1000) / 1000
        return (col("variant") == 1) | (draw >= DROPOUT)

    return seed_df.withColumn(
        "variant", explode(sequence(lit(1), lit(VARIANTS)))
    ).select(
        "label",
        (col("variant") % CALIBRATION_FOLDS != 0).alias("fitted"),
        F.filter("words", should_keep_word).alias("words"),
    )


def _sample_background(docs: DataFrame, sample_size: int) -> DataFrame:
    docs = docs.select("doc_id", "text")
    sampled_ids = broadcast(
        sample_by_hash(docs.select("doc_id"), sample_size, "doc_id")
    )
    negatives = _split_paragraphs(docs.join(sampled_ids, "doc_id", "left_semi")).filter(
        ~lower("text").rlike(KEYWORD_PATTERN)
    )
    return sample_by_hash(negatives, sample_size, "doc_id", "paragraph").select(
        lit(0).alias("label"),
        (pmod(F.hash("doc_id"), CALIBRATION_FOLDS) != 0).alias("fitted"),
        _tokenize("text").alias("words"),
    )


def _log_probability(logits: Column, label: Column) -> Column:
    label_logit = logits[label]
    return -log(
        aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - label_logit))
    )


def _fit_calibration(predictions: DataFrame) -> tuple[float, float]:
    """Grid search for the temperature and "unknown" logit shift that minimise log loss."""
    grid = predictions.select("label", vector_to_array("rawPrediction").alias("raw"))
    grid = grid.withColumn("temperature", explode(lit(list(TEMPERATURES))))
    grid = grid.withColumn("shift", explode(lit(list(UNKNOWN_SHIFTS))))
    grid = grid.withColumn(
        "logits",
        expr("transform(raw, (logit, i) -> logit / temperature + if(i = 0, shift, 0))"),
    )
    loss = -avg(_log_probability(col("logits"), col("label")))
    grid_losses = grid.groupBy("temperature", "shift").agg(loss.alias("loss"))
    return grid_losses.orderBy("loss", "temperature", "shift").first()[:2]
