"""A toxicity classifier with counterfactual logit pairing (Garg et al. 2019).

The model is a sparse logistic regression on words and word stems, with two features per term:
presence and density. During training, each labelled sentence that mentions an identity group is
paired with counterfactuals that mention other groups, and any difference between their logits is
penalised. This stops the model from treating a frequently targeted group as a signal of toxicity.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    log,
    when,
    zeroifnull,
)

from shelfcast.llm.corpus import documents, sample_by_hash
from shelfcast.llm.parcels import Batches
from shelfcast.llm.sparse_logistic import SparseMatrix, fit_logistic, sigmoid
from shelfcast.llm.words import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    Words,
    iter_chunks,
    run_starts,
)
from shelfcast.sources.scratch import materialize

# Terms for groups of people. Terms in the same tuple can be substituted for one another.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "homosexual",
        "transgender",
        "nonbinary",
    ),
    ("black", "white", "asian", "african", "european", "hispanic", "latino", "arab"),
    (
        "mexican",
        "american",
        "chinese",
        "indian",
        "german",
        "french",
        "spanish",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "locals", "citizens"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("she", "he"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
# Unicode General Punctuation and Latin-1 symbols, which delimit words like ASCII punctuation.
UNICODE_PUNCTUATION_PATTERN = r"[\x{2000}-\x{206F}\x{A0}-\x{BF}]"
STEM_BYTES = range(3, 9)
# Density is term count / sqrt(word count + SMOOTHING_WORDS), log-damped above DENSITY_KNEE.
SMOOTHING_WORDS, DENSITY_KNEE = 50, 0.4
# Feature scales, chosen so that regularisation favours density over presence.
PRESENCE_SCALE, DENSITY_SCALE = 0.2, 4.0
LOOKUP_BITS = 22
SCORING_CHUNK_BYTES = 2**20
SWAPS_PER_SENTENCE = 2
# Minimum toxic-to-clean rate ratio and minimum G statistic for a term to be a candidate feature.
MIN_RATIO, MIN_EVIDENCE = 1.5, 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with a presence weight and a density weight for each sorted term hash."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.bias + features(texts, self.terms).dot(self.weights))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_labelled: int = 30_000,
    max_terms: int = 4096,
    miss_cost: float = 2.5,
) -> ToxicityModel:
    """Fit the classifier on up to `max_labelled` hash-sampled rows of `labels` (`doc_id`, `toxic`).

    `pairing` is the weight of the counterfactual penalty; 0 disables it. Spark counts terms and
    builds features for the `max_terms` most informative ones, and only those are collected to the
    driver for fitting. The odds are multiplied by `miss_cost`, so 0.5 is the optimal threshold when
    one false negative costs as much as `miss_cost` false positives.

    Null labels are ignored. Duplicate texts and ids are deduplicated and count as toxic if any of
    their labels is toxic. With no toxic examples, the model classifies nothing as toxic.
    """
    doc_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = documents(docs).join(
        broadcast(sample_by_hash(doc_labels, max_labelled, "doc_id")), "doc_id"
    )
    sample = sample.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    sample = materialize(sample, "labelled")
    terms = _select_top_terms(sample, max_terms)
    examples, is_toxic = _build_training_examples(sample, terms)
    penalty = _build_pairing_penalty(sample, terms, identity_terms)
    weights, bias = fit_logistic(
        examples,
        is_toxic,
        2 * len(terms),
        penalty._replace(values=pairing * penalty.values),
    )
    term_weights = weights.reshape(-1, 2)
    is_active = term_weights.any(axis=1)
    return ToxicityModel(
        terms[is_active], term_weights[is_active].ravel(), bias + np.log(miss_cost)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for the full text; higher means more likely toxic.

    A null or empty text gets the same score as a text with no toxic terms. Duplicate ids and extra
    columns are handled as in `shelfcast.llm.corpus`, and empty input gives empty output.
    """

    def score_partition(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, SCORING_CHUNK_BYTES):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": model.scores(chunk["text"])}
            )

    return documents(docs).mapInArrow(score_partition, "doc_id long, score double")


def filter_out_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose full text scores below `threshold`, keeping all columns.

    Rows are scored map-side, with no shuffle. Each row is scored on its own text regardless of id,
    so duplicate rows are preserved. A null text is scored as empty and stays null in the output.
    Empty input gives empty output.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], SCORING_CHUNK_BYTES)
        return pa.array(
            np.concatenate([[], *(model.scores(chunk["text"]) for chunk in chunks)])
        )

    return docs.filter(score(coalesce(col("text").cast("string"), lit(""))) < threshold)


class TermHashes(NamedTuple):
    """Hashes of one kind of term, with the index of the text each occurs in (`owners`)."""

    hashes: np.ndarray
    owners: np.ndarray


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, UNICODE_PUNCTUATION_PATTERN, " ")
        ),
        IS_WORD_BYTE,
    )


def _extract_terms(words: Words) -> Iterator[TermHashes]:
    """Yield the hashes of whole words, then of their stems (prefixes) of each length."""
    doc_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    yield TermHashes(words.hashes(), doc_indices)
    prefixes = words.eight_bytes(words.starts, words.lengths)
    lengths = words.lengths
    for n_bytes in STEM_BYTES:
        has_stem = lengths >= n_bytes
        prefixes = prefixes[has_stem]
        lengths = lengths[has_stem]
        doc_indices = doc_indices[has_stem]
        yield TermHashes(
            (prefixes & LOW_BYTE_MASKS[n_bytes]) * GOLDEN_GAMMA, doc_indices
        )


def features(texts: pa.Array, terms: np.ndarray) -> SparseMatrix:
    """Build the feature matrix: column `2 * i` is term `i`'s presence, `2 * i + 1` its density."""
    words, doc_term_keys = _tokenize(texts), []
    prefilter = np.zeros(2**LOOKUP_BITS, bool)
    prefilter[terms >> (64 - LOOKUP_BITS)] = True
    for hashes, doc_indices in _extract_terms(words):
        candidates = np.flatnonzero(
            prefilter[(hashes >> (64 - LOOKUP_BITS)).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(terms, hashes[candidates]), len(terms) - 1
        )
        doc_term_keys.append(
            ((doc_indices[candidates] << 32) | positions)[
                terms[positions] == hashes[candidates]
            ]
        )
    doc_term_keys, counts = np.unique(np.concatenate(doc_term_keys), return_counts=True)
    rows = doc_term_keys >> 32
    term_indices = doc_term_keys & (2**32 - 1)
    density = np.log1p(
        counts / np.sqrt(words.counts[rows] + SMOOTHING_WORDS) / DENSITY_KNEE
    )
    columns = np.column_stack([2 * term_indices, 2 * term_indices + 1]).ravel()
    values = np.column_stack(
        [np.full(len(rows), PRESENCE_SCALE), DENSITY_SCALE * density]
    ).ravel()
    return SparseMatrix(np.repeat(rows, 2), columns, values, len(texts))


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's document frequency among the toxic and clean texts of each chunk."""
    for chunk in iter_chunks(batches):
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        for hashes, doc_indices in _extract_terms(_tokenize(chunk["text"])):
            order = np.argsort(hashes, kind="stable")
            deduped = order[
                np.union1d(run_starts(hashes[order]), run_starts(doc_indices[order]))
            ]
            term_starts = run_starts(hashes[deduped])
            n_toxic = np.add.reduceat(
                is_toxic[doc_indices[deduped]], term_starts, dtype=np.int64
            )
            n_clean = np.diff(term_starts, append=len(deduped)) - n_toxic
            terms = hashes[deduped[term_starts]].view(np.int64)
            yield pa.record_batch({"term": terms, "toxic": n_toxic, "clean": n_clean})


def _select_top_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    n_toxic, n_clean = sample.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    g_statistic = sum(
        2
        * zeroifnull(count * log(count / ((toxic_count + clean_count) * expected_rate)))
        for count, expected_rate in (
            (toxic_count, base_rate),
            (clean_count, 1 - base_rate),
        )
    )
    is_candidate = (toxic_count > 1) & (
        toxic_count * (1 - base_rate) >= MIN_RATIO * clean_count * base_rate
    )
    counts = sample.mapInArrow(_count_terms, "term long, toxic long, clean long")
    terms = counts.groupBy("term").agg(
        when(is_candidate, g_statistic).alias("evidence")
    )
    ranked = terms.filter(col("evidence") >= MIN_EVIDENCE).orderBy(
        desc("evidence"), "term"
    )
    return np.sort(ranked.limit(max_terms).toArrow()["term"].to_numpy().view(np.uint64))


def _build_training_examples(
    sample: DataFrame, terms: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    def extract_features(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            matrix = features(chunk["text"], terms)
            offsets = np.searchsorted(matrix.rows, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "toxic": chunk["toxic"],
                    "columns": pa.ListArray.from_arrays(
                        offsets, matrix.columns.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(
                        offsets, matrix.values.astype(np.float32)
                    ),
                }
            )

    schema = "doc_id long, toxic boolean, columns array<int>, values array<float>"
    table = sample.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return SparseMatrix(rows, columns, values, len(table)), table["toxic"].to_numpy()


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> list[tuple[str, str]]:
    """Return lowercased (original, counterfactual) pairs for sentences with an identity term."""
    categories = {
        term: category
        for category in identity_terms
        if len(category) > 1
        for term in category
    }
    pairs = []
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        words = re.findall(r"[^\W_]+", sentence)
        if categories.keys().isdisjoint(words):
            continue
        seed = zlib.crc32(sentence.encode())
        for offset in range(seed, seed + SWAPS_PER_SENTENCE):
            swapped = (
                (
                    _swap_identity_term(word, categories[word], offset)
                    if word in categories
                    else word
                )
                for word in words
            )
            pairs.append((" ".join(words), " ".join(swapped)))
    return pairs


def _swap_identity_term(term: str, category: Sequence[str], offset: int) -> str:
    return category[
        (category.index(term) + 1 + offset % (len(category) - 1)) % len(category)
    ]


def _build_pairing_penalty(
    sample: DataFrame, terms: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> SparseMatrix:
    """Build the matrix `P` such that `w' P w` sums the squared logit differences of all pairs."""
    identity_text = pa.array(
        [" ".join(term for category in identity_terms for term in category)]
    )
    identity_cols = features(identity_text, terms).columns

    def extract_identity_features(texts: Sequence[str]) -> np.ndarray:
        sparse = features(pa.array(texts), terms)
        dense = np.zeros((len(texts), len(identity_cols)))
        mask = np.isin(sparse.columns, identity_cols)
        dense[
            sparse.rows[mask], np.searchsorted(identity_cols, sparse.columns[mask])
        ] = sparse.values[mask]
        return dense

    def compute_partial_penalty(batches: Batches) -> Batches:
        gram = np.zeros((len(identity_cols), len(identity_cols)))
        for chunk in iter_chunks(batches, 2**18):
            texts = chunk["text"].to_pylist()
            if pairs := [
                pair
                for text in texts
                for pair in generate_counterfactuals(text, identity_terms)
            ]:
                originals, swapped = zip(*pairs)
                diff = extract_identity_features(originals) - extract_identity_features(
                    swapped
                )
                gram += diff.T @ diff
        i, j = gram.nonzero()
        yield pa.record_batch(
            {"i": identity_cols[i], "j": identity_cols[j], "value": gram[i, j]}
        )

    entries = (
        sample.mapInArrow(compute_partial_penalty, "i long, j long, value double")
        .groupBy("i", "j")
        .sum("value")
    )
    return SparseMatrix(
        *(column.to_numpy() for column in entries.toArrow().columns), 2 * len(terms)
    )
