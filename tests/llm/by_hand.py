"""Brute-force reference implementations of the operators, and synthetic document builders."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

TextsById = dict[int, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "salt size label weight hash content score start spans copy count row prior".split()
)


def make_docs_df(
    spark: SparkSession, texts: TextsById | list, n_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned documents DataFrame with extra columns to expose name collisions."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    docs = make_df(spark, "doc_id long, text string", rows).repartition(n_partitions)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1) if words}


def links(
    texts: TextsById, n: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple[int, int]]:
    shingles = {doc_id: get_shingles(text, n) for doc_id, text in texts.items()}
    similar_pairs = []
    for a, b in combinations(sorted(shingles), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            similar_pairs.append((a, b))
    return similar_pairs


def find_connected_components(nodes, edges) -> dict[int, int]:
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def remove_duplicate_spans(texts: TextsById, window: int = 13) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(ngrams)
    return deduplicated
