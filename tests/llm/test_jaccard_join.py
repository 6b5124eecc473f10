import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import parcels, partenum
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard_join import count_similar_documents, cluster_near_duplicates
from shelfcast.llm.partenum import SignatureScheme, Sets
from tests.builders import make_df
from tests.llm import by_hand
from tests.llm.by_hand import make_docs_df, random_words


def make_corpus() -> dict:
    """Build a corpus with variants on both sides of the Jaccard threshold.

    It also includes transitive chains, shared boilerplate and edge cases.
    """
    rng, texts = random.Random(4), []
    for length in (8, 9, 14, 24, 40, 104, 400, 1500):
        base = random_words(rng, length)
        for _ in range(8):
            edited = [
                rng.choice(base) if rng.random() < 0.015 else word for word in base
            ]
            texts.append(edited + random_words(rng, rng.randrange(1 + length // 3)))
        texts += [base, base + random_words(rng, (length - 4) // 4)]
    chain = random_words(rng, 500)
    boilerplate = random_words(rng, 80)
    texts += [chain[start : start + 104] for start in range(0, 390, 10)]
    texts += [boilerplate + random_words(rng, rng.randrange(6, 30)) for _ in range(60)]
    texts = [" ".join(words) for words in texts]
    long_text = " ".join(random_words(rng, 60_000))
    texts += [texts[0]] * 30 + [
        long_text,
        f"{long_text} more",
        None,
        "",
        " ",
        "a B",
        "A\nb",
        "a b c",
        "É",
        "é",
    ]
    return dict(zip(rng.sample(range(-100, 1000), len(texts)), texts))


def assert_matches_brute_force(result, texts: dict, *jaccard_args) -> None:
    component_ids = by_hand.find_connected_components(
        texts, by_hand.links(texts, *jaccard_args)
    )
    sizes = {
        doc_id: len(by_hand.get_shingles(text, *jaccard_args[:1]))
        for doc_id, text in texts.items()
    }
    actual = sorted(
        (row.doc_id, row.n_shingles, row.component_id) for row in result.collect()
    )
    assert actual == sorted(
        (doc_id, sizes[doc_id], component_ids[doc_id]) for doc_id in texts
    )


def test_clusters_match_brute_force(spark):
    texts = make_corpus()
    rows = [*texts.items(), next(iter(texts.items())), (None, "a b")]
    assert_matches_brute_force(
        cluster_near_duplicates(make_docs_df(spark, rows)), texts
    )


def test_small_blocks_and_multi_stage_shuffle_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    texts = make_corpus()
    result = cluster_near_duplicates(
        make_docs_df(spark, texts), bucket_bytes=150_000, block_shingles=2000
    )
    assert_matches_brute_force(result, texts)


def test_sets_with_too_few_signatures_are_still_matched(spark, monkeypatch):
    monkeypatch.setattr(partenum, "SPARE_PARTS", 0)
    monkeypatch.setattr(partenum, "SPARE_SHARE", -0.4)
    texts = make_corpus()
    result = cluster_near_duplicates(make_docs_df(spark, texts), 3, 0.6)
    assert_matches_brute_force(result, texts, 3, Fraction(3, 5))


def test_similar_document_counts_match_brute_force(spark):
    texts = make_corpus()
    expected = Counter(doc_id for pair in by_hand.links(texts) for doc_id in pair)
    rows = count_similar_documents(
        make_docs_df(spark, texts), block_shingles=3000
    ).collect()
    assert sorted((row.doc_id, row.n_links) for row in rows) == [
        (i, expected[i]) for i in sorted(texts)
    ]


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_corpus_without_shingles_has_no_similar_pairs(spark, texts):
    assert_matches_brute_force(
        cluster_near_duplicates(make_docs_df(spark, texts)), texts
    )


def test_pairs_at_threshold_share_a_signature_and_unrelated_sets_do_not():
    rng = random.Random(5)
    scheme = SignatureScheme(1, Fraction(4, 5))
    for size in range(5, 600, 5):
        words = [f"{size}-{i}" for i in range(size)]
        texts = [words, rng.sample(words, size * 4 // 5), random_words(rng, size)]
        signed = scheme.sign(Sets.of(pa.array(map(" ".join, texts)), 1))
        superset, subset, unrelated = (
            signed.signatures[signed.signature_set == i] for i in range(3)
        )
        assert (
            np.isin(superset, subset).any() and not np.isin(superset, unrelated).any()
        )
        assert (signed.spare >= 0).all()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(6).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 700),
    ]
    result = connected_components(make_df(spark, "node long, parent long", edges))
    expected = by_hand.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(result.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
