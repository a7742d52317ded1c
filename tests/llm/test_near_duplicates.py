"""Test near-duplicate clustering against all-pairs weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
)
from watchfloor.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from watchfloor.llm.shingle_weights import compute_shingle_weights
from watchfloor.llm.weighted_minhash import ConsistentSampler


def shingle_counts(texts):
    words_by_text = {text: text.lower().split() for text in texts}
    return {
        t: Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for t, words in words_by_text.items()
    }


def tfidf_vectors(texts):
    counts = shingle_counts(texts)
    doc_freq = Counter(shingle for tf in counts.values() for shingle in tf)
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + count))
        for shingle, count in doc_freq.items()
    }
    return {
        text: Counter({s: n * idf[s] for s, n in tf.items() if s})
        for text, tf in counts.items()
    }


def brute_force_clusters(rows, threshold=0.8):
    vectors = tfidf_vectors(text or "" for _, text in rows)
    cluster_ids = {text or "": doc_id for doc_id, text in sorted(rows, reverse=True)}
    pairs = [
        *combinations(vectors.items(), 2),
        *combinations(shingle_counts(vectors).items(), 2),
    ]
    for (left_text, left), (right_text, right) in pairs:
        if (common := (left & right).total()) and common / (
            left.total() + right.total() - common
        ) >= threshold - 1e-9:
            low, high = sorted([cluster_ids[left_text], cluster_ids[right_text]])
            cluster_ids = {
                text: low if label == high else label
                for text, label in cluster_ids.items()
            }
    return {doc_id: cluster_ids[text or ""] for doc_id, text in rows}


def get_cluster_ids(spark, rows, **settings):
    clusters_df = find_duplicate_clusters(
        with_conflicting_columns(documents(spark, rows)), SimilarityConfig(**settings)
    )
    return dict(clusters_df.select("doc_id", "class_id").collect())


@pytest.mark.parametrize("size", [3, 1000])
def test_minhash_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**63, size).astype(np.uint64)
    left, right = rng.uniform(0.5, 20, (2, size))
    sampler = ConsistentSampler(4000)

    match_rate = (
        sampler.sample(elements, left) == sampler.sample(elements[::-1], right[::-1])
    ).mean()

    assert match_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.03
    )


def test_shingle_weights_match_corpus_wide_tfidf(spark):
    texts = [
        f"{generate_text(i % 3, 8)} {generate_text(i % 3, 8)} {generate_text(10 + i, i)}"
        for i in range(30)
    ]
    texts += ["two words", "Two  words"]

    actual = compute_shingle_weights(
        documents(spark, list(enumerate(texts))), len(texts), 1, 5
    ).collect()

    expected_totals = {
        doc_id: vector.total()
        for doc_id, vector in enumerate(tfidf_vectors(texts).values())
    }
    assert {
        row.doc_id: sum(row.weights) + row.own_weight for row in actual
    } == pytest.approx(expected_totals)


def test_clusters_match_brute_force(spark, many_partitions):
    rng = random.Random(1)
    texts = [None, "", "...", "two words", "Two  words", "two other words"]
    for group in range(6):
        original = generate_text(group, 150)
        texts += [
            replace_words(original, *rng.sample(range(150), n % 5), mark=f"m{n % 7}x")
            for n in range(25)
        ]
    source_words = generate_text(9, 400).split()
    texts += [
        " ".join(source_words[start : start + 200]) for start in range(0, 200, 12)
    ]
    texts += [
        generate_text(10, 20_000),
        replace_words(generate_text(10, 20_000), 19_990),
        generate_text(10, 12_000),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))

    expected = brute_force_clusters(rows)

    assert get_cluster_ids(spark, rows) == expected
    assert 20 < len(set(expected.values())) < 100


def test_finds_links_missed_by_early_pivots(spark):
    template = generate_text(1, 200)
    texts = [
        f"{template} {generate_text(10 + pair, 12)}{suffix}"
        for pair in range(20)
        for suffix in ("", " more")
    ]
    rows = list(enumerate(texts))

    actual = get_cluster_ids(spark, rows, bands=12, rows_per_band=1)

    assert actual == brute_force_clusters(rows) == dict.fromkeys(range(40), 0)


def test_pairs_sharing_a_template_form_separate_clusters(spark):
    template = generate_text(1, 200)
    texts = [
        f"{template} {generate_text(10 + pair, 30)}{suffix}"
        for pair in range(20)
        for suffix in ("", " more")
    ]
    rows = list(enumerate(texts))

    actual = get_cluster_ids(spark, rows, bands=12, rows_per_band=1)

    assert (
        actual
        == brute_force_clusters(rows)
        == {doc_id: doc_id - doc_id % 2 for doc_id in range(40)}
    )


def test_detects_near_duplicates_regardless_of_cluster_size(spark):
    original = generate_text(1, 200)
    variants = [
        replace_words(original, 10 + n % 50, 70 + n % 47, 130 + n % 43, mark=f"m{n}x")
        for n in range(300)
    ]
    dissimilar = replace_words(original, *range(10, 200, 30))

    actual = get_cluster_ids(spark, list(enumerate([*variants, original, dissimilar])))

    assert actual == {**dict.fromkeys(range(301), 0), 301: 301}


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a " * 8), (2, "a " * 9), (3, "a " * 7)]

    assert get_cluster_ids(spark, rows) == {1: 1, 2: 1, 3: 3}


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    retained = [(1, text), (4, None), (6, "alone"), (None, text), (None, text)]
    duplicates = [
        (1, text),
        (2, text),
        (3, replace_words(text, 199)),
        (5, ""),
        (6, "alone"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*retained, *duplicates, (7, "one version"), (7, "another version")]
        )
    )

    deduplicated_df = drop_near_duplicates(docs)

    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert normalize_rows([row for row in rows if row.doc_id != 7]) == normalize_rows(
        [(*row, *CONFLICTING_COLUMNS) for row in retained]
    )
    assert len(rows) == len(retained) + 1


def test_empty_input_returns_no_clusters(spark):
    assert get_cluster_ids(spark, []) == {}
