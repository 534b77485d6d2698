"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import jaccard, probing, queries
from rollbook.llm.shingles import (
    DELETION,
    SUBSET,
    SignatureGenerator,
    SimilarityConfig,
    parity_bitmap,
)
from tests.llm.corpus import (
    make_documents_df,
    prose,
    fetch_duckdb_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def shingles(text: str | None, width: int) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_similar_pairs(
    texts: list, config: SimilarityConfig
) -> set[tuple[int, int]]:
    shingle_sets = [shingles(text, config.width) for text in texts]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= config.percent * len(a | b)
    }


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate distinct texts of varying length, with chained edits above and below the similarity threshold."""
    rng, texts = random.Random(seed), []
    shared_prefix = prose(rng, 50)
    for size in (3, 6, 9, 12, 18, 33, 36, 66, 70, 130, 135, 260, 520, 1030):
        variants = [prose(rng, size).split()]
        for _ in range(12):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + size // 25)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 2)] = prose(
                    rng, rng.randint(0, 2)
                ).split()
            variants.append(
                words[: max(1, round(len(words) * rng.choice([1, 1, 0.8])))]
            )
        texts += map(" ".join, variants)
    texts += [f"{shared_prefix} {prose(rng, rng.randint(1, 25))}" for _ in range(60)]
    return list(dict.fromkeys(texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(width=2, percent=55, deep_segments=4)],
)
def test_similarity_join_matches_brute_force(spark, similarity, monkeypatch):
    monkeypatch.setattr(probing, "_NODES_PER_TILE", 7)
    texts = generate_near_duplicates(1)
    edges_df, members_df = jaccard.find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), similarity
    )
    doc_id_by_node = {row.node: row.doc_id for row in members_df.collect()}
    expected = brute_force_similar_pairs(texts, similarity)
    assert len(expected) > 200
    assert_rows_equal(
        [
            sorted([doc_id_by_node[row.node], doc_id_by_node[row.other]])
            for row in edges_df.collect()
        ],
        expected,
    )


def test_clusters_match_connected_components(spark):
    texts = generate_near_duplicates(2)
    texts += texts[::7]
    component_ids = list(range(len(texts)))
    for left, right in brute_force_similar_pairs(texts, SimilarityConfig()):
        low, high = sorted([component_ids[left], component_ids[right]])
        component_ids = [low if label == high else label for label in component_ids]
    expected = [
        (index, len(shingles(text, 5)), component_ids[index])
        for index, text in enumerate(texts)
    ]
    assert_rows_equal(
        jaccard.cluster_near_duplicates(
            make_documents_df(spark, enumerate(texts)).repartition(3)
        ),
        expected,
    )


def generate_short_near_duplicates(rng: random.Random) -> list[str]:
    """Generate a 40-word text and edited copies. Shingle sets this small often match only after one deletion."""
    variants = [prose(rng, 40).split()]
    for _ in range(4):
        words = list(rng.choice(variants))
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = prose(
            rng, rng.randint(0, 1)
        ).split()
        variants.append(words)
    return list(dict.fromkeys(map(" ".join, variants)))


def test_finds_all_pairs_and_clusters_among_many_short_documents(spark):
    rng, texts, expected = random.Random(5), [], []
    for _ in range(4000):
        variants = generate_short_near_duplicates(rng)
        expected += [
            (len(texts) + left, len(texts) + right)
            for left, right in brute_force_similar_pairs(variants, SimilarityConfig())
        ]
        texts += variants
    documents_df = make_documents_df(spark, enumerate(texts))
    edges_df, members_df = jaccard.find_similar_pairs(documents_df)
    doc_id_by_node = {row.node: row.doc_id for row in members_df.collect()}
    actual = [
        sorted([doc_id_by_node[row.node], doc_id_by_node[row.other]])
        for row in edges_df.collect()
    ]
    assert len(actual) == len(expected)
    assert_rows_equal(actual, expected)

    components = {index: {index} for index in range(len(texts))}
    for left, right in expected:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    expected_labels = [
        (index, min(component)) for index, component in components.items()
    ]
    assert_rows_equal(
        jaccard.cluster_near_duplicates(documents_df).select("doc_id", "component_id"),
        expected_labels,
    )


def test_searches_posting_list_when_only_probe_is_in_another_component(spark):
    postings_df = make_df(
        spark,
        [(7, 1, SUBSET), (7, 2, SUBSET), (8, 1, DELETION)],
        "key long, node long, kind int",
    )
    probes_df = make_df(spark, [(14, 3), (17, 4)], "list long, node long")
    components_df = make_df(
        spark,
        [(1, 1, 9), (2, 1, 9), (3, 3, 9), (4, 4, 9)],
        "node long, component long, n_shingles long",
    )
    bitmaps_df = components_df.select("node", F.lit(bytes(8)).alias("bitmap"))
    candidates_df = probing.candidates_between(
        postings_df, probes_df, components_df, lambda *_: bitmaps_df, SimilarityConfig()
    )
    assert_rows_equal(candidates_df.select("node", "other"), [(3, 1), (3, 2), (4, 1)])


LONG_TEXT = " ".join(f"w{number}" for number in range(150_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, ""),
    (5, "a b c d e f g"),
    (6, "A\tb  c d e f\x0bg h"),
    (7, "É"),
    (8, "é"),
    (9, "a\xa0b"),
    (10, "a b"),
    (11, "twice the same"),
    (11, "twice the same"),
    (11, "another text under a used id"),
    (12, "Another text under a used id"),
    (None, "a b"),
    (None, "no id at all"),
    (13, LONG_TEXT),
    (14, f"{LONG_TEXT} and an ending"),
]


def test_clustering_handles_edge_case_rows(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS),
        ["node", "digest", "n_shingles", "component_id"],
    )
    shingle_counts = [0, 0, 0, 0, 3, 4, 1, 1, 1, 1, 1, 1, 2, 2, 1, 1, 149_996, 149_999]
    component_ids = [1, 2, 3, 4, 5, 5, 7, 8, 9, 10, 11, 11, 11, 11, 10, None, 13, 13]
    assert_rows_equal(
        jaccard.cluster_near_duplicates(documents_df),
        zip([row[0] for row in EDGE_CASE_ROWS], shingle_counts, component_ids),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), ["row", "digest", "leads"]
    )
    deduplicated_df = jaccard.drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "digest"),
        [(i, "kept") for i in (1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 11, None, 13)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_verification_count_is_linear_for_large_cluster(spark, monkeypatch):
    rng = random.Random(3)
    original_verify = jaccard._SimilarityIndex.verified
    pair_counts = []
    base_words = prose(rng, 1000).split()
    # The copies with the lowest IDs have the most edits, and most pairs fall below the similarity threshold.
    texts = [
        " ".join(
            f"own{i}" if rng.random() < (600 - i) / 12_000 else word
            for word in base_words
        )
        for i in range(600)
    ]

    def verify_spy(index, pairs):
        pair_counts.append(pairs.count())
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard._SimilarityIndex, "verified", verify_spy)
    clusters_df = jaccard.cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts))
    )
    assert (
        250
        < clusters_df.groupBy("component_id").count().agg({"count": "max"}).first()[0]
        < 450
    )
    assert sum(pair_counts) < 3 * len(texts)


def test_sets_with_too_few_nonempty_segments_match_via_fallback(spark):
    config = SimilarityConfig(width=1)
    words = [
        word
        for word in map(str, range(3000))
        if config.hashes(word.encode())[0] >> 59 == 0
    ][:31]
    texts = [" ".join(words[:28]), " ".join(words[3:])]
    assert SignatureGenerator(config).spare_tests(config.hashes(texts[0].encode())) == 0
    edges_df, _ = jaccard.find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), config
    )
    assert edges_df.count() == 1


def test_parity_bitmap_distance_is_a_lower_bound():
    hash_sets = [
        SimilarityConfig().hashes(text.encode())
        for text in generate_near_duplicates(4)[::4]
    ]
    for left, right in itertools.combinations(hash_sets, 2):
        smaller, larger = map(parity_bitmap, sorted([left, right], key=len))
        assert probing._Bitmaps([smaller]).differences(larger, np.arange(1)) <= len(
            np.setxor1d(left, right)
        )


def test_near_duplicate_query_matches_duckdb(spark, samples):
    expected = fetch_duckdb_rows(
        queries.NEAR_DUPLICATE_CLASSES_SQL, samples / "sf0.01", "documents"
    )
    assert_rows_equal(
        queries.near_duplicate_classes(spark, str(samples / "sf0.01")), expected
    )
