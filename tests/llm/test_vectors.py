"""Tests for top-k inner product search and approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.kd_tree import KdTree
from rollbook.llm.neighbours import NeighbourIndex, Projections
from rollbook.llm.top_k import VerticalStore, top_inner_products
from rollbook.llm.vectors import TilingConfig
from tests.llm.corpus import fetch_duckdb_rows, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

SMALL_TILES = TilingConfig(points=150, queries=16)
EDGE_CASE_ROWS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, None),
    (2, [1.0, None]),
    (3, [math.nan, 1.0]),
    (4, [-math.inf, 1.0]),
    (None, [1.0, 0.0]),
    (5, [0.0, 0.0]),
    (7, [1.0]),
    (6, [1.0, 0.0, 0.0]),
    (8, [-2.0, 4.0]),
    (8, [-2.0, 4.0]),
    (9, []),
]


def make_embeddings_df(spark, rows):
    embedding_rows = [
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in rows
    ]
    return with_conflicting_columns(
        make_df(spark, embedding_rows, "vec_id bigint, embedding array<double>"),
        ["cell", "vector", "score"],
    )


def find_top_k_neighbors(scores: np.ndarray, query_id: int, k: int) -> list[int]:
    return [
        vec_id
        for vec_id in np.argsort(scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    ground_truth = {
        (q, vec_id)
        for q in query_ids
        for vec_id in find_top_k_neighbors(
            np.linalg.norm(vectors - vectors[q], axis=1), q, 10
        )
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_top_k_is_exact_across_tiles_and_ties(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 40)) / 40
    vectors[400:] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    quantized = np.floor(64 * vectors).astype(int)
    expected = [
        (query_id, rank, vec_id, quantized[query_id] @ quantized[vec_id])
        for query_id in range(0, 600, 20)
        for rank, vec_id in enumerate(
            find_top_k_neighbors(-quantized @ quantized[query_id], query_id, 20), 1
        )
    ]
    assert_rows_equal(
        top_inner_products(
            embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), tiling=SMALL_TILES
        ),
        expected,
    )


def test_bounds_prune_most_candidates_when_dimension_scales_are_skewed():
    vectors = (
        np.random.default_rng(1).normal(size=(2000, 64)) * np.repeat([1, 2, 200, 1], 16)
    ).astype(np.int64)
    store = VerticalStore(np.arange(2000), vectors)
    read_counts = []

    class ReadCountingArray(np.ndarray):
        def take(self, rows, axis):
            read_counts.append(len(rows))
            return np.asarray(self).take(rows, axis=axis)

    store._blocks = [block.view(ReadCountingArray) for block in store._blocks]
    assert store.top(0, vectors[0], 5)[0].tolist() == find_top_k_neighbors(
        -vectors @ vectors[0], 0, 5
    )
    assert read_counts[0] == 1999 and max(read_counts[1:]) < 20


def test_top_k_handles_edge_case_rows(spark):
    embeddings_df = make_embeddings_df(spark, EDGE_CASE_ROWS)
    top_k_df = top_inner_products(embeddings_df, embeddings_df.filter("vec_id < 5"))
    scores = [(6, 4096), (7, 4096), (5, 0), (9, 0), (8, -8192), (8, -8192)]
    assert_rows_equal(
        top_k_df, [(0, rank, *score) for rank, score in enumerate(scores, 1)]
    )


def test_top_k_raises_on_int64_score_overflow(spark):
    embeddings_df = make_embeddings_df(spark, [(0, [1e30]), (1, [1e30])])
    with pytest.raises(Exception, match="may not fit 64 bits"):
        top_inner_products(embeddings_df, embeddings_df).collect()


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(2).integers(0, 6, size=(500, 3)).astype(float)
    tree = KdTree(points, depth=5)
    query = np.array([2.2, -1.0, 3.7])
    rows, distances = map(np.concatenate, zip(*tree.nearest_first(query, 4)))
    assert sorted(rows) == list(range(500))
    assert distances == pytest.approx(np.sort(np.square(points - query).sum(axis=1)))
    assert all(
        tree.box_distances(point)[leaf] == 0
        for point, leaf in zip(points, tree.leaves_of(points))
    )


def test_stopping_distance_factor_matches_chi_square_quantile():
    assert Projections(count=6, confidence=0.95).stretch() == pytest.approx(
        12.5916, abs=1e-4
    )
    assert Projections(count=12, confidence=0.99).stretch() == pytest.approx(
        26.2170, abs=1e-4
    )


def test_finds_neighbours_across_cells_with_exact_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 24)) + 3 * rng.normal(size=(15, 24)).repeat(
        100, axis=0
    )
    vectors[1000:] = vectors[1000]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    index = NeighbourIndex.build(embeddings_df, sample_size=500, tiling=SMALL_TILES)
    results = (
        index.search(embeddings_df.filter("vec_id % 25 = 0"))
        .orderBy("query_id", "rank")
        .collect()
    )
    assert (
        index.points.count() == 1500
        and index.points.select("cell").distinct().count() > 4
    )
    assert [row.rank for row in results] == list(range(1, 11)) * 60
    assert compute_recall(results, vectors, range(0, 1500, 25)) >= 0.95
    distances = [
        np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]) for row in results
    ]
    assert [row.score for row in results] == pytest.approx(distances, rel=1e-14)
    assert [row.vec_id for row in results[-10:]] == list(range(1000, 1010))


def test_neighbour_search_handles_edge_case_rows(spark):
    embeddings_df = make_embeddings_df(spark, EDGE_CASE_ROWS)
    neighbours_df = NeighbourIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id <= 5")
    )
    assert_rows_equal(
        neighbours_df, [(0, 1, 6, 0.0), (0, 2, 7, 0.0), (0, 3, 8, 5.0), (0, 4, 8, 5.0)]
    )


def test_empty_input_returns_no_results(spark):
    empty_df = make_embeddings_df(spark, [])
    assert (
        top_inner_products(empty_df, empty_df).collect()
        == NeighbourIndex.build(empty_df).search(empty_df).collect()
        == []
    )


def test_top_k_query_matches_duckdb(spark, samples):
    expected = fetch_duckdb_rows(
        queries.HIGHEST_INNER_PRODUCTS_SQL, samples / "sf0.1", "embeddings"
    )
    assert_rows_equal(
        queries.highest_inner_products(spark, str(samples / "sf0.1")), expected
    )


def test_neighbour_query_meets_recall_target(spark, samples):
    embeddings_df = queries.read_table(
        spark, str(samples / "sf0.1"), "embeddings"
    ).orderBy("vec_id")
    vectors = np.array([row.embedding for row in embeddings_df.collect()])
    results = queries.nearest_neighbours(spark, str(samples / "sf0.1")).collect()
    assert compute_recall(results, vectors, range(0, len(vectors), 100)) >= 0.9
