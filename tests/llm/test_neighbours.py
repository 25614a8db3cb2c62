"""Tests for the approximate nearest neighbour index, checked against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartcoder.llm.centroids import CentroidGraph, fit_balanced_centroids
from chartcoder.llm.neighbours import IndexSettings, nearest_neighbours
from chartcoder.llm.queries import embedding_neighbours, read_table
from tests.compare import assert_rows_equal

SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count, dimensions, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, dimensions))
    points = centres[rng.integers(30, size=count)] + 0.5 * rng.normal(
        size=(count, dimensions)
    )
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def compute_recall(result_df, vectors, k):
    """Return recall@k and assert that the scores and ranks are correct. Each vector's id must be its row index."""
    neighbours_by_query = defaultdict(list)
    vectors_f64 = vectors.astype(np.float64)
    for row in result_df.orderBy("query_id", "rank").collect():
        assert row.score == pytest.approx(
            vectors_f64[row.query_id] @ vectors_f64[row.vec_id], rel=1e-12
        )
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, ranked in neighbours_by_query.items():
        assert ranked == sorted(set(ranked)) and len(ranked) == k
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(
                -(vectors_f64 * vectors_f64[query_id]).sum(axis=1), kind="stable"
            )
            if vec_id != query_id
        ]
        hits += len(set(exact_ranking[:k]) & {vec_id for _, vec_id in ranked})
    return hits / (k * len(neighbours_by_query))


def test_graph_finds_nearest_centroids_and_posting_lists_are_balanced():
    points = make_clustered_vectors(12_000, 16)
    graph = CentroidGraph.build(
        fit_balanced_centroids(points, 300, np.random.default_rng(1))
    )
    nearest = (points[:2000] @ graph.centroids.T).argmax(axis=1)
    assert np.mean(graph.assign(points[:2000], 1.1, 1).centroid == nearest) > 0.97
    assert np.bincount((points @ graph.centroids.T).argmax(axis=1)).max() < 3 * 40
    replica_counts = np.bincount(graph.assign(points[:2000], 1.3, 4).point)
    assert (
        replica_counts.min() == 1 < replica_counts.mean() and replica_counts.max() <= 4
    )
    assert len(graph.search(points[:100], 1.5).point) < 0.1 * 100 * 300


def test_recall_with_varying_norms_many_duplicates_and_small_cells(spark):
    vectors = make_clustered_vectors(3000, 12) * np.random.default_rng(2).lognormal(
        0, 0.5, (3000, 1)
    ).astype(np.float32)
    vectors[::3] = 3 * vectors[0]
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    settings = IndexSettings(
        list_vectors=32, cell_vectors=40, sample_vectors=1500, calibration_queries=100
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings=settings
    )
    assert compute_recall(result_df, vectors, 10) >= 0.9


def test_meets_recall_target_on_sample_data(spark, large_dir):
    rows = read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    assert (
        compute_recall(
            embedding_neighbours(spark, large_dir),
            np.array([row.embedding for row in rows]),
            20,
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, nothing_fits):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (-3, [2.0, -1.0]),
        (7, [-1.0, 0.0]),
        (7, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])], SCHEMA
    ).withColumn("id", F.lit(1))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    ).drop("sample_recall")
    assert_rows_equal(result_df, [(0, 1, -3, 2.0), (0, 2, 5, 2.0), (0, 3, 7, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df, 3).collect() == []
