"""Test k-means tree search against brute-force nearest neighbour search."""

import math
import os

import numpy as np
import pytest

from tests import plain
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_documents_df
from widelogit.llm import neighbours
from widelogit.llm.kmeans_tree import KMeansTree
from widelogit.llm.neighbours import VectorIndex
from widelogit.llm.queries.similarity import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, queries, k):
    for query_id, query in queries:
        candidates = sorted(
            (math.dist(query, vector), i) for i, vector in rows if i != query_id
        )
        for rank, (distance, i) in enumerate(candidates[:k], 1):
            yield query_id, rank, i, distance


def compute_recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected_pairs
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 5, (40, 16))
    return centroids[rng.integers(40, size=count)] + rng.normal(size=(count, 16))


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf_once():
    vectors = make_clustered_vectors(1000)
    tree = KMeansTree.fit(vectors, leaf_size=20, branching=4)
    assigned_leaves = tree.leaves_of(vectors)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert np.bincount(assigned_leaves).max() <= 30
    for vector, assigned_leaf in zip(vectors[:20], assigned_leaves):
        visited = list(tree.best_bins(vector))
        assert visited[0] == assigned_leaf
        assert sorted(visited) == leaves


def test_clustered_vectors_reach_target_recall_with_few_leaf_visits(spark):
    rows = list(enumerate(make_clustered_vectors(6000).tolist()))
    vectors_df = make_documents_df(spark, rows, SCHEMA)
    index = VectorIndex(vectors_df, max_sample=2000)
    queries = vectors_df.filter("vec_id % 20 = 0")
    assert (
        compute_recall(
            index.search(queries).collect(), brute_force_knn(rows, rows[::20], 10)
        )
        >= 0.93
    )
    calibration = index.calibrate(queries)
    assert calibration.recall >= 0.95
    assert calibration.visits < index.rows.select("leaf").distinct().count() / 4


def test_duplicate_vectors_are_tiled_and_ranked_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 40)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 8)
    # Shift far from the origin, where a matrix product lacks the precision to rank the distances.
    vectors = make_clustered_vectors(600) + 1e9
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_documents_df(spark, rows, SCHEMA)
    actual = VectorIndex(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), recall=1.0
    )
    assert_rows_equal(actual, brute_force_knn(rows, rows[::20], 10))


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (-5, [0.0, 1.0]), (2, [0.0, -1.0]), (3, [4.0, 4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_rows,
        valid_rows[3],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_documents_df(spark, rows, SCHEMA)
    assert_rows_equal(
        VectorIndex(vectors_df).search(vectors_df),
        brute_force_knn([*valid_rows, valid_rows[3]], valid_rows, 10),
    )


def test_search_handles_mixed_dimensions_and_extreme_magnitudes(spark):
    rng = np.random.default_rng(0)
    scales = 10.0 ** rng.choice([-200, 0, 200], (90, 1))
    groups = [
        make_clustered_vectors(200),
        rng.normal(size=(90, 3)) * scales,
        rng.normal(size=(2, 1)),
    ]
    groups = [
        list(enumerate(group.tolist(), 1000 * n)) for n, group in enumerate(groups)
    ]
    vectors_df = make_documents_df(spark, sum(groups, []), SCHEMA)
    actual = (
        VectorIndex(vectors_df, max_sample=60)
        .search(vectors_df, k=3, recall=1.0)
        .collect()
    )
    expected = [row for rows in groups for row in brute_force_knn(rows, rows, 3)]
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    pairs = zip(sorted(actual), expected)
    assert (
        np.mean(
            [math.isclose(row.score, expected_row[3]) for row, expected_row in pairs]
        )
        > 0.97
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_documents_df(spark, rows, SCHEMA)
    assert_rows_equal(VectorIndex(vectors_df).search(vectors_df), [])


def test_query_has_high_recall_and_exact_scores(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in plain.read_rows(data_dir, "embeddings")
    }
    queries = [row for row in vectors.items() if row[0] % 100 == 0]
    actual = nearest_neighbours(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == [
        (i, r + 1) for i, _ in queries for r in range(10)
    ]
    assert compute_recall(actual, brute_force_knn(vectors.items(), queries, 10)) >= 0.9
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )
