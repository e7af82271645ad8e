"""Tests for graph-based nearest neighbour search, compared against brute-force search."""

import numpy as np
import pytest

from cambista.llm.graph import GraphConfig, beam_search, build_graph, robust_prune
from cambista.llm.neighbours import build_vector_index, nearest_neighbours
from cambista.llm.queries import nearest_embeddings
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_sorted_rows, read_input_table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(neighbours, vectors, query_ids, k=5):
    """Return recall@k against brute-force search, asserting that scores and ranks are exact."""
    points = l2_normalise(vectors)
    n_true_positives = 0
    for query_id in query_ids:
        cosines = points @ points[query_id]
        cosines[query_id] = -np.inf
        hits = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in hits] == list(range(1, k + 1))
        assert hits == sorted(hits, key=lambda row: (-row.score, row.vec_id))
        ids = [row.vec_id for row in hits]
        assert [row.score for row in hits] == pytest.approx(cosines[ids], abs=1e-14)
        n_true_positives += len(set(ids) & set(np.argsort(-cosines)[:k]))
    return n_true_positives / k / len(query_ids)


def test_recall_is_high_on_large_sample(spark, large_sample_dir):
    table = read_input_table(large_sample_dir, "embeddings").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    neighbours = nearest_embeddings(spark, large_sample_dir).collect()
    assert compute_recall(neighbours, vectors, range(0, len(vectors), 50)) >= 0.95


def test_recall_is_high_inside_and_outside_dense_cluster(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4500, 32))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = build_vector_index(vectors_df, shard_rows=1500)
    neighbours = nearest_neighbours(
        index, vectors_df.where("vec_id < 90"), skip_own_id=True, block_rows=40
    )
    neighbours = neighbours.collect()
    assert compute_recall(neighbours, vectors, range(0, 90, 3)) >= 0.9
    assert compute_recall(neighbours, vectors, range(1, 90, 3)) >= 0.9


@pytest.mark.parametrize("relaxation, kept", [(1.0, [1, 3, -1]), (4.0, [1, 3, 2])])
def test_robust_prune_prefers_diverse_directions_over_nearer_points(relaxation, kept):
    angles = np.array([0, 0.10, 0.15, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    config = GraphConfig(degree=3, relaxation=relaxation)
    assert robust_prune(
        points, np.array([0]), np.array([[3, -1, 2, 1]]), config
    ).tolist() == [kept]


def test_all_points_are_reachable_in_low_degree_graph():
    points = l2_normalise(np.random.default_rng(1).normal(size=(300, 8)))
    graph = build_graph(points, GraphConfig(degree=2, beam=4))
    assert graph.shape == (300, 4)
    assert sorted(beam_search(points, graph, points[:1], 300)[0]) == list(range(300))


def test_duplicate_vectors_break_ties_by_id_and_exclude_only_query_id(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(n, [3.0, 4.0]) for n in range(500)])
    index = build_vector_index(vectors_df, shard_rows=200)
    neighbours = nearest_neighbours(
        index, vectors_df.where("vec_id = 1"), k=3, skip_own_id=True
    )
    assert collect_sorted_rows(neighbours) == [
        (1, 1, 0, 1.0),
        (1, 2, 2, 1.0),
        (1, 3, 3, 1.0),
    ]


def test_invalid_vectors_are_excluded(spark, odd_corpus):
    expected = [(0, 1, 200, 1.0), (0, 2, 175, 0.8), (0, 3, 375, 0.8)]
    expected += [(200, 1, 0, 1.0), (200, 2, 175, 0.8), (200, 3, 375, 0.8)]
    assert_rows_equal(
        collect_sorted_rows(nearest_embeddings(spark, odd_corpus)), expected
    )


def test_handles_extreme_magnitudes_mixed_dimensions_and_duplicate_or_null_ids(spark):
    rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (3, [1.0]),
        (None, [1.0]),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "0 AS score", "0 AS lane"
    )
    neighbours = nearest_neighbours(
        build_vector_index(vectors_df), vectors_df, skip_own_id=True
    )
    assert collect_sorted_rows(neighbours) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
