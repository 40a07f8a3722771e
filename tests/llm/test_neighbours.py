"""Tests for the proximity graph and sharded nearest neighbour search."""

import numpy as np
import pytest

from riskframe.llm.graph import GraphSettings, beam_search, build_graph, robust_prune
from riskframe.llm.neighbours import GraphIndex
from riskframe.runtime import create_small_df
from tests.support import collect_column, records

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def collect_neighbours(results_df):
    neighbours_by_query = {}
    for row in records(results_df.orderBy("query_id", "rank")):
        neighbours_by_query.setdefault(row["query_id"], []).append(row["id"])
        assert row["rank"] == len(neighbours_by_query[row["query_id"]])
    return neighbours_by_query


def test_recall_with_dense_cluster_and_many_duplicates(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 32)) * rng.uniform(0.1, 10, (6000, 1))
    vectors[1::3] = vectors[1] + 0.01 * rng.normal(size=(2000, 32))
    vectors[2::9] = vectors[2]
    vectors_df = create_small_df(
        spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    index = GraphIndex.build(vectors_df, shard_rows=3000)
    assert sorted(sum(collect_column(index.nodes, "ids"), [])) == list(range(6000))

    results = records(
        index.search(vectors_df.filter("vec_id % 50 = 0"), 5, block_rows=50)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = {
        query_id: (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        for query_id in range(0, 6000, 50)
    }
    ground_truth = {
        query_id: [n for n in np.argsort(-scores, kind="stable")[:6] if n != query_id][
            :5
        ]
        for query_id, scores in cosines.items()
    }
    assert len(results) == 5 * len(ground_truth)
    assert (
        np.mean([row["id"] in ground_truth[row["query_id"]] for row in results]) > 0.95
    )
    assert all(
        row["score"] == pytest.approx(cosines[row["query_id"]][row["id"]], abs=1e-14)
        for row in results
    )


def test_pruning_drops_occluded_candidate_unless_relaxed():
    points = np.array([[0, 0], [1, 0], [2, 0], [-9, 0], [1, 4]], np.float32)

    def select_edges(degree, relaxation):
        selected = robust_prune(
            points,
            np.array([0]),
            np.array([[4, 3, 2, 1]]),
            GraphSettings(degree, 8, relaxation),
        )
        return [edge for edge in selected[0] if edge]

    assert select_edges(4, 1.0) == select_edges(2, 1.2) == [1, 3]
    assert select_edges(4, 1.2) == [1, 3, 4]


def test_full_width_beam_search_returns_each_point_once():
    points = np.random.default_rng(5).normal(size=(300, 8)).astype(np.float32)
    edges = build_graph(points, GraphSettings(degree=3, build_beam=4))
    beams, _ = beam_search(points, edges, points[:2], 300)
    assert edges.shape == (300, 5)
    assert (
        beams[1].tolist()
        == np.argsort(((points - points[1]) ** 2).sum(axis=1)).tolist()
    )


def test_beam_search_finds_all_duplicate_points():
    points = np.random.default_rng(6).normal(size=(3000, 16)).astype(np.float32)
    points[::100] = points[0]
    beams, _ = beam_search(points, build_graph(points, GraphSettings()), points[:1], 40)
    assert sorted(beams[0, :30]) == list(range(0, 3000, 100))


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (4, [2, 0]),
        (3, [1e300, 0]),
        (2, [0, 1e-300]),
        (5, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (*row, "x", "y")
        for row in [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    ]
    vectors_df = create_small_df(
        spark, rows, f"{EMBEDDING_SCHEMA}, id string, shard string"
    )
    index = GraphIndex.build(vectors_df, shard_rows=2)
    assert collect_neighbours(index.search(vectors_df, 5)) == {
        1: [3, 4, 2],
        2: [1, 3, 4],
        3: [1, 4, 2],
        4: [1, 3, 2],
    }
    assert collect_neighbours(
        index.search(vectors_df.filter("vec_id = 3"), 2, skip_own_id=False)
    ) == {3: [1, 3]}
    assert collect_neighbours(index.search(vectors_df.limit(0), 5)) == {}


def test_empty_index_returns_no_results(spark):
    index = GraphIndex.build(create_small_df(spark, [], EMBEDDING_SCHEMA))
    assert (
        records(index.search(create_small_df(spark, [(1, [1.0])], EMBEDDING_SCHEMA), 5))
        == []
    )
