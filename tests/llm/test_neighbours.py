"""Test the posting-list index against brute-force nearest neighbour search."""

import numpy as np
import pytest

from cohortmill.llm.centroids import CentroidGraph, find_nearest_centroids
from cohortmill.llm.neighbours import IndexSettings, build_index
from cohortmill.llm.queries import read_corpus_table, nearest_neighbours
from tests.llm.support import EDGE_CASE_VECTORS, VECTOR_SCHEMA, create_test_df
from tests.support.compare import assert_same_rows


def brute_force_neighbours(ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """Return the exact top-k neighbours by inner product for each ID divisible by 20."""
    vectors = np.asarray(vectors, np.float32).astype(float)
    rows = []
    for query in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[query]).sum(axis=1)
        top_k = [idx for idx in np.lexsort([ids, -scores])[: k + 1] if idx != query][:k]
        rows += [
            (ids[query], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    return rows


def recall(actual: list, expected: list) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def table(spark, vectors: np.ndarray, *extra_rows: tuple):
    return create_test_df(
        spark,
        [*((n, vec, 0) for n, vec in enumerate(vectors.tolist())), *extra_rows],
        VECTOR_SCHEMA,
    )


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(11)
    centres = rng.standard_normal((40, 24))
    return centres[rng.integers(0, 40, count)] + 0.3 * rng.standard_normal((count, 24))


def test_recall_on_sample_embeddings(spark, sample_data):
    sf_dir = str(sample_data / "sf0.1")
    ids, vectors, _ = zip(*read_corpus_table(spark, sf_dir, "embeddings").collect())
    actual = nearest_neighbours(spark, sf_dir).collect()
    expected = brute_force_neighbours(np.array(ids), vectors, 20)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95


def test_recall_with_varying_norms_and_queries_outside_calibration_set(spark):
    vectors = generate_clustered_vectors(4_000) * np.random.default_rng(1).lognormal(
        0, 0.5, (4_000, 1)
    )
    df = table(spark, vectors)
    index = build_index(df, IndexSettings(sample_size=900))
    queries_df = df.where("vec_id % 20 = 0")
    assert index.postings.where("is_home").count() == 4_000 < index.postings.count()
    result_df = index.search(queries_df, 10, calibration_queries=60)
    recall_at_k = recall(
        result_df.collect(), brute_force_neighbours(np.arange(4_000), vectors, 10)
    )
    assert recall_at_k >= 0.9 and index.measure_recall(
        queries_df, result_df, 10
    ) == pytest.approx(recall_at_k)


def test_duplicate_vectors_are_paged_and_ties_break_by_lowest_id(spark):
    vectors = generate_clustered_vectors(600)
    vectors[::3] = vectors[0]
    df = table(spark, vectors)
    index = build_index(df, IndexSettings(page_size=16, shard_values=2_000))
    result_df = index.search(df.where("vec_id % 20 = 0"), 20, ratio=1e12)
    assert_same_rows(result_df, brute_force_neighbours(np.arange(600), vectors, 20))


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = np.array([[1.0, 0], [2, 0], [2, 0], [-1, 0], [0, 3]])
    invalid_rows = [
        (20 * n, vec, None)
        for n, vec in enumerate([*EDGE_CASE_VECTORS, [1.0, 2.0, 3.0]], 1)
    ]
    df = table(
        spark,
        vectors,
        *invalid_rows,
        (None, [9.0, 9.0], 0),
        (0, [1.0, 0.0], 0),
        (1, [5.0, 0], 0),
    )
    result_df = build_index(df).search(df.where("vec_id % 20 = 0"), 20)
    assert_same_rows(
        result_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 4, 0.0), (0, 4, 3, -1.0)]
    )


def test_empty_index_and_no_queries(spark):
    empty_df = create_test_df(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, np.eye(1))
    assert build_index(empty_df).search(single_row_df, 5).collect() == []
    index = build_index(single_row_df)
    assert (
        index.search(empty_df, 5).collect()
        == index.search(single_row_df, 5).collect()
        == []
    )


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroid_without_full_scan():
    points = generate_clustered_vectors(16_000)
    graph = CentroidGraph.fit(points, 2_000, seed=0)
    assignments = find_nearest_centroids(points, graph.centroids, 1)[0][:, 0]
    assert np.bincount(assignments).max() <= 6 * 8
    search_results = [graph.search(point, 1.1, 1)[0] for point in points[:200]]
    assert (
        np.mean([visited[0] for visited in search_results] == assignments[:200]) >= 0.97
    )
    assert (
        np.mean([len(visited) for visited in search_results]) < len(graph.centroids) / 3
    )
