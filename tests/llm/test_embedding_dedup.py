"""Test near-duplicate vector detection against a brute-force pairwise comparison."""

import numpy as np
import pytest

from cohortmill.llm import embedding_dedup
from cohortmill.llm.embedding_dedup import StableHashing, near_duplicate_vectors
from cohortmill.llm.queries import embedding_duplicates
from cohortmill.llm.tiles import tiled
from cohortmill.reports import get_sql_definition
from tests.llm.support import (
    EDGE_CASE_VECTORS,
    VECTOR_SCHEMA,
    create_test_df,
    compute_components_and_degrees,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def sample_rows() -> list[tuple]:
    """Build singletons, a near-threshold cluster, a chain, scaled/exact copies and edge cases."""
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(16)
    vectors = [
        *rng.standard_normal((30, 16)),
        *(centre + 0.11 * rng.standard_normal((40, 16))),
    ]
    vectors += [
        np.array([np.cos(0.15 * step), np.sin(0.15 * step)]) for step in range(15)
    ]
    vectors = [
        vec.tolist()
        for vec in [*vectors, centre, centre, centre * 1e30, centre * 1e-30]
    ]
    labelled = [(vec, 1) for vec in vectors + EDGE_CASE_VECTORS * 2]
    labelled += [(vectors[-3], label) for label in (2, None, None)]
    return [
        (int(id_), *row)
        for id_, row in zip(rng.permutation(len(labelled)) - 5, labelled)
    ]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    def is_near_duplicate(i: int, j: int) -> bool:
        (id1, v1, label1), (id2, v2, label2) = rows[i], rows[j]
        if None in (id1, id2, v1, v2, label1) or label1 != label2 or len(v1) != len(v2):
            return False
        a, b = np.array([v1, v2], np.float32).astype(float)
        with np.errstate(all="ignore"):
            return a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98

    components, degrees = compute_components_and_degrees(len(rows), is_near_duplicate)
    min_ids = [min(rows[node][0] for node in component) for component in components]
    return [
        (row[0], degree, min_id, row[0] == min_id)
        for row, degree, min_id in zip(rows, degrees, min_ids)
    ]


def test_tiled_buckets_count_each_edge_once(spark):
    rows = sample_rows()
    rows += [rows[40], rows[0], (None, rows[0][1], 1)]
    result_df = near_duplicate_vectors(
        create_test_df(spark, rows, VECTOR_SCHEMA), block_size=4
    )
    assert_same_rows(result_df, brute_force_dedup(rows))


def test_adjacent_cliques_and_border_points_count_each_edge_once(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal(16) + 0.12 * rng.standard_normal((3, 16))
    noise_scales = rng.choice([0.01, 0.05, 0.1, 0.2], (3, 50, 1))
    clusters = centres[:, None] + noise_scales * rng.standard_normal((3, 50, 16))
    vectors = (
        (clusters * rng.choice([1e-20, 1, 1e20], (3, 50, 1))).reshape(-1, 16).tolist()
    )
    vectors += vectors[:10] + (1 + 0.05 * rng.standard_normal((30, 3))).tolist()
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    result_df = near_duplicate_vectors(
        create_test_df(spark, rows, VECTOR_SCHEMA), block_size=8
    )
    assert_same_rows(result_df, brute_force_dedup(rows))


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tiled_row_counts = []

    def tiled_spy(members, bucket):
        tiled_row_counts.append(tiled(members, bucket).count())
        return tiled(members, bucket)

    monkeypatch.setattr(embedding_dedup, "tiled", tiled_spy)
    rng = np.random.default_rng(4)
    cluster = rng.standard_normal(32) + 0.03 * rng.standard_normal((3_000, 32))
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(cluster.tolist())]
    result_df = near_duplicate_vectors(create_test_df(spark, rows, VECTOR_SCHEMA))
    assert_same_rows(
        result_df, [(vec_id, len(rows) - 1, 0, vec_id == 0) for vec_id, *_ in rows]
    )
    assert sum(tiled_row_counts) < len(rows)


def test_report_matches_sql_definition(spark, tmp_path):
    create_test_df(spark, sample_rows(), VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(result_df, tmp_path, get_sql_definition(embedding_duplicates))


def test_lsh_miss_rate_at_threshold_is_within_bound():
    rng = np.random.default_rng(2)
    axes, _ = np.linalg.qr(rng.standard_normal((4_000, 32, 2)))
    left = axes[:, :, 0]
    right = axes @ [0.98, np.sqrt(1 - 0.98**2)]
    hashing = StableHashing(miss_rate=0.01)
    assert (hashing.cells(left) != hashing.cells(right)).all(axis=1).mean() < 0.02
    assert (hashing.cells(left) == hashing.cells(axes[:, :, 1])).any(
        axis=1
    ).mean() < 0.01


def test_empty_table(spark):
    assert (
        near_duplicate_vectors(create_test_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        StableHashing(threshold=1.0)
