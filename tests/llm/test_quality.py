"""Test the quality classifier on held-out labels and edge-case inputs."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cohortmill.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    isotonic_fit,
    compute_document_statistics,
)
from cohortmill.llm.queries import read_corpus_table, is_held_out, quality_scores
from tests.llm.support import EDGE_CASE_TEXTS, create_test_df, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_and_calibration(spark, sample_data):
    sf_dir = str(sample_data / "sf0.1")
    scored_df = quality_scores(spark, sf_dir).join(
        read_corpus_table(spark, sf_dir, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    score, predicted, label = np.transpose(
        [(row.score, row.predicted, row.quality) for row in rows if row.held_out]
    )
    assert np.mean(predicted == label) > 0.94
    assert predicted[label == 1].mean() > 0.98
    assert abs(score.mean() - label.mean()) < 0.02


def test_held_out_labels_do_not_affect_scores(spark, sample_data, tmp_path):
    sf_dir = sample_data / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(sf_dir / "documents.parquet")
    flipped = when(is_held_out(col("doc_id")), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = read_corpus_table(spark, str(sf_dir), "labels").withColumn(
        "quality", flipped
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        dict(quality_scores(spark, str(path)).select("doc_id", "score").collect())
        for path in (sf_dir, tmp_path)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_learns_nonlinear_boundary_and_scores_edge_case_rows(sliced_spark):
    rng = random.Random(8)
    lengths = [rng.choice([8, 80, 800]) for _ in range(150)]
    rows = [
        (doc_id, generate_text(rng, num_words))
        for doc_id, num_words in enumerate(lengths)
    ]
    rows += [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 50_000)], 200),
        rows[0],
        (None, rows[1][1]),
    ]
    labels = [
        (doc_id, int(num_words == 80)) for doc_id, num_words in enumerate(lengths[:100])
    ]
    labels += [labels[0], (None, 1), (3, None), (999, 0)]
    docs = create_test_df(sliced_spark, rows)
    stats_df = compute_document_statistics(docs)
    model = fit_quality_model(
        stats_df, create_test_df(sliced_spark, labels, LABELS_SCHEMA)
    )

    scored_rows = model.score_statistics(stats_df).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(
        (scores[doc_id] > 0.5) == (lengths[doc_id] == 80) for doc_id in range(100, 150)
    )
    assert scores[200] == pytest.approx(scores[201]) and scores[None] == pytest.approx(
        scores[1]
    )
    filtered_df = model.keep(docs, 0.5)
    assert filtered_df.dtypes == docs.dtypes
    assert filtered_df.count() == sum(score >= 0.5 for _, score in scored_rows)


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    stats_df = compute_document_statistics(
        create_test_df(spark, [(1, "Some words."), (2, None), (3, "MORE!!")])
    )
    model = fit_quality_model(stats_df, create_test_df(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in model.score_statistics(stats_df).collect()] == [
        score
    ] * 3


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((20, 3))
    bound = np.full(3, np.inf)
    phases = rng.uniform(0, 2 * np.pi, 20_000)
    features = FourierFeatures(-bound, bound, rng.standard_normal((3, 20_000)), phases)(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_fit_pools_violators_by_weight():
    knots, values = isotonic_fit(
        [(0, 0.1, 1), (1, 0.8, 1), (2, 0.9, 1), (3, 0.2, 2), (4, 1.0, 1)]
    )
    assert knots == pytest.approx([0, 2.25, 4]) and values == pytest.approx(
        [0.1, 0.525, 1.0]
    )
