"""Quality classifier using kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel with a fixed-width linear model (Rahimi and
Recht, "Random features for large-scale kernel machines", 2007). Each partition computes partial
sums of the normal equations, so all labelled documents are used and the driver solves only one
small system. Isotonic regression then maps ridge scores to probabilities. It is fitted on
closed-form leave-one-out ridge scores, so no separate calibration set is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, posexplode, stddev_pop

from cohortmill.llm.arrays import lists_to_matrix, matrix_to_lists
from cohortmill.llm.shipping import Batches, make_batch_udf, map_batches
from cohortmill.llm.text_statistics import STATISTICS, text_statistics
from cohortmill.operators.joins import skew_join
from cohortmill.storage import materialize

# Ridge targets are 0 and 1. Calibration bins the scores at this resolution, within these bounds.
BINS_PER_UNIT = 200
LOWEST_SCORE, HIGHEST_SCORE = -0.5, 1.5
# Minimum scale per statistic: smaller differences are noise, even if training variance is low.
MIN_SCALE = 0.01


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map of text statistics whose inner products approximate a Gaussian kernel."""

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Clip ``statistics`` to the training range and map them to Fourier features."""
        angles = (
            np.clip(statistics, self.lowest, self.highest) @ self.frequencies
            + self.phases
        )
        return np.cos(angles) * math.sqrt(2 / len(self.phases))


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier, tens of kilobytes in size. Create one with :func:`fit_quality_model`."""

    features: FourierFeatures
    base_rate: float
    coefficients: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score_statistics(self, doc_stats: DataFrame) -> DataFrame:
        """Replace ``statistics`` from :func:`compute_document_statistics` with a 0-1 ``score``."""
        score_udf = make_batch_udf(doc_stats.sparkSession, self._score, "double")
        return doc_stats.withColumn("score", score_udf("statistics")).drop("statistics")

    def score_text(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of label 1 per full text. Null and blank texts score the same."""
        return make_batch_udf(spark, self._score_texts, "double")(text.cast("binary"))

    def keep(
        self, docs: DataFrame, min_score: float, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, keeping all columns, without a shuffle."""
        return docs.where(
            self.score_text(docs.sparkSession, col(text_column)) >= min_score
        )

    def _score(self, statistics: pa.Array) -> pa.Array:
        raw_scores = (
            self.base_rate
            + self.features(lists_to_matrix(statistics)) @ self.coefficients
        )
        return pa.array(np.interp(raw_scores, self.knots, self.probabilities))

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        return self._score(text_statistics(texts))


def compute_document_statistics(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Materialize one row per input row, with ``doc_id`` and the ``statistics`` of its full text.

    Null text is treated as empty. Null ids and duplicates pass through; other columns are ignored.
    """
    statistics_udf = make_batch_udf(docs.sparkSession, text_statistics, "array<double>")
    doc_stats = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        statistics_udf(col(text_column).cast("binary")).alias("statistics"),
    )
    return materialize(doc_stats, "statistics")


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    label_column: str = "quality",
    width: int = 256,
    bandwidth: float = 1.0,
    penalty: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a classifier to 0/1 ``labels`` using only :func:`compute_document_statistics` output.

    ``width`` is the number of Fourier features. The kernel's length scale is ``bandwidth`` times
    the typical norm of a document's standardised statistics. ``penalty`` is the L2 ridge penalty.

    Labels that are null, have a null id or match no document are ignored. Labels are averaged per
    id, and duplicate documents count once. If all labels are equal, every text gets that score;
    with no labels, as for empty input, every text gets 0.5.
    """
    typed_labels = labels.select(
        col(id_column).cast("long").alias("doc_id"),
        col(label_column).cast("double").alias("y"),
    )
    mean_labels = typed_labels.dropna().groupBy("doc_id").agg(avg("y").alias("y"))
    labelled = (
        skew_join(doc_stats, mean_labels, "doc_id").distinct().select("statistics", "y")
    )
    examples = materialize(labelled, "examples")

    features, base_rate = _sample_fourier_features(examples, width, bandwidth, seed)
    gram, moments = _normal_equations(examples, features, base_rate)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    coefficients = inverse @ moments
    loo_scores = map_batches(
        examples,
        _leave_one_out_scores,
        "score double, y double",
        features=features,
        base_rate=base_rate,
        inverse=inverse,
        coefficients=coefficients,
    )
    bins = (
        loo_scores.groupBy(floor(col("score") * BINS_PER_UNIT).alias("bin"))
        .agg(avg("score"), avg("y"), count("*"))
        .drop("bin")
    )
    knots, probabilities = isotonic_fit(
        sorted(bins.collect()) or [(base_rate, base_rate, 1)]
    )
    return QualityModel(features, base_rate, coefficients, knots, probabilities)


def isotonic_fit(
    points: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators in (x, y, weight) sorted by x; return each pool's mean x and y."""
    pools: list[np.ndarray] = []
    for x, y, weight in points:
        pool = np.array([x, y, 1.0]) * weight
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    x_sums, y_sums, weights = np.transpose(pools)
    return x_sums / weights, y_sums / weights


def _sample_fourier_features(
    examples: DataFrame, width: int, bandwidth: float, seed: int
) -> tuple[FourierFeatures, float]:
    """Return random features scaled by each statistic's standard deviation, and the mean label."""
    values = examples.select("y", posexplode("statistics").alias("number", "value"))
    summary = values.groupBy("number").agg(
        F.min("value"), F.max("value"), stddev_pop("value"), avg("y")
    )
    rows = sorted(summary.collect()) or [(0, 0.0, 0.0, 0.0, 0.5)] * len(STATISTICS)
    _, min_values, max_values, stddevs, base_rates = np.transpose(rows)
    scale = np.maximum(stddevs, MIN_SCALE) * bandwidth * math.sqrt(len(STATISTICS))
    rng = np.random.default_rng(seed)
    frequencies = rng.standard_normal((len(STATISTICS), width)) / scale[:, None]
    phases = rng.uniform(0, 2 * math.pi, width)
    return FourierFeatures(min_values, max_values, frequencies, phases), float(
        base_rates[0]
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix ``X.T @ X`` and ``X.T @ (y - base_rate)``, aggregated by row."""
    schema = "equation long, terms array<double>"
    partials = map_batches(
        examples, _partial_sums, schema, features=features, base_rate=base_rate
    )
    width = len(features.phases)
    equations = np.zeros((width, width + 1))
    for index, terms in (
        partials.groupBy("equation").applyInArrow(_merge_partial_sums, schema).collect()
    ):
        equations[index] = terms
    return equations[:, :-1], equations[:, -1]


def _partial_sums(
    batches: Batches, features: FourierFeatures, base_rate: float
) -> Batches:
    def compute_products(batch: pa.RecordBatch) -> np.ndarray:
        x = features(lists_to_matrix(batch["statistics"]))
        return x.T @ np.column_stack([x, np.asarray(batch["y"]) - base_rate])

    sums = sum(map(compute_products, batches))
    if np.ndim(sums):
        yield pa.record_batch(
            {"equation": np.arange(len(sums)), "terms": matrix_to_lists(sums)}
        )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms = 0
    for batch in batches:
        terms += lists_to_matrix(batch["terms"]).sum(axis=0, keepdims=True)
    yield pa.record_batch(
        {"equation": batch["equation"][:1], "terms": matrix_to_lists(terms)}
    )


def _leave_one_out_scores(
    batches: Batches,
    features: FourierFeatures,
    base_rate: float,
    inverse: np.ndarray,
    coefficients: np.ndarray,
) -> Batches:
    """Compute each example's ridge score as if the model were fitted on all other examples."""
    for batch in batches:
        x = features(lists_to_matrix(batch["statistics"]))
        y = np.asarray(batch["y"])
        leverage = np.einsum("ij,ij->i", x @ inverse, x)
        scores = y - (y - base_rate - x @ coefficients) / (1 - leverage)
        yield pa.record_batch(
            {"score": np.clip(scores, LOWEST_SCORE, HIGHEST_SCORE), "y": y}
        )
