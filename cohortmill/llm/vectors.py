"""Validation and normalization helpers for the vector operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall

from cohortmill.functions.numbers import is_true


def is_valid_vector(vector: Column | str) -> Column:
    """Return false for a null, empty or zero vector, or one with a null or non-finite component."""
    all_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return is_true(all_finite & exists(vector, lambda component: component != 0))


def dimension_masks(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield one boolean mask per distinct dimension, selecting the vectors of that dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    return (dimensions == dimension for dimension in np.unique(dimensions))


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Divide each row by its L2 norm."""
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
