"""Helpers for embeddings as Spark columns and as L2-normalised float64 matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_nonzero(vector: Column) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum array length in the `vector` column."""
    count, dimension = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count, dimension or 1


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Zero-pad vectors to `dimension` and L2-normalise them. Inputs must be finite and non-zero."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimension))
    value_mask = np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
