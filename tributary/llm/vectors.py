"""Shared helpers for embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.state import latest_per_key


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Drop null IDs and keep the greatest row per ``vec_id``, ordered by the other columns."""
    order_columns = [name for name in df.columns if name != "vec_id"]
    valid_df = df.withColumn("vec_id", F.col("vec_id").cast("bigint")).dropna(
        subset="vec_id"
    )
    return latest_per_key(valid_df, ["vec_id"], order_columns)


def is_valid_vector(vector: Column | str) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity and avoids overflow or
    underflow when computing its norm.
    """
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = list_array.flatten().to_numpy().astype(float).reshape(len(list_array), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def random_rotation(dimensions: int, rng: np.random.Generator) -> np.ndarray:
    """Generate a random orthogonal matrix."""
    return np.linalg.qr(rng.standard_normal((dimensions, dimensions))).Q
