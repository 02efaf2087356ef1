"""Helpers for embedding vectors as Spark Columns and as NumPy matrices in Python workers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clipyard.llm.texts import counts_to_row_indices, concat_ranges


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinity. Spark sorts NaN highest."""
    max_abs = F.greatest(
        F.abs(F.array_min(vector)), F.abs(F.array_max(vector)), F.lit(0.0)
    )
    # array_contains returns null when the value is absent and the array contains a null.
    has_no_null = F.array_contains(
        vector.cast("array<double>"), float("inf")
    ).isNotNull()
    return has_no_null & (max_abs < float("inf"))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with ``width`` columns, zero-padding shorter vectors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64)
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(vectors), width))
    padded[counts_to_row_indices(lengths), concat_ranges(0, lengths)] = values
    return padded
