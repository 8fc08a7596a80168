"""Quantize embeddings to integer vectors so that scores and distances are exact and reproducible across machines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

INT64_MAX = int(np.iinfo(np.int64).max)
# Integer dot products are exact in double precision while the absolute values of their terms sum to less than this.
DOUBLE_EXACT_LIMIT = 2.0**52
# Above that limit, this tolerance, relative to the same sum, comfortably exceeds the rounding error.
ROUNDING_TOLERANCE = 1e-9


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Multiply each component by `scale` and floor it to a long, clamping values outside the long range.

    Return null if the vector is null or any component is null or not finite.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def is_complete(vector: Column) -> Column:
    """Return whether the vector and all of its components are non-null."""
    return F.forall(vector, F.isnotnull).eqNullSafe(True)


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths == width).all():
        return vectors.flatten().to_numpy().reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), np.int64)
    if width:
        matrix[np.arange(width) < lengths[:, None]] = (
            pc.list_slice(vectors, 0, width).flatten().to_numpy()
        )
    return matrix
