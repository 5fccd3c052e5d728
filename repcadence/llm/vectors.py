"""Integer quantisation of embeddings, so that sums and products are reproducible across machines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_quantisable(
    embedding: Column | str, scale: int, max_squared_norm: int
) -> Column:
    """Check that a vector's norm, after scaling and flooring, is small enough for exact arithmetic.

    Never true for a null vector or one with a null or non-finite component.
    """

    def add_square(acc: Column, component: Column) -> Column:
        magnitude = F.abs(component.cast("double")) * scale + 1
        return acc + magnitude * magnitude

    return F.aggregate(embedding, F.lit(0.0), add_square) <= float(max_squared_norm)


def to_integer_matrix(
    embeddings: pa.Array | pa.ChunkedArray, scale: int, width: int
) -> np.ndarray:
    """Return one row of ``floor(scale * x)`` per vector, zero-padded to ``width``."""
    components = (
        pc.list_flatten(embeddings).to_numpy(zero_copy_only=False).astype(np.float64)
    )
    has_value = np.arange(width) < pc.list_value_length(embeddings).to_numpy()[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = np.floor(components * scale)
    return matrix
