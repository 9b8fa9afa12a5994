"""Principal axes of a table of vectors, to compare vectors by a few coordinates first."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that the axes are fitted to, those with the smallest hashed ids. They only decide how much work is saved.
SAMPLE = 10_000


def rows_of(column, kind: type = np.float64) -> np.ndarray:
    """An Arrow column of lists that are equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind, copy=False)


def principal_axes(vectors: DataFrame, count: int, *, id: str, vector: str) -> np.ndarray:
    """Orthonormal columns along which equally long ``vectors`` vary most, ``count`` or as many as they have components."""
    sample = vectors.orderBy(F.xxhash64(id), id).limit(SAMPLE).select(vector).toArrow()[vector].combine_chunks()
    if not len(sample):
        return np.empty((0, 0))
    matrix = rows_of(sample)
    scale = np.abs(matrix).max() or 1.0  # else the squares of very large components overflow
    centred = (matrix - matrix.mean(axis=0)) / scale
    return np.ascontiguousarray(np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :count])
