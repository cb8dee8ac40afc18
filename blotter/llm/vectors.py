"""Vectors of whole numbers: their sums are exact in any order, so that reruns agree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, column: str, scale: int = 256) -> DataFrame:
    """``rows`` with ``x``: each component of the array ``column`` times ``scale``, rounded down (in place of a column ``x``).

    Rows whose array is null or holds a null, NaN or infinite component are left out.
    """
    value = F.col(column).cast("array<double>")
    sound = F.forall(value, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = rows.where(F.col(column).isNotNull() & sound)
    return rows.withColumn("x", F.transform(value, lambda c: F.floor(c * scale)))


def matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """The arrays as the rows of a matrix of whole numbers; shorter ones go on with zeros."""
    offsets, numbers = arrays.offsets.to_numpy(), arrays.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    if (sizes == width).all():
        return numbers[offsets[0] : offsets[-1]].reshape(len(arrays), width)
    out = np.zeros((len(arrays), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = numbers[offsets[0] : offsets[-1]]
    return out
