"""Tables of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, keep: list[str], vector_col: str) -> tuple[DataFrame, int]:
    """The rows with a usable vector, and its dimension.

    Returns the columns ``keep`` as struct ``row`` and ``vector`` (array of double). Vectors that
    are null, empty or hold a null or a value that isn't finite are left out, and so are those of
    another dimension than most have (of equally frequent ones, the smallest counts).
    """
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    kept = rows.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable & (F.size("vector") > 0))
    most = kept.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = most["size"] if most else 0
    return kept.where(F.size("vector") == size), size


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """One row per vector of an Arrow list array."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def as_lists(rows: np.ndarray) -> pa.Array:
    """An Arrow list per row of a matrix."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))
