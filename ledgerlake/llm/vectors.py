"""Packing vectors into blocks that tasks compare with matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is not null or empty and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def dealt(vectors: DataFrame, block: str, rows: int) -> tuple[DataFrame, int]:
    """``vectors`` with a number ``block``, dealt by a hash of the id so that a block has about
    ``rows`` rows, and how many blocks there are."""
    blocks = max(1, -(-vectors.count() // rows))
    return vectors.withColumn(block, F.pmod(F.xxhash64("id", F.lit(block)), F.lit(blocks))), blocks


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """The vectors of a list column, all of one length, as rows of doubles."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(rows, -1)


def packed(array: np.ndarray, kind: type) -> pa.Array:
    """An array as one binary value."""
    return pa.array([np.ascontiguousarray(array, kind).tobytes()], pa.binary())


def unpacked(table: pa.Table, name: str, kind: type, width: int | None = None) -> np.ndarray:
    """An array that ``packed`` made, from the only row of ``table``; ``width`` gives rows."""
    array = np.frombuffer(table[name][0].as_py(), kind)
    return array if width is None else array.reshape(-1, width)
