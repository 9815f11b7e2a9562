"""Dealing a corpus into shares of bounded size that exchange what they have in common.

A share is a set of documents, about as many bytes as a task can hold, chosen by a hash of the
doc_id. Tasks send short messages about their share to buckets of hash values, where equal
values from all shares meet, and get the answers back as one value per value sent. A value that
stands in very many documents is thereby sent once per share and not once per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one task holds.
SHARE_BYTES = 3 << 20


def deal_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """doc_id and text (null: empty) with a number ``share``, and how many shares there are."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + total // SHARE_BYTES
    return docs.withColumn("share", F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(shares))), shares


def in_order(share: pa.Table) -> pa.Table:
    """The documents of a share in an order that does not depend on how they arrived."""
    return share.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def bucket_bounds(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that sorted hashes fall into, and where each begins (one more entry)."""
    own = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.empty(0, np.int64)
    return own[first].astype(np.int64), np.append(first, len(own))


def in_planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on: sorted or small numbers
    compress much better so."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of a binary column written with ``in_planes``, in a row."""
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(x, np.uint8).reshape(width, -1).T for x in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def messages(
    numbers: np.ndarray, share: int, bounds: np.ndarray, write=np.ndarray.tobytes, **columns: np.ndarray
) -> pa.Table:
    """One row per bucket with its part of each array as a binary value."""
    parts = {
        name: pa.array([write(x[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
        for name, x in columns.items()
    }
    return pa.table(
        {"bucket": pa.array(numbers, pa.int64()), "share": pa.array(np.full(len(numbers), share), pa.int64()), **parts}
    )


def joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """A binary column's arrays in a row."""
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def lengths(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """Number of entries in each array of a binary column."""
    return np.array([len(x) // np.dtype(kind).itemsize for x in table[name].to_pylist()], np.int64)
