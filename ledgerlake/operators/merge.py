"""Keyed merge of a staged change set into a target table.

Spark's parquet tables have no MERGE, so an upsert is expressed as joins and a union and
its result is written as a new table version (``sources.writers.replace_table``):

* update: target rows whose key matches a staged update row take the staged values of
  the listed columns (NULLs included) and keep the rest;
* insert: staged insert rows whose key is in no original target row are appended.

NULL keys never match. The staged side must hold at most one row per merge key (the
staging step guarantees it); target keys may repeat and every target row is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_updates(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Overwrite ``update_cols`` of target rows that match an ``updates`` row on
    ``keys``; all target rows are kept, in the target's column order."""
    src = updates.select(
        *keys, *[F.col(c).alias(f"__src_{c}") for c in update_cols], F.lit(True).alias("__hit")
    )
    joined = target.join(src, list(keys), "left")
    out = []
    for c in target.columns:
        if c in update_cols:
            out.append(F.when(F.col("__hit"), F.col(f"__src_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def new_rows(staged_inserts: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Staged rows whose key is held by no target row (NULL keys count as new)."""
    return staged_inserts.join(target.select(*keys), list(keys), "left_anti")
