"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast explicitly.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows on the executors; nothing but the
    count reaches the driver. Above the bound the DataFrame is returned unchanged and
    the planner (with adaptive execution) picks a shuffle join. Use for lookup tables
    that are small by nature but not by guarantee.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def flag_matches(
    df: DataFrame, other: DataFrame, keys: list[str], flag: str
) -> DataFrame:
    """Add boolean ``flag``: whether ``other`` has a row with equal ``keys`` (NULL never
    matches). ``other`` is reduced to its distinct keys first, so duplicate keys on the
    other side never multiply rows of ``df``."""
    distinct_keys = other.select(*keys).dropna().distinct().withColumn(flag, F.lit(True))
    return df.join(distinct_keys, keys, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``right`` (unique on ``keys``) to ``left`` with NULL equal to NULL."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"__r_{k}" for k in keys])
