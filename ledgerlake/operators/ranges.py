"""Order within a key when one key may hold a large share of all rows.

A window sorts all rows of a key in one task. ``cut_hot_keys`` cuts the keys that hold more
rows than a task should sort into ranges of their order value, of about equal size;
``neighbour`` then finds each row's predecessor or successor range by range, and ranges pass
their last (first) value on through a table of one row per range. Keys of ordinary size
stay whole and cost one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that a single task may sort.
MOST_ROWS = 1_000_000
#: Ranges that a larger key is cut into.
RANGES = 256

RANGE = "__range"


def cut_hot_keys(
    df: DataFrame, keys: Sequence[str], order: str, most_rows: int = MOST_ROWS, ranges: int = RANGES
) -> DataFrame:
    """Add the number of each row's range within its key: 0 for keys of at most ``most_rows``
    rows, ascending from 1 with ``order`` for the others.

    The limits come from a mergeable quantile sketch of the hot keys alone, of which there
    are at most rows / ``most_rows``. ``keys`` and ``order`` must not be NULL; ``df`` is read
    once per pass and should be a written table.
    """
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > most_rows)
    hot = hot.drop("__n")
    if hot.isEmpty():
        return df.withColumn(RANGE, F.lit(0))
    steps = [k / ranges for k in range(1, ranges)]
    limits = (
        df.join(F.broadcast(hot), list(keys), "left_semi")
        .groupBy(*keys)
        .agg(F.array_distinct(F.percentile_approx(order, steps, 10 * ranges)).alias("__limits"))
    )
    below = F.size(F.filter("__limits", lambda limit: limit < F.col(order))) + 1
    return (
        df.join(F.broadcast(limits), list(keys), "left")
        .withColumn(RANGE, F.when(F.col("__limits").isNull(), 0).otherwise(below))
        .drop("__limits")
    )


def neighbour(
    df: DataFrame, keys: Sequence[str], order: str, value: Column, out: str, following: bool = False
) -> DataFrame:
    """Add ``out``: ``value`` (never NULL) of the row before in ``order`` within the key, or of
    the row after; NULL where there is none. ``df`` carries the ranges of ``cut_hot_keys``."""
    shift, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    inside = Window.partitionBy(*keys, RANGE).orderBy(order)
    across = Window.partitionBy(*keys).orderBy(RANGE)
    edges = (
        df.where(F.col(RANGE) > 0)
        .groupBy(*keys, RANGE)
        .agg(edge(value, order).alias("__edge"))
        .select(*keys, RANGE, shift("__edge").over(across).alias("__edge"))
    )
    return (
        df.withColumn(out, shift(value).over(inside))
        .join(edges, [*keys, RANGE], "left")
        .withColumn(out, F.coalesce(out, "__edge"))
        .drop("__edge")
    )
