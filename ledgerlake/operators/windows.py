"""Skew-safe running totals, ranks and latest-row-per-key.

A plain window (``PARTITION BY region ORDER BY date``) sends every row of a region to a
single task; with one region holding a third of all rows that task sorts a third of the
table. The operators here first collapse rows to one row per distinct (partition, order
value) with a map-side-combined aggregate, run the window over that small table, and
join the result back on the same keys. The aggregate's size is bounded by the number of
distinct (partition, order value) pairs, not by the number of rows, and the join back is
a many-to-one equi-join that adaptive execution broadcasts when the small side is small
and splits with skew-join handling when it is not.

``latest_per_key`` picks one row per key with ``max(struct(order..., row))``: a sort
aggregate with partial aggregation before the shuffle, so a hot key ships one row per
map task instead of all its rows.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlake.operators.joins import left_join_null_safe


def running_total_table(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    value: str,
    out: str = "running_total",
    out_type: str = "decimal(20,2)",
) -> DataFrame:
    """One row per distinct (partition, order value) with ``out``: the sum of non-null
    ``value`` over rows of the partition whose order value is on or before it (RANGE
    frame; NULL order values sort last and see the partition's full total). NULL when
    no non-null value contributes."""
    keys = [*partition_by, order_by]
    per_step = df.groupBy(*keys).agg(F.sum(value).alias("__step_sum"))
    frame = (
        Window.partitionBy(*partition_by)
        .orderBy(F.col(order_by).asc_nulls_last())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_step.select(*keys, F.sum("__step_sum").over(frame).cast(out_type).alias(out))


def running_total(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    value: str,
    out: str = "running_total",
    out_type: str = "decimal(20,2)",
) -> DataFrame:
    """Add ``out`` to every row (see ``running_total_table``)."""
    totals = running_total_table(df, partition_by, order_by, value, out, out_type)
    return left_join_null_safe(df, totals, [*partition_by, order_by])


def _range_width(df: DataFrame, value: str) -> decimal.Decimal:
    """Width that cuts the values of a decimal or whole-number column into about as many
    ranges as a range can hold different values."""
    kind = df.schema[value].dataType
    digits, scale = (kind.precision, kind.scale) if isinstance(kind, DecimalType) else (18, 0)
    return decimal.Decimal(10) ** ((digits + 1) // 2 - scale)


def rank_table(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    out: str = "sales_rank",
    rows: str | None = None,
) -> DataFrame:
    """One row per distinct (partition, value) with ``out``: 1 plus the number of rows
    of the partition with a strictly greater value; NULL counts as greater than any
    number (``RANK()`` over ``value DESC NULLS FIRST``). If ``rows`` is given, a row stands
    for as many rows as that column says.

    ``value`` is a decimal or whole number. Values are cut into ranges of fixed width: one
    window counts the rows of greater ranges, another those of greater values in the same
    range. For a ``decimal(10,2)`` neither sorts more than 200,000 rows of a partition
    together, however many values it holds.
    """
    keys = [*partition_by, value]
    in_range = F.floor(F.col(value) / F.lit(_range_width(df, value))).alias("__range")
    count = F.sum(rows) if rows else F.count(F.lit(1))
    counts = df.groupBy(*keys).agg(count.alias("__n")).select("*", in_range)

    def greater(within: Sequence[str], order: str) -> Column:
        rows = Window.partitionBy(*within).orderBy(F.col(order).desc_nulls_first())
        before = rows.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("__n").over(before), F.lit(0))

    range_keys = [*partition_by, "__range"]
    ranges = counts.groupBy(*range_keys).agg(F.sum("__n").alias("__n"))
    ranges = ranges.select(*range_keys, greater(partition_by, "__range").alias("__above"))
    inside = counts.withColumn("__inside", greater(range_keys, value))
    rank = F.col("__above") + F.col("__inside") + 1
    return left_join_null_safe(inside, ranges, range_keys).select(*keys, rank.cast("int").alias(out))


def rank_descending(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    out: str = "sales_rank",
) -> DataFrame:
    """Add ``out`` to every row (see ``rank_table``)."""
    return left_join_null_safe(df, rank_table(df, partition_by, value, out), [*partition_by, value])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """One row per distinct ``keys`` (NULLs group together): the row whose ``order``
    values are greatest, compared left to right, NULL lowest.

    To express "ascending" or "NULLs first" criteria, pass a transformed column (e.g.
    ``-x`` for smallest first, ``x.isNull()`` to prefer NULLs). Ties across all
    ``order`` values are broken by the whole row, so the result is deterministic.

    Keys are shuffled once, and so is a column that orders as it is if it is given by its name;
    columns inside other expressions travel both as order values and as parts of the row.
    """
    placed = {*keys, *(o for o in order if isinstance(o, str))}
    best = F.struct(
        *[F.col(o) if isinstance(o, str) else o.alias(f"__o_{i}") for i, o in enumerate(order)],
        F.struct(*[c for c in df.columns if c not in placed]).alias("__row"),
    )
    latest = df.groupBy(*keys).agg(F.max(best).alias("__best"))
    return latest.select(*keys, "__best.*", "__best.__row.*").select(*df.columns)


def latest_in_place(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """The rows of ``latest_per_key``, for rows that are dealt to tasks by some of ``keys``
    already and of which few share all of them: they are sorted once, where they are, and not
    combined first."""
    newest_first = [x.desc_nulls_last() for x in (*order, *map(F.col, df.columns))]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*newest_first))
    return df.withColumn("__place", place).where("__place = 1").drop("__place")
