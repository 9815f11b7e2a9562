"""Operators on small built frames: checked broadcast, bounded distinct counts, latest
row per key with NULL ordering, null-safe joins."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import bag
from ledgerlake.operators import graph
from ledgerlake.operators.approx import bounded_distinct_count
from ledgerlake.operators.joins import broadcast_if_small, left_join_null_safe
from ledgerlake.operators.windows import latest_in_place, latest_per_key, rank_table
from ledgerlake.session import RoundTable


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert "broadcast" in broadcast_if_small(small, 10)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in broadcast_if_small(big, 10)._jdf.queryExecution().logical().toString().lower()


def test_bounded_distinct_count_is_exact_for_small_groups(spark):
    rows = [("a", i % 13) for i in range(200)] + [("b", None), (None, 1), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.n for r in bounded_distinct_count(df, ["g"], "v", "n").collect()}
    assert got == {"a": 13, "b": 0, None: 2}


def test_latest_per_key_prefers_non_null_then_breaks_ties_by_row(spark):
    rows = [(1, None, "x"), (1, 5, "a"), (1, 5, "b"), (2, None, "y"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k int, ts int, v string")
    got = {r.k: (r.ts, r.v) for r in latest_per_key(df, ["k"], [F.col("ts")]).collect()}
    assert got == {1: (5, "b"), 2: (None, "y"), None: (1, "n")}


def test_latest_per_key_takes_order_columns_by_name(spark):
    rows = [(1, None, "x", 9), (1, 5, "a", 1), (1, 5, "b", None), (1, 5, "b", 2), (2, None, "y", 3), (None, 1, None, 4)]
    df = spark.createDataFrame([*rows, rows[3]], "k int, ts int, v string, w int")
    named = latest_per_key(df, ["k"], ["ts", "v"])
    assert named.columns == df.columns
    assert {tuple(r) for r in named.collect()} == {(1, 5, "b", 2), (2, None, "y", 3), (None, 1, None, 4)}
    # neither the key nor an order column is packed again as a part of the row
    assert "__row, struct(w, w#" in named._jdf.queryExecution().executedPlan().toString()


def test_rank_counts_greater_values_across_ranges(spark):
    amounts = [None, None, "-2500.00", "-0.01", "0.00", "999.99", "1000.00", "1000.00", "54321.10", "99999999.99"]
    rows = [(g, Decimal(x) if x else None) for g in ("a", None) for x in amounts] + [("b", Decimal(5))]
    df = spark.createDataFrame(rows, "g string, v decimal(10,2)")
    got = {(r.g, r.v): r.sales_rank for r in rank_table(df, ["g"], "v").collect()}

    def above(x, y):
        return y is not None and (x is None or x > y)

    assert got == {(g, y): 1 + sum(above(x, y) for h, x in rows if h == g) for g, y in rows}


def test_null_safe_join_matches_nulls(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("b", 20)], "k string, y int")
    got = sorted(((r.k, r.x, r.y) for r in left_join_null_safe(left, right, ["k"]).collect()), key=str)
    assert got == sorted([(None, 1, 10), ("a", 2, None)], key=str)


def test_a_round_replaces_only_the_one_before(spark):
    table = RoundTable("test-round")
    first = table.keep(spark.range(3))
    path = first.inputFiles()[0].removeprefix("file:")
    second = table.keep(first.selectExpr("id + 1 AS id"))
    assert sorted(r.id for r in second.collect()) == [1, 2, 3]
    assert not os.path.exists(os.path.dirname(path))


def test_node_tables_are_never_broadcast(spark):
    jump = spark.range(1, 9).select(F.col("id").alias("node"), F.floor(F.col("id") / 2).alias("anc"))
    below = jump.groupBy(F.col("anc").alias("node")).agg(F.count(F.lit(1)).alias("below"))
    farther, counts = graph._double(jump, below)
    above = graph.ancestors_or_self(spark.range(8, 9).toDF("node"), [jump, farther])
    for joined in (farther, counts, above):
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.anc for r in above.collect()) == [1, 2, 4, 8]


def test_latest_in_place_picks_the_rows_of_latest_per_key(spark):
    """Ties, repeated rows and NULLs in keys, order and other columns."""
    values = [None, 1, 2]
    rows = [(k, o, v) for k in values for o in values for v in values] * 2
    df = spark.createDataFrame(rows + [(3, None, None), (3, None, 1)], "k int, o int, v int")
    for order in ([F.col("o")], [-F.col("o")], [F.col("o").isNull()]):
        found, expected = (f(df, ["k"], order).collect() for f in (latest_in_place, latest_per_key))
        assert bag(found) == bag(expected) and len(found) == 4
