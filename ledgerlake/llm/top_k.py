"""Exact search for the vectors with the largest inner products, with a KD-tree per shard.

Vectors are dealt into shards. In each, median splits along the widest side lead to small
leaves, every one with the tight box around its points. A query visits leaves in the order of
the largest product that any point of the box could have, and stops when no box left can reach
its k-th best product so far. That bound is first found in one shard and then carried into all
others, so that they start with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.vectors import dealt, matrix, packed, unpacked
from ledgerlake.session import materialize

#: Vectors of a shard and of a leaf, and queries that visit a shard together.
SHARD_VECTORS, LEAF_VECTORS, BLOCK_QUERIES = 8192, 128, 1024

_TREE = "width int, shard bigint, ids binary, points binary, ends binary, low binary, high binary"
_QUERIES = "width int, block bigint, ids binary, points binary, floor binary"


def kd_leaves(points: np.ndarray, most: int = LEAF_VECTORS) -> list[np.ndarray]:
    """Rows of each leaf: halves along the widest side of their box until small enough."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= most:
            leaves.append(rows)
            continue
        side = int(np.argmax(np.ptp(points[rows], axis=0)))
        rows = rows[np.argpartition(points[rows, side], len(rows) // 2)]
        open_nodes += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return leaves


def _build(shard: pa.Table) -> pa.Table:
    points = matrix(shard["vector"], len(shard))
    leaves = kd_leaves(points)
    order = np.concatenate(leaves)
    return pa.table(
        {
            "width": shard["width"][:1],
            "shard": shard["shard"][:1],
            "ids": packed(shard["id"].to_numpy()[order], np.int64),
            "points": packed(points[order], np.float64),
            "ends": packed(np.cumsum([len(x) for x in leaves]), np.int64),
            "low": packed(np.stack([points[x].min(0) for x in leaves]), np.float64),
            "high": packed(np.stack([points[x].max(0) for x in leaves]), np.float64),
        }
    )


def _pack_queries(block: pa.Table) -> pa.Table:
    return pa.table(
        {
            "width": block["width"][:1],
            "block": block["block"][:1],
            "ids": packed(block["id"].to_numpy(), np.int64),
            "points": packed(matrix(block["vector"], len(block)), np.float64),
            "floor": packed(block["floor"].to_numpy(), np.float64),
        }
    )


def _search(k: int):
    def visit(tree: pa.Table, block: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if len(tree) and len(block):
            width = tree["width"][0].as_py()
            ids, points = unpacked(tree, "ids", np.int64), unpacked(tree, "points", np.float64, width)
            low, high = (unpacked(tree, x, np.float64, width) for x in ("low", "high"))
            ends = unpacked(tree, "ends", np.int64)
            queries = unpacked(block, "points", np.float64, width)
            most = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
            order = np.argsort(-most, axis=1)
            floors = unpacked(block, "floor", np.float64)
            for q, query in enumerate(unpacked(block, "ids", np.int64)):
                floor, best, names = floors[q], np.empty(0), np.empty(0, np.int64)
                for leaf in order[q]:
                    if most[q, leaf] < floor:
                        break
                    rows = slice(ends[leaf - 1] if leaf else 0, ends[leaf])
                    scores = points[rows] @ queries[q]
                    near = (scores >= floor) & (ids[rows] != query)
                    best = np.concatenate([best, scores[near]])
                    names = np.concatenate([names, ids[rows][near]])
                    if len(best) >= k:
                        top = np.lexsort((names, -best))[:k]
                        best, names = best[top], names[top]
                        floor = max(floor, best[-1])
                found[0].append(np.full(len(best), query))
                found[1].append(names)
                found[2].append(best.astype(np.int64))
        columns = [np.concatenate([np.empty(0, np.int64), *x]) for x in found]
        return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))

    return visit


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have an ``id`` and a ``vector`` of whole numbers, without nulls, small enough for
    products below 2^53, which are then exact. Returns query_id, rank (from 1), id and score;
    equal scores rank by id, and a row with the query's own id takes no part. Vectors are
    compared with those of the same length. With fewer than ``k`` candidates all are returned,
    without any none.
    """
    width = F.size("vector").alias("width")
    shards, shard_count = dealt(vectors.select("id", "vector", width), "shard", SHARD_VECTORS)
    trees = materialize(shards.groupBy("width", "shard").applyInArrow(_build, _TREE), "kd-trees")
    blocks, block_count = dealt(queries.select("id", "vector", width), "block", BLOCK_QUERIES)

    def search(some_trees: DataFrame, blocks: DataFrame, tree_count: int) -> DataFrame:
        numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
        packs = blocks.groupBy("width", "block").applyInArrow(_pack_queries, _QUERIES)
        left = some_trees.withColumn("block", numbers(block_count)).groupBy("width", "shard", "block")
        right = packs.withColumn("shard", numbers(tree_count)).groupBy("width", "shard", "block")
        return left.cogroup(right).applyInArrow(_search(k), "query_id bigint, id bigint, score bigint")

    none = F.lit(float("-inf"))
    if shard_count > 1:
        first = search(trees.where("shard = 0"), blocks.withColumn("floor", none), 1)
        floors = first.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor")
        )
        blocks = blocks.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", none))
    else:
        blocks = blocks.withColumn("floor", none)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        search(trees, blocks, shard_count)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
