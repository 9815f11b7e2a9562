"""Mixing sources to target weights by balanced sampling with the cube method.

Every source has a target size; its documents all get the same expected number of copies,
whole copies plus a fraction. The fractions are settled to 0 or 1 by the cube method: three
open documents at a time move along the direction that changes neither their expected number
nor their expected words until one of them is settled. Blocks of documents are settled in
parallel and leave at most two open documents each, which meet in the next level, until one
small rest per source is rounded to the nearest total.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from ledgerlake.llm.text import limit_batches, mix, slices, utf8, word_starts
from ledgerlake.session import materialize

#: Weights of the sources in code point order, repeating; null comes last.
SOURCE_WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words, and how often a source may be repeated.
MIX_SHARE = 1.5
MOST_COPIES = 2
#: Documents that one task settles together.
BLOCK_DOCUMENTS = 8192


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words, separated by white space, in each text (null: 0)."""
    data, starts = utf8(texts)
    counts = [
        np.diff(word_starts(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])[1])
        for i, j in slices(starts)
    ]
    return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))


def source_targets(
    sizes: DataFrame,
    weights: Sequence[int] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """Target words per source, from rows of ``source`` and ``size``.

    The mix has ``share`` times all words. Sources get them in proportion to their weights,
    but none more than ``most_copies`` times its own; what is above goes to the others by
    weight. All sources below their limit therefore have the same words per weight, which is
    the largest level that any order-respecting prefix of full sources leaves to the rest.
    Windows run over one row per source. Columns: source, source_size, target.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most_copies))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "position")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumns({"position": position, "limit": limit})
        .withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def settle(shares: list[float], sizes: list[float], draws: list[float], finish: bool) -> list[float]:
    """Move ``shares`` (0 to 1) to 0 or 1, keeping their sum and the sum of share times size.

    At most two stay between 0 and 1; with ``finish`` they are rounded to the totals nearest
    the expected ones. ``draws`` are uniform numbers that decide the direction of each move,
    so that every document's chance equals its share.
    """
    shares = list(shares)
    open_ones: list[int] = []
    for k, share in enumerate(shares):
        if not 0 < share < 1:
            continue
        open_ones.append(k)
        if len(open_ones) < 3:
            continue
        a, b, c = open_ones
        move = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = down = float("inf")
        for i, step in zip(open_ones, move, strict=True):
            if step:
                rise, fall = (1 - shares[i]) / abs(step), shares[i] / abs(step)
                up, down = min(up, rise if step > 0 else fall), min(down, fall if step > 0 else rise)
        length = up if draws[k] * (up + down) < down else -down
        for i, step in zip(open_ones, move, strict=True):
            moved = shares[i] + length * step
            shares[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_ones = [i for i in open_ones if 0 < shares[i] < 1]
    if finish and open_ones:
        size = sum(shares[i] * sizes[i] for i in open_ones)
        number = sum(shares[i] for i in open_ones)
        choices = [[]]
        for _ in open_ones:
            choices = [x + [y] for x in choices for y in (0.0, 1.0)]
        miss = lambda x: (
            abs(sum(y * sizes[i] for y, i in zip(x, open_ones, strict=True)) - size),
            abs(sum(x) - number),
        )
        for i, y in zip(open_ones, min(choices, key=miss), strict=True):
            shares[i] = y
    return shares


def _settle_block(finish: bool):
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        ids = block["doc_id"].to_numpy()
        draws = mix(ids.view(np.uint64)) / 2.0**64
        settled = settle(
            block["share"].to_pylist(), block["size"].to_pylist(), draws.tolist(), finish
        )
        at = block.column_names.index("share")
        return block.set_column(at, "share", pa.array(settled, pa.float64())).drop_columns("block")

    return run


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``docs`` needs doc_id, source and text. A document is taken the whole number of times at
    or next to its source's target over its size. Null is a source of its own. Documents
    without words count in the number of documents only; a source without words has target 0.
    Draws depend on doc_id alone, so reruns agree. Repeated ids are settled each on its own.
    """
    limit_batches(docs.sparkSession)
    sizes = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, most_copies)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    planned = (
        sizes.join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
        .drop("__source")
        .withColumn("copies", F.floor(rate + 1e-9))
        .withColumn("share", F.greatest(rate - F.col("copies"), F.lit(0.0)))
    )
    names = ["doc_id", "source", "size", "source_size", "target", "copies", "share"]
    open_rows, settled = planned.select(names), []
    while True:
        per_source = open_rows.groupBy(F.col("source").alias("__source")).agg(F.count("*").alias("__n"))
        most = per_source.agg(F.max("__n")).first()[0] or 0
        finish = most <= BLOCK_DOCUMENTS
        blocks = F.ceil(F.col("__n") / BLOCK_DOCUMENTS)
        level = (
            open_rows.join(per_source, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(len(settled))), blocks))
            .select(*names, "block")
            .groupBy("source", "block")
            .applyInArrow(_settle_block(finish), open_rows.schema)
        )
        level = materialize(level, "settled")
        still_open = (F.col("share") > 0) & (F.col("share") < 1)
        settled.append(level if finish else level.where(~still_open))
        if finish:
            break
        open_rows = level.where(still_open)
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.select(*names[:5], (F.col("copies") + F.col("share").cast("bigint")).alias("copies"))
