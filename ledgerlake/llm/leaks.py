"""Benchmark items that stand in training documents, found by a prefix-filtered join.

An item leaks if a run of its words, ten by default, stands in a document. Such a run is found
by its rarest shingle alone: a document that lacks it can't hold the run. All shingles of the
items are counted over the documents first, so frequent phrases never select candidates. The
place of the shingle in its run fixes where the run would have to begin; runs that would leave
the document are dropped, and the rest are compared word by word. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.licenses import license_words
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.session import materialize

#: Runs of item words up to which the table of runs is sent to every task.
MOST_BROADCAST = 200_000


def _runs(items: DataFrame, window: int) -> DataFrame:
    """Every run of ``window`` words of each item; shorter items are one run."""
    words = items.select("item_id", license_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), window).alias("run"))
        .distinct()
    )


def _shingle(words: str, at: Column, size: int) -> Column:
    """Hash of the ``size`` words from place ``at`` (from 0) on."""
    return F.xxhash64(*(F.try_element_at(words, (at + k + 1).cast("int")) for k in range(size)))


def _document_shingles(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """The shingles that begin at every word of every document."""
    places = texts.select("*", F.posexplode("words").alias("at", "word"))
    shingles = [_shingle("words", F.col("at"), size) for size in sizes]
    if len(shingles) == 1:
        return places.withColumn("shingle", shingles[0])
    return places.withColumn("shingle", F.explode(F.array(*shingles)))


def _rarest_shingles(texts: DataFrame, runs: DataFrame, shingle: int, sizes: list[int]) -> DataFrame:
    """For every run that may occur, the one of its shingles that the documents hold least
    often, and its place in the run."""
    size = F.least(F.size("run"), F.lit(shingle))
    at = F.explode(F.sequence(F.lit(0), F.size("run") - size))
    hashes = F.when(size == sizes[0], _shingle("run", F.col("offset"), sizes[0]))
    for other in sizes[1:]:
        hashes = hashes.when(size == other, _shingle("run", F.col("offset"), other))
    parts = runs.select("run").distinct().select("run", at.alias("offset")).withColumn("shingle", hashes)
    known = broadcast_if_small(parts.select("shingle").distinct(), 10 * MOST_BROADCAST)
    counts = (
        _document_shingles(texts, sizes)
        .select("shingle")
        .join(known, "shingle")
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("places"))
    )
    places = F.coalesce("places", F.lit(0)).alias("places")
    return (
        parts.join(counts, "shingle", "left")
        .groupBy("run")
        .agg(F.min(F.struct(places, "offset", "shingle")).alias("rarest"))
        .where(F.col("rarest.places") > 0)
        .select("run", "rarest.offset", "rarest.shingle")
    )


def _occurrences(texts: DataFrame, rarest: DataFrame, window: int, sizes: list[int]) -> DataFrame:
    """Document, first word and run of every place where a run stands."""
    places = _document_shingles(texts, sizes)
    first = F.greatest(F.col("at") - window + 1, F.lit(0))
    # the words around a place travel with it only if the runs are too many to be sent out
    around = {"first": first, "near": F.slice("words", first + 1, 2 * window - 1)}
    if rarest.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        found = places.join(F.broadcast(rarest), "shingle").withColumns(around)
    else:
        found = places.withColumns(around).drop("words", "word").join(rarest, "shingle")
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.size("run") <= F.col("n_words"))
    held = F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("run"))
    return found.where(inside & (held == F.col("run"))).select("doc", start.alias("start"), "run").distinct()


def _merged(places: DataFrame) -> DataFrame:
    """Per document, the runs of words that overlapping or touching places cover together."""
    ends = places.select("doc", "start", (F.col("start") + F.size("run")).alias("end")).distinct()
    order = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    return (
        ends.withColumn("begins", begins)
        .withColumn("number", F.sum("begins").over(order))
        .groupBy("doc", "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3) -> DataFrame:
    """Words of benchmark items in documents: doc_id, n_words, spans (start and end of every
    covered run of words, from 0) and items (ids of the items found), one row per row of
    ``docs`` (doc_id, text); ``items`` has item_id and text.

    A null or empty text has no words and empty lists, and an item without words is never
    found. An item without an id covers words but is not listed; rows that repeat an item_id
    are parts of one item. Other columns are ignored.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc")
    texts = docs.select(key, license_words(F.col("text")).alias("words"))
    texts = texts.withColumn("n_words", F.size("words"))
    runs = materialize(_runs(items, window), "item-runs")
    lengths = runs.select(F.least(F.size("run"), F.lit(shingle)).alias("size")).distinct().collect()
    sizes = sorted(x["size"] for x in lengths) or [shingle]
    rarest = materialize(_rarest_shingles(texts, runs, shingle, sizes), "rarest-shingles")
    places = materialize(_occurrences(texts, rarest, window, sizes), "item-places")
    found = places.join(runs, "run").groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return (
        texts.select("doc", "n_words")
        .join(_merged(places), "doc", "left")
        .join(found, "doc", "left")
        .select(
            "doc.doc_id",
            "n_words",
            F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
            F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items"),
        )
    )
