"""How quality filters act together: what each removes, depending on those before it.

Every document is reduced to the combination of filters that it fails. A few dozen counted
combinations per source then answer for every order in which the filters could run, so the
texts are read once whatever the number of orders.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def failures(text: Column) -> dict[str, Column]:
    """Whether a text fails: A too few words, B too many repeated words, C too many capitals,
    D symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, _UPPER, ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def _later_copies(texts: DataFrame) -> DataFrame:
    """Documents whose text a smaller doc_id has, too. Texts are reduced to their smallest
    doc_id before the join, so a text with many copies meets one row."""
    first = (
        texts.groupBy(F.col("hash").alias("same_hash"), F.col("text").alias("same_text"))
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    same = (F.col("hash") == F.col("same_hash")) & (F.col("text") == F.col("same_text"))
    return texts.join(first, same & (F.col("first_id") < F.col("doc_id")), "left_semi")


def failed_combinations(
    docs: DataFrame, labels: DataFrame, checks: Callable[[Column], dict[str, Column]] = failures
) -> DataFrame:
    """Number of documents per part (source), combination of failed filters and label: part,
    failed (bit 0 for the first check, and so on; the last bit for copies), good, toxic, n."""
    text = F.coalesce("text", F.lit(""))
    part = F.coalesce("source", F.lit("")).alias("part")
    texts = docs.select("doc_id", part, text.alias("text"), F.xxhash64(text).alias("hash"))
    tests = checks(F.col("text")).values()
    bits = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(tests)), F.lit(0))
    key = ["doc_id", "part", "hash"]
    failed = texts.select(*key, bits.alias("failed"), F.lit(1).alias("n")).unionByName(
        _later_copies(texts).select(*key, F.lit(1 << len(tests)).alias("failed"), F.lit(0).alias("n"))
    )
    marked = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return (
        failed.groupBy(*key)
        .agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
        .join(marked.where("good or toxic"), "doc_id", "left")
        .groupBy(
            "part",
            "failed",
            F.coalesce("good", F.lit(False)).alias("good"),
            F.coalesce("toxic", F.lit(False)).alias("toxic"),
        )
        .agg(F.sum("n").alias("n"))
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    checks: Callable[[Column], dict[str, Column]] = failures,
    copies: str = "E",
) -> DataFrame:
    """What every filter removes in every order of the filters, per part of the documents.

    ``docs`` has doc_id, text and source; ``labels`` doc_id, quality and toxic. The filters are
    those of ``checks`` and one, named ``copies``, for texts that a smaller doc_id has, too.
    One row per part, filter_order and step, zeros included: kept, removed, redundant (failing
    this filter, but removed earlier), unique_fails (failing no other filter), good_lost,
    toxic_lost, shapley (removed by this filter, over all orders).

    A null text is empty; a null source is the part ''. Every row counts, repeated ones as
    well, and a row without doc_id is no copy of another. A table without rows has no parts.
    """
    spark = docs.sparkSession
    names = [*checks(F.lit("")), copies]
    bit = {name: 1 << k for k, name in enumerate(names)}
    orders = [
        ("".join(order), step + 1, sum(bit[x] for x in order[:step]), bit[order[step]])
        for order in permutations(names)
        for step in range(len(names))
    ]
    steps = spark.createDataFrame(orders, "filter_order string, step int, earlier int, own int")
    # one row per combination, filter, and set of filters that may run before it
    own = F.explode(F.array(*(F.lit(x) for x in bit.values())))
    earlier = F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1)))
    situations = (
        failed_combinations(docs, labels, checks)
        .select("*", own.alias("own"))
        .select("*", earlier.alias("earlier"))
        .where(F.col("earlier").bitwiseAND(F.col("own")) == 0)
    )
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    reached = F.col("failed").bitwiseAND(F.col("earlier")) == 0
    first_in = F.lit(len(orders) // len(names)) / F.greatest(F.bit_count("failed"), F.lit(1))

    n = F.col("n")

    def count(which: Column, value: Column = n) -> Column:
        return F.coalesce(F.sum(F.when(which, value)), F.lit(0)).cast("bigint")

    return (
        situations.groupBy("part", "own", "earlier")
        .agg(
            count(~fails & reached).alias("kept"),
            count(fails & reached).alias("removed"),
            count(fails & ~reached).alias("redundant"),
            count(F.col("failed") == F.col("own")).alias("unique_fails"),
            count(fails & reached & F.col("good")).alias("good_lost"),
            count(fails & reached & F.col("toxic")).alias("toxic_lost"),
            count(fails, n * first_in).alias("shapley"),
        )
        .join(F.broadcast(steps), ["own", "earlier"])
        .drop("own", "earlier")
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                "good_lost", "toxic_lost", "shapley")
    )
