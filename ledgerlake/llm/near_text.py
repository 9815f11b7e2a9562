"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Each of its registers keeps the smallest of
exponentially distributed hashes of all shingles, on an exponential scale and truncated to 16
bits; the registers of a union are the larger ones of its parts, and two sets agree in a
register about as often as their similarity says. Documents that agree in a whole band of
registers are compared by a joint likelihood of similarity given both set sizes; groups of
likely duplicates are then verified on the full sets of shingles.

Copies of one set are represented by one document throughout. Large groups are dealt into small
tiles at random, which links most of their members; only members that are still apart then meet
all others. A tile passes on only enough links to connect what it found, so results grow with
the documents and never with the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.components import component_labels, connected_components
from ledgerlake.llm.text import limit_batches, mix, shingle_hashes, slices, utf8, word_hashes
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.session import materialize

#: Words of a shingle.
SHINGLE_WORDS = 5
#: Registers of one band, and the share of pairs at the least similarity that may differ in all.
BAND = 4
BAND_LOSS = 1e-5
#: Base and rate of the register scale.
BASE, RATE = 1.001, 20.0
#: Standard errors below the least similarity from which estimates are verified; fewer pairs
#: fall below that than differ in all bands.
ERRORS = 6
#: Members of a group that one tile compares, by sketches and by full sets.
SKETCH_TILE, TEXT_TILE = 1024, 256
#: Times that the members of a larger group are mixed, before those still apart are compared.
MIXES = 3


@dataclass(frozen=True)
class Limit:
    """The percentage of common shingles from which documents are linked, and what finding
    such pairs takes."""

    percent: int

    @property
    def bands(self) -> int:
        """Bands of a sketch: at the limit all of them differ for at most BAND_LOSS of pairs."""
        share = min(self.percent, 99) / 100  # equal sets agree in every band
        return math.ceil(math.log(BAND_LOSS) / math.log1p(-(share**BAND)))

    @property
    def registers(self) -> int:
        """Registers of a sketch."""
        return BAND * self.bands

    @property
    def least_estimate(self) -> float:
        """Estimated similarity from which pairs are verified."""
        share = self.percent / 100
        return share - ERRORS * math.sqrt(share * (1 - share) / self.registers)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text."""
    data, starts = utf8(texts)
    for i, j in slices(starts):
        words, bounds = word_hashes(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
        shingles, bounds = shingle_hashes(words, bounds, size)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(shingles[a:b])


def registers(shingles: np.ndarray, starts: np.ndarray, count: int = 64) -> np.ndarray:
    """``count`` registers of non-empty sets that stand in a row from ``starts`` on, a row for each."""
    out = np.empty((len(starts), count), np.uint16)
    seeds = mix(np.arange(2 * count, dtype=np.uint64))
    for k in range(count):
        hashes = shingles * (seeds[2 * k] | np.uint64(1))
        hashes += seeds[2 * k + 1]
        least = (np.minimum.reduceat(hashes, starts).astype(np.float64) + 0.5) / 2.0**64
        exponential = -np.log1p(-least) / RATE
        out[:, k] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535)
    return out


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from their registers and sizes.

    With shares u, v of the sizes and similarity J, a register is larger in the first set with
    probability u - vJ, in the second with v - uJ, and equal with J; the likelihood is greatest
    at a root of a quadratic equation.
    """
    above, below = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u
    half = (v * v * (equal + above) + u * u * (equal + below)) / 2
    product = u * v
    inner = np.sqrt(np.maximum(half * half - a.shape[1] * equal * product * product, 0))
    return (half - inner) / (a.shape[1] * product)


def _signatures(count: int) -> Callable[[pa.Array], pa.Array]:
    def run(texts: pa.Array) -> pa.Array:
        sizes, low, high, rows = [], [], [], []
        batch: list[np.ndarray] = []

        def flush() -> None:
            filled = [x for x in batch if len(x)]
            if filled:
                starts = np.cumsum([0, *map(len, filled[:-1])])
                rows.extend(x.tobytes() for x in registers(np.concatenate(filled), starts, count))
            batch.clear()

        kept = 0
        for shingles in shingle_sets(texts):
            sizes.append(len(shingles))
            low.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            high.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
            batch.append(shingles)
            kept += len(shingles)
            if kept > 100_000:
                flush()
                kept = 0
        flush()
        filled = iter(rows)
        sketches = [next(filled) if n else None for n in sizes]
        columns = [pa.array(x, pa.int64()) for x in (sizes, low, high)] + [pa.array(sketches, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "low", "high", "registers"])

    return run


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True)


def _tile_pairs(side: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs to compare in a tile: between its two sides, or within one."""
    one, other = np.flatnonzero(~side), np.flatnonzero(side)
    if len(other):
        return np.repeat(one, len(other)) + first, np.tile(other, len(one)) + first
    i, j = np.triu_indices(len(one), 1)
    return i + first, j + first


def _links(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Links that connect the same ids as the given pairs, at most one per id."""
    label = component_labels(len(ids), left, right)
    linked = np.flatnonzero(label != np.arange(len(ids)))
    return pa.table({"a": pa.array(ids[linked]), "b": pa.array(ids[label[linked]])})


def _compare_sketches(limit: Limit) -> Callable[[pa.Table], pa.Table]:
    def run(pack: pa.Table) -> pa.Table:
        pack = pack.sort_by("tile")
        ids, sizes = pack["rep"].to_numpy(), pack["n_shingles"].to_numpy()
        side, tiles = pack["side"].to_numpy(), pack["tile"].to_numpy()
        sketches = np.frombuffer(b"".join(pack["registers"].to_pylist()), np.uint16).reshape(-1, limit.registers)
        found, waiting, count = [], [], 0

        def judge() -> None:
            left, right = (np.concatenate(x) for x in zip(*waiting, strict=True))
            small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
            fits = 100 * small >= limit.percent * large
            left, right = left[fits], right[fits]
            for at in range(0, len(left), 100_000):
                a, b = left[at : at + 100_000], right[at : at + 100_000]
                likely = estimate_similarity(sketches[a], sketches[b], sizes[a], sizes[b]) >= limit.least_estimate
                found.append((a[likely], b[likely]))

        for first, last in _runs(tiles):
            waiting.append(_tile_pairs(side[first:last], first))
            count += len(waiting[-1][0])
            if count > 200_000:
                judge()
                waiting, count = [], 0
        if waiting:
            judge()
        left, right = (np.concatenate(x) for x in zip(*found, strict=True))
        # the same document may stand in several tiles of the pack
        distinct, place = np.unique(ids, return_inverse=True)
        return _links(distinct, place[left], place[right])

    return run


def _compare_texts(limit: Limit) -> Callable[[pa.Table], pa.Table]:
    def run(pack: pa.Table) -> pa.Table:
        pack = pack.sort_by("tile")
        ids, side, tiles = (pack[x].to_numpy() for x in ("rep", "side", "tile"))
        sets = list(shingle_sets(pack["text"]))
        sizes = np.array([len(x) for x in sets])
        left, right = [], []
        for first, last in _runs(tiles):
            members = np.arange(first, last)
            starts = np.cumsum(sizes[first:last]) - sizes[first:last]
            vocabulary, numbers = np.unique(np.concatenate(sets[first:last]), return_inverse=True)
            here = np.zeros(len(vocabulary), np.int32)
            two_sided = side[first:last].any()
            for k in range(last - first - 1 if not two_sided else last - first):
                if two_sided and side[first + k]:
                    continue
                own = numbers[starts[k] : starts[k] + sizes[first + k]]
                here[own] = 1
                common = np.add.reduceat(here[numbers], starts)
                here[own] = 0
                near = 100 * common >= limit.percent * (sizes[first + k] + sizes[first:last] - common)
                near &= side[first:last] if two_sided else members > first + k
                right.append(members[near])
                left.append(np.full(len(right[-1]), first + k))
        distinct, place = np.unique(ids, return_inverse=True)
        pairs = (np.concatenate([np.empty(0, np.int64), *x]) for x in (left, right))
        return _links(distinct, *(place[x] for x in pairs))

    return run


def mixed_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Deal the members of groups at random into tiles of about ``tile_size``, ``MIXES`` times:
    rep, side, tile. Rows grow in proportion to the members."""
    tiles = F.ceil(F.col("members_in_group") / tile_size)
    number = F.pmod(F.xxhash64("rep", "mix"), tiles)
    return members.withColumn("mix", F.explode(F.sequence(F.lit(1), F.lit(MIXES)))).select(
        "rep", F.lit(False).alias("side"), F.xxhash64("crowd", "mix", number).alias("tile")
    )


def open_tiles(members: DataFrame, tile_size: int, linked: DataFrame) -> DataFrame:
    """Tiles in which all pairs of a group meet that ``linked`` (id, component) leaves apart:
    rep, side, tile.

    A group is cut into parts. Members that are linked to more than ``tile_size`` others have
    parts of their own, which need not meet; every two other parts meet in one tile, where
    ``side`` tells them apart. A group whose members are all linked has no tile, and one with
    few members left over takes rows in proportion to its size.
    """
    pieces = members.join(linked.withColumnRenamed("id", "rep"), "rep", "left").select(
        "crowd", "rep", F.coalesce("component", "rep").alias("piece")
    )
    large = F.col("n") > tile_size
    sizes = (
        pieces.groupBy("crowd", "piece")
        .agg(F.count("*").alias("n"))
        .select("crowd", "piece", "n", large.alias("large"), F.when(large, F.col("piece")).otherwise(0).alias("block"))
    )
    blocks = sizes.groupBy("crowd", "large", "block").agg(F.ceil(F.sum("n") / tile_size).alias("parts"))
    before = Window.partitionBy("crowd").orderBy("large", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "*",
        F.coalesce(F.sum("parts").over(before), F.lit(0)).alias("first"),
        F.sum("parts").over(Window.partitionBy("crowd")).alias("total"),
    )
    own, other = F.col("own"), F.col("other")
    apart = ~F.col("large") | (other < F.col("first")) | (other >= F.col("first") + F.col("parts"))
    return (
        pieces.join(sizes.drop("n").join(blocks, ["crowd", "large", "block"]), ["crowd", "piece"])
        .withColumn("own", F.col("first") + F.pmod(F.xxhash64("rep", F.lit("part")), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1)))
        .where(apart)
        .select(
            "rep", (own > other).alias("side"), F.xxhash64("crowd", F.least(own, other), F.greatest(own, other)).alias("tile")
        )
    )


def _linked_members(
    members: DataFrame,
    tile_size: int,
    per_pack: int,
    fetch: Callable[[DataFrame], DataFrame],
    compare: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Connected components of the links that ``compare`` finds within groups.

    ``members`` holds rep, crowd (its group) and members_in_group; ``fetch`` joins what is compared to
    their tiles. Whole tiles are dealt into packs of about ``per_pack`` rows for one task each.
    Groups of more than ``tile_size`` members are first compared in random tiles, which links
    most of what belongs together, and then wherever members are still apart.
    """

    def links(tiles: DataFrame) -> DataFrame:
        tiles = materialize(tiles, "tiles")
        packs = max(1, -(-tiles.count() // per_pack))
        packed = fetch(tiles.withColumn("pack", F.pmod("tile", F.lit(packs))))
        return packed.groupBy("pack").applyInArrow(compare, "a bigint, b bigint")

    crowded = F.col("members_in_group") > tile_size
    tiles = members.where(~crowded).select("rep", F.lit(False).alias("side"), F.xxhash64("crowd").alias("tile"))
    if members.where(crowded).isEmpty():
        return connected_components(links(tiles))
    large = members.where(crowded)
    mixed = connected_components(links(mixed_tiles(large, tile_size)))
    rest = links(tiles.union(open_tiles(large, tile_size, mixed)))
    return connected_components(rest.union(mixed.select("id", "component")))


def near_duplicates(docs: DataFrame, least_percent: int = 85) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, kept.

    Documents are linked from ``least_percent`` common shingles on, words being separated by white space
    and A-Z lower-cased; ``component_id`` is the smallest doc_id that a document reaches over
    links, and ``kept`` marks that document itself. Fewer than five words make one shingle; a
    null or empty text or one without words has no shingle and no link. Rows that repeat a
    doc_id are reported each, with the group of one of them.
    """
    limit_batches(docs.sparkSession)
    limit = Limit(least_percent)
    columns = "struct<n_shingles: bigint, low: bigint, high: bigint, registers: binary>"
    signature = F.arrow_udf(_signatures(limit.registers), columns).asNondeterministic()
    sketched = materialize(
        docs.select("doc_id", signature("text").alias("x")).select("doc_id", "x.*"), "sketches"
    )
    key = ["n_shingles", "low", "high"]
    classes = materialize(
        sketched.where("n_shingles > 0")
        .groupBy(*key)
        .agg(F.min("doc_id").alias("rep"), F.min_by("registers", "doc_id").alias("registers")),
        "classes",
    )
    width = 2 * BAND
    bands = [
        F.xxhash64(F.lit(k), F.substring("registers", k * width + 1, width))
        for k in range(limit.bands)
    ]
    buckets = classes.select(
        "rep", F.xxhash64("rep", "low", "high").alias("member"), F.explode(F.array(*bands)).alias("bucket")
    )
    # near duplicates meet in most of their bands; buckets of the same members count once
    crowded = (
        buckets.groupBy("bucket")
        .agg(F.count("*").alias("members_in_group"), F.bit_xor("member").alias("members"))
        .where("members_in_group > 1")
        .groupBy("members_in_group", "members")
        .agg(F.min("bucket").alias("bucket"))
        .drop("members")
    )
    members = materialize(buckets.drop("member").join(crowded, "bucket"), "buckets")
    sketches = classes.select("rep", "n_shingles", "registers")
    likely = _linked_members(
        members.withColumnRenamed("bucket", "crowd"),
        SKETCH_TILE,
        8192,
        lambda tiles: tiles.join(sketches, "rep"),
        _compare_sketches(limit),
    )

    roots = likely.select(F.col("component").alias("rep"), "component").distinct()
    groups = likely.withColumnRenamed("id", "rep").union(roots)
    sizes = groups.groupBy("component").agg(F.count("*").alias("members_in_group"))
    groups = materialize(groups.join(sizes, "component"), "groups")
    texts = docs.select(F.col("doc_id").alias("rep"), "text")
    linked = _linked_members(
        groups.withColumnRenamed("component", "crowd"),
        TEXT_TILE,
        1024,
        lambda tiles: texts.join(broadcast_if_small(tiles), "rep"),
        _compare_texts(limit),
    )

    component = classes.join(linked.withColumnRenamed("id", "rep"), "rep", "left").select(
        *key, F.coalesce("component", "rep").alias("component_id")
    )
    component_id = F.coalesce("component_id", "doc_id")
    return sketched.join(component, key, "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )
