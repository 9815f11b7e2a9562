"""Near-duplicate vectors by products of tiles.

Cosines are computed in single precision first. The few that its rounding could put on either
side of the limit are computed again in double precision. Equal vectors are represented by one
of them. Tiles are dealt into a few large parts, and a pair of parts meets in one task, which
passes on numbers of links and just enough links to connect what it found. So a vector is
shipped once per part, not once per tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from ledgerlake.llm.components import component_labels, connected_components
from ledgerlake.llm.vectors import dealt, matrix, packed, usable
from ledgerlake.session import materialize

#: Cosine from which vectors are linked.
LEAST_COSINE = 0.9
#: Vectors of a tile, and rows and columns of a product that is held at once.
TILE_VECTORS, ROWS_AT_ONCE, COLUMNS_AT_ONCE = 4096, 512, 16384
#: A table has so many parts, for tasks to share the pairs of them, and more only where a part
#: would hold more components than a task should keep in memory.
LEAST_PARTS, PART_COMPONENTS = 8, 8 << 20

_TILE = "width int, tile bigint, ids binary, copies binary, vectors binary"


def _pack(kind: type):
    def run(tile: pa.Table) -> pa.Table:
        return pa.table(
            {
                "width": tile["width"][:1],
                "tile": tile["tile"][:1],
                "ids": packed(tile["id"].to_numpy(), np.int64),
                "copies": packed(tile["copies"].to_numpy(), np.int64),
                "vectors": packed(matrix(tile["vector"], len(tile)), kind),
            }
        )

    return run


def _joined(tiles: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in tiles[name]])


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # else squares could over- or underflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b``, both unit vectors, whose cosine is at least ``least``."""
    product = (a.astype(np.float32) @ b.astype(np.float32).T).ravel()
    # more than rounding the components, their products and the sums can add up to
    slack = np.float32((a.shape[1] + 4) * np.finfo(np.float32).eps)
    places = np.flatnonzero(product >= np.float32(least) - slack)
    left, right = np.divmod(places, len(b))
    near = product[places] >= np.float32(least) + slack
    unsure = np.flatnonzero(~near)
    for at in range(0, len(unsure), 65536):
        some = unsure[at : at + 65536]
        near[some] = np.einsum("ij,ij->i", a[left[some]], b[right[some]]) >= least
    return left[near], right[near]


def _compare(least: float, kind: type):
    def run(one: pa.Table, other: pa.Table) -> pa.Table:
        columns = {"id": [], "links": [], "root": []}
        if len(one) and len(other):
            same = one["part"][0] == other["part"][0]
            one, other = one.sort_by("tile"), other.sort_by("tile")
            width = one["width"][0].as_py()
            a, b = (unit_vectors(_joined(x, "vectors", kind).reshape(-1, width).astype(np.float64)) for x in (one, other))
            ids, copies = ([_joined(x, name, np.int64) for x in (one, other)] for name in ("ids", "copies"))
            names, place = np.unique(np.concatenate(ids), return_inverse=True)
            places = place[: len(a)], place[len(a) :]
            links, label = np.zeros(len(names), np.int64), np.arange(len(names))
            for first in range(0, len(a), ROWS_AT_ONCE):
                for start in range(first if same else 0, len(b), COLUMNS_AT_ONCE):
                    left, right = near_pairs(a[first : first + ROWS_AT_ONCE], b[start : start + COLUMNS_AT_ONCE], least)
                    left, right = left + first, right + start
                    if same:
                        left, right = left[left < right], right[left < right]
                    if not len(left):
                        continue
                    x, y = places[0][left], places[1][right]
                    np.add.at(links, x, copies[1][right])
                    np.add.at(links, y, copies[0][left])
                    known = np.flatnonzero(label != np.arange(len(names)))
                    label = component_labels(
                        len(names), np.concatenate([x, known]), np.concatenate([y, label[known]])
                    )
            linked = links > 0
            columns = {"id": names[linked], "links": links[linked], "root": names[label[linked]]}
        return pa.table({name: pa.array(x, pa.int64()) for name, x in columns.items()})

    return run


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Groups of near-duplicate vectors: id, n_links, component_id, kept.

    ``vectors`` has an ``id`` and a ``vector``. Two are linked if their cosine is at least
    ``least``; ``n_links`` counts a vector's links, ``component_id`` is the smallest id that it
    reaches over links, and ``kept`` marks that vector itself. Vectors that are null, empty or
    zero, or hold a null or a component that is not finite, have no link, and vectors of
    different lengths none with each other. Rows that repeat an id count as vectors of their own.
    """
    good = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    vectors = vectors.select("id", F.when(good, F.col("vector")).alias("vector"))
    equal = vectors.where("vector is not null").groupBy("vector")
    classes = materialize(
        equal.agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "vector-classes"
    )
    tiles, count = dealt(
        classes.select(F.col("rep").alias("id"), "copies", "vector", F.size("vector").alias("width")),
        "tile",
        TILE_VECTORS,
    )
    single = isinstance(vectors.schema["vector"].dataType.elementType, FloatType)
    kind = np.float32 if single else np.float64
    packs = materialize(tiles.groupBy("width", "tile").applyInArrow(_pack(kind), _TILE), "tiles")
    components = classes.agg(F.sum(F.size("vector").cast("bigint"))).first()[0] or 0
    parts = min(count, max(LEAST_PARTS, -(-components // PART_COMPONENTS)))
    packs = packs.withColumn("part", F.col("tile") % parts)
    # every part meets itself and each later one
    start, end = F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")
    one = packs.select("*", F.col("part").alias("low"), F.explode(F.sequence("part", end)).alias("high"))
    other = packs.select("*", F.explode(F.sequence(start, F.col("part"))).alias("low"), F.col("part").alias("high"))
    pair = ["width", "low", "high"]
    schema = "id bigint, links bigint, root bigint"
    found = materialize(
        one.groupBy(pair).cogroup(other.groupBy(pair)).applyInArrow(_compare(least, kind), schema), "links"
    )
    links = found.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root")).withColumnRenamed("id", "rep")
    judged = (
        classes.join(links, "rep", "left")
        .join(components, "rep", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "id")
    return vectors.join(judged, "vector", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )
