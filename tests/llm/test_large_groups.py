"""Near duplicates in groups that are larger than what one task compares."""

import random

from pyspark.sql import functions as F

from ledgerlake.llm import near_text


def test_groups_of_many_tiles_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_text, "SKETCH_TILE", 8)
    monkeypatch.setattr(near_text, "TEXT_TILE", 4)
    draw = random.Random(5)
    texts = {}
    for family in range(3):
        base = [f"f{family}w{k}" for k in range(120)]
        for edits in [0, 1, 1, 2, 2, 3] * 5:  # up to three changed words: 71 to 100 of 116 shingles in common
            words = list(base)
            for _ in range(edits):
                words[draw.randrange(120)] = f"new{draw.randrange(10**6)}"
            texts[len(texts)] = " ".join(words)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(116)} for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_text.near_duplicates(docs).collect()}
    assert got == group and 3 < len(set(group.values())) < len(group)


def test_copies_grow_in_proportion_to_a_linked_group(spark):
    n, tile = 20_000, 256
    members = spark.range(n).select(
        F.col("id").alias("rep"), F.lit(7).alias("crowd"), F.lit(n).alias("members_in_group")
    )
    mixed = near_text.mixed_tiles(members, tile)
    assert mixed.count() == near_text.MIXES * n
    assert mixed.groupBy("tile").count().agg(F.max("count")).first()[0] < 2 * tile

    linked = spark.range(1, n).select("id", F.lit(0).cast("bigint").alias("component"))
    assert near_text.open_tiles(members, tile, linked).isEmpty()
    most = linked.where("id % 200 > 0")  # 99 members are left over
    rest = near_text.open_tiles(members, tile, most)
    assert rest.count() < 2 * n


def test_members_apart_meet_once(spark):
    members = spark.range(40).select(
        F.col("id").alias("rep"), (F.col("id") % 2).alias("crowd"), F.lit(20).alias("members_in_group")
    )
    linked = spark.range(2, 24, 2).select("id", F.lit(0).cast("bigint").alias("component"))
    tiles = near_text.open_tiles(members, 4, linked).collect()
    met = set()
    for tile in {r.tile for r in tiles}:
        one, other = ([r.rep for r in tiles if r.tile == tile and r.side == side] for side in (False, True))
        pairs = [(a, b) for a in one for b in (other or one) if other or a < b]
        assert not met & {tuple(sorted(p)) for p in pairs}
        met |= {tuple(sorted(p)) for p in pairs}
    together = {i for i in range(0, 24, 2)}
    apart = {(a, b) for a in range(40) for b in range(a + 1, 40) if a % 2 == b % 2 and not {a, b} <= together}
    assert apart <= met and not any({a, b} <= together for a, b in met)
