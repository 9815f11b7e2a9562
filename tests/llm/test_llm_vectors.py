"""Vector operators against brute force on small made-up vectors, odd ones included."""

import numpy as np

from ledgerlake.llm import near_vectors, top_k

DDL = "id bigint, vector array<double>"


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_VECTORS", 100)
    monkeypatch.setattr(top_k, "LEAF_VECTORS", 8)
    points = np.random.default_rng(1).integers(-3, 4, (350, 5)).astype(float)
    rows = [(i, x) for i, x in enumerate(points.tolist())]
    vectors = spark.createDataFrame(rows, DDL)
    got = {}
    for r in top_k.top_k(vectors, vectors.where("id % 20 = 0"), 4).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    for q in range(0, 350, 20):
        scores = points @ points[q]
        best = sorted((i for i in range(350) if i != q), key=lambda i: (-scores[i], i))[:4]
        assert got[q] == {k + 1: (i, int(scores[i])) for k, i in enumerate(best)}
    assert top_k.top_k(vectors.where("id = 0"), vectors.where("id = 0"), 4).count() == 0


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE_VECTORS", 60)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    points = centres[rng.integers(0, 12, 200)] + rng.normal(size=(200, 8)) * 0.25
    points[150:160] = points[0]
    rows = [(i, x) for i, x in enumerate(points.tolist())]
    rows += [(900, None), (901, [0.0] * 8), (902, [1.0, None]), (903, [float("nan")] * 8), (904, []), (905, [1.0])]
    got = {r.id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows, DDL)).collect()}
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    reach = near.copy()
    for _ in range(8):
        reach = reach @ reach
    for i in range(200):
        assert (got[i].n_links, got[i].component_id) == (near[i].sum() - 1, int(np.argmax(reach[i])))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 906))


def test_near_vectors_are_shipped_once_per_part_not_per_tile(spark, monkeypatch):
    """Twice the tiles of made-up vectors must not meet in more pairs of parts."""
    monkeypatch.setattr(near_vectors, "LEAST_PARTS", 2)
    points = np.random.default_rng(3).normal(size=(300, 4))
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(1) - 1
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), DDL)
    compare = near_vectors._compare
    for tile in (40, 20):
        monkeypatch.setattr(near_vectors, "TILE_VECTORS", tile)
        pairs = spark.sparkContext.accumulator(0)

        def counted(*args, pairs=pairs):
            run = compare(*args)

            def counting(one, other):
                pairs.add(1)
                return run(one, other)

            return counting

        monkeypatch.setattr(near_vectors, "_compare", counted)
        got = {r.id: r.n_links for r in near_vectors.near_duplicates(vectors).collect()}
        assert got == dict(enumerate(links.tolist()))
        assert pairs.value == 3
