"""Graph traversal over adjacency lists by pointer jumping (path doubling).

A breadth-first walk down a reporting line of depth D takes D Spark jobs. Pointer
jumping takes about log2(D): in round k every unresolved node holds the ancestors it
reaches in exactly 2^k links, and one self-join doubles that distance. Each round's
state is written to the shared checkpoint folder, which keeps the lineage flat and
lets a lost executor recompute only the current round. Tables with a row per node are
shuffled to each other and never broadcast (``merge`` hints): in file they look small for
long, and the rounds together would send many of them through the driver.

Operators:

``climb_to_roots``  nodes may have several parents (an id held by several rows). For
    every node it finds the fewest links to a root and the smallest root at that
    distance, and whether some upward path ends at a missing id. Nodes that never
    resolve sit on, or only lead into, cycles.
``follow_parents``  each node has at most one parent. It follows the chain to its top
    and reports the top, the number of links, and how the chain ended.
``tree_descendant_counts``  subtree sizes of a forest, with the 2^k-th ancestor tables.
``ancestors_or_self``  the ancestor chains of a few start nodes, from those tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlake.session import RoundTable, materialize


class _RoundStore:
    """Keeps each round's state as a parquet table in the shared checkpoint folder.

    Writing the state (rather than caching it) truncates the logical plan, which
    would otherwise double with every self-join round, and gives the next round's
    planner the state's real size. A lost executor costs at most one round. The
    round's progress counters are observed during the same write, so checking for
    convergence costs no extra job.
    """

    def __init__(self) -> None:
        self._table = RoundTable("graph-round")

    def keep(self, df: DataFrame) -> tuple[DataFrame, tuple[int, int, int]]:
        progress = Observation("graph-progress")
        observed = df.observe(
            progress,
            # each of the two findings only ever grows, so their sum stands still if both do
            F.sum(F.col("best").isNotNull().cast("long") + F.col("missing").cast("long")).alias(
                "found"
            ),
            F.sum(F.size("opens")).alias("open"),
            F.count(F.lit(1)).alias("ids"),
        )
        kept = self._table.keep(observed)
        row = progress.get
        return kept, (int(row["found"] or 0), int(row["open"] or 0), int(row["ids"] or 0))


def _written(df: DataFrame) -> DataFrame:
    return materialize(df, "graph-round")


def _rounds_for(count: int) -> int:
    """Rounds after which every acyclic path of at most ``count`` nodes is resolved."""
    return max(1, math.ceil(math.log2(max(count, 2)))) + 2


def climb_to_roots(ids: DataFrame, links: DataFrame, roots: DataFrame):
    """Resolve every id's distance to the nearest root.

    ``ids``: column ``node`` (distinct). ``links``: columns ``node``, ``parent``
    (distinct, parent not null). ``roots``: column ``node`` (ids with a root row).

    Returns ``(reached, missing)``: ``reached`` has ``node, dist, root`` (fewest links,
    then smallest root); ``missing`` has ``node`` for ids with some upward path that
    ends at an id absent from ``ids``.

    The state holds one row per id: ``best`` (nearest root found so far, as
    ``struct<dist, root>``), ``missing`` (an upward path ends at a missing id) and
    ``opens`` (the ids reached in exactly ``step`` links, kept only while ``best`` is
    NULL). A round joins every open id to the state of the id it points at, then
    regroups by id: two shuffles for the join and one for the regrouping.
    """
    store = _RoundStore()
    known = ids.select(F.col("node").alias("parent"), F.lit(True).alias("__known")).hint("merge")
    typed = links.join(known, "parent", "left")
    no_best = F.lit(None).cast("struct<dist:bigint,root:bigint>")
    seeds = roots.select(
        "node",
        F.struct(F.lit(0).cast("bigint").alias("dist"), F.col("node").alias("root")).alias("best"),
        F.lit(False).alias("missing"),
        F.array().cast("array<bigint>").alias("opens"),
    ).unionByName(
        typed.select(
            "node",
            no_best.alias("best"),
            F.col("__known").isNull().alias("missing"),
            F.when(F.col("__known").isNotNull(), F.array("parent"))
            .otherwise(F.array().cast("array<bigint>"))
            .alias("opens"),
        )
    )
    state, (found, still_open, total) = store.keep(_regroup(seeds))
    step = 1
    rounds = 0
    max_rounds = _rounds_for(total)
    while still_open and rounds < max_rounds:
        # One round per written state: a round reads its input three times, so planning
        # two rounds together would recompute the first one.
        state, (now_found, still_open, _) = store.keep(_advance(state, step))
        step *= 2
        rounds += 1
        # Distances along a path are contiguous: if no node resolved (or learned of a
        # missing ancestor) just beyond the previous rounds' reach, none ever will, and
        # the remaining open ids only circle through cycles.
        if now_found == found:
            break
        found = now_found
    reached = state.filter(F.col("best").isNotNull()).select(
        "node", F.col("best.dist").alias("dist"), F.col("best.root").alias("root")
    )
    missing = state.filter(F.col("missing")).select("node")
    return reached, missing


def _advance(state: DataFrame, step: int) -> DataFrame:
    """One doubling round: every open id takes over the state of the id it points at,
    which lies exactly ``step`` links up."""
    pointing = state.select("node", F.explode("opens").alias("anc"))
    target = state.select(
        F.col("node").alias("anc"),
        F.col("best").alias("t_best"),
        F.col("missing").alias("t_missing"),
        F.col("opens").alias("t_opens"),
    )
    hop = pointing.join(target.hint("merge"), "anc").select(
        "node",
        F.when(
            F.col("t_best").isNotNull(),
            F.struct(
                (F.col("t_best.dist") + F.lit(step)).alias("dist"),
                F.col("t_best.root").alias("root"),
            ),
        ).alias("best"),
        F.col("t_missing").alias("missing"),
        F.col("t_opens").alias("opens"),
    )
    kept = state.select("node", "best", "missing", F.array().cast("array<bigint>").alias("opens"))
    return _regroup(kept.unionByName(hop))


def _regroup(rows: DataFrame) -> DataFrame:
    """One row per id: nearest root, any missing ancestor, and the distinct open ids
    (dropped once a root is known)."""
    grouped = rows.groupBy("node").agg(
        F.min("best").alias("best"),
        F.max("missing").alias("missing"),
        F.array_distinct(F.flatten(F.collect_list("opens"))).alias("opens"),
    )
    return grouped.select(
        "node",
        "best",
        "missing",
        F.when(F.col("best").isNull(), F.col("opens"))
        .otherwise(F.array().cast("array<bigint>"))
        .alias("opens"),
    )


def follow_parents(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Follow single-parent links from every node to the top of its chain.

    ``nodes``: column ``node`` (distinct). ``links``: ``node, parent`` (distinct,
    parent not null). Returns ``node, top, dist, status`` where status is ``root``
    (the top has no parent link), ``absent`` (the top's parent is not a node),
    ``ambiguous`` (a node on the way has several parents) or NULL with NULL top and
    dist (a cycle is reached).
    """
    parents = links.groupBy("node").agg(
        F.count(F.lit(1)).alias("__n"), F.min("parent").alias("parent")
    )
    known = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("__known"))
    # Most nodes have no parent; they stay out of the join on it, where they would all meet.
    tops = nodes.join(parents, "node", "left_anti").select("node", F.lit("root").alias("status"))
    start = nodes.join(parents, "node").join(known, "parent", "left")
    status = (
        F.when(F.col("__n") > 1, F.lit("ambiguous"))
        .when(F.col("__known").isNull(), F.lit("absent"))
    )
    state = start.select(
        "node",
        F.when(status.isNull(), F.col("parent")).otherwise(F.col("node")).alias("anc"),
        F.when(status.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        status.alias("status"),
    ).unionByName(tops.select("node", F.col("node").alias("anc"), F.lit(0).alias("dist"), "status"))
    table = RoundTable("chain-round")
    state, (resolved_count, open_count, total) = _keep_chain_state(table, state)
    rounds = 0
    while open_count and rounds < _rounds_for(total):
        state, (now_resolved, open_count, _) = _keep_chain_state(table, _jump(state))
        rounds += 1
        # Chain lengths are contiguous along a chain: rounds that resolve nothing leave
        # only nodes whose chain runs into a cycle.
        if now_resolved == resolved_count:
            break
        resolved_count = now_resolved
    resolved = F.col("status").isNotNull() & (F.col("status") != "ambiguous")
    return state.select(
        "node",
        F.when(resolved, F.col("anc")).alias("top"),
        F.when(resolved, F.col("dist")).alias("dist"),
        F.when(resolved, F.col("status")).alias("status"),
    )


def _jump(state: DataFrame) -> DataFrame:
    """Every open node takes over the pointer, distance and status of the node it
    points at."""
    hop = state.select(
        F.col("node").alias("__h_node"),
        F.col("anc").alias("__h_anc"),
        F.col("dist").alias("__h_dist"),
        F.col("status").alias("__h_status"),
    )
    advanced = (
        state.filter(F.col("status").isNull())
        .join(hop, F.col("anc") == F.col("__h_node"))
        .select(
            "node",
            F.col("__h_anc").alias("anc"),
            (F.col("dist") + F.col("__h_dist")).alias("dist"),
            F.col("__h_status").alias("status"),
        )
    )
    return state.filter(F.col("status").isNotNull()).unionByName(advanced)


def _keep_chain_state(table: RoundTable, df: DataFrame) -> tuple[DataFrame, tuple[int, int, int]]:
    progress = Observation("chain-progress")
    observed = df.observe(
        progress,
        F.sum(F.col("status").isNotNull().cast("long")).alias("resolved"),
        F.sum(F.col("status").isNull().cast("long")).alias("open"),
        F.count(F.lit(1)).alias("nodes"),
    )
    kept = table.keep(observed)
    row = progress.get
    return kept, (int(row["resolved"] or 0), int(row["open"] or 0), int(row["nodes"] or 0))


def tree_descendant_counts(parent_of: DataFrame, max_depth: int) -> tuple[DataFrame, list[DataFrame]]:
    """Number of descendants of every node of a forest, by doubling.

    ``parent_of``: ``node, parent`` with one row per non-root node. With ``A_k(z)`` the
    2^k-th ancestor of z and ``D_k(x)`` the descendants of x at distance 1..2^k:
    ``D_{k+1}(x) = D_k(x) + sum of D_k(z) over z with A_k(z) = x``.

    Each doubling writes one table holding its jump rows (z, A_k(z)) and the counts;
    a doubling reads its input several times, so it is never planned together with
    the next one. Returns ``(counts, jumps)``:
    ``counts`` has ``node, below`` for nodes with at least one descendant; ``jumps[k]``
    has ``node, anc`` = (z, A_k(z)).
    """
    jump = parent_of.select("node", F.col("parent").alias("anc"))
    below = jump.groupBy(F.col("anc").alias("node")).agg(F.count(F.lit(1)).alias("below"))
    state = _written(_level([(jump, 0)], below))
    jumps = [_jumps_at(state, 0)]
    level, span = 0, 1
    while span < max_depth:
        jump, below = _jumps_at(state, level), _counts_in(state)
        jump, below = _double(jump, below)
        level, span = level + 1, span * 2
        planned = [(jump, level)]
        state = _written(_level(planned, below))
        jumps.extend(_jumps_at(state, lvl) for _, lvl in planned)
    return _counts_in(state), jumps


def _double(jump: DataFrame, below: DataFrame) -> tuple[DataFrame, DataFrame]:
    carried = jump.join(below.hint("merge"), "node").groupBy(F.col("anc").alias("node")).agg(
        F.sum("below").alias("extra")
    )
    below = below.join(carried, "node", "full").select(
        "node",
        (F.coalesce(F.col("below"), F.lit(0)) + F.coalesce(F.col("extra"), F.lit(0))).alias("below"),
    )
    jump = (
        jump.alias("a")
        .join(jump.alias("b").hint("merge"), F.col("a.anc") == F.col("b.node"))
        .select(F.col("a.node").alias("node"), F.col("b.anc").alias("anc"))
    )
    return jump, below


def _jumps_at(state: DataFrame, level: int) -> DataFrame:
    return state.filter((F.col("kind") == "jump") & (F.col("level") == level)).select("node", "anc")


def _counts_in(state: DataFrame) -> DataFrame:
    return state.filter(F.col("kind") == "below").select("node", F.col("n").alias("below"))


def _level(jumps: list[tuple[DataFrame, int]], below: DataFrame) -> DataFrame:
    null_long = F.lit(None).cast("bigint")
    table = below.select(
        "node", F.lit("below").alias("kind"), F.lit(None).cast("int").alias("level"),
        null_long.alias("anc"), F.col("below").cast("bigint").alias("n"),
    )
    for jump, level in jumps:
        table = table.unionByName(
            jump.select("node", F.lit("jump").alias("kind"), F.lit(level).alias("level"),
                        "anc", null_long.alias("n"))
        )
    return table


def ancestors_or_self(starts: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """All (start, ancestor-or-self) pairs for a small set of ``starts`` (column ``node``,
    distinct), using the jump tables of ``tree_descendant_counts``.

    Every distance is a sum of different powers of two, so taking or leaving out each jump
    in turn gives every ancestor once. A pair is read once per level: all levels run as one
    plan, with nothing written between them.
    """
    pairs = starts.select(F.col("node").alias("start"), F.col("node").alias("anc"))
    for jump in jumps:
        higher = jump.select(F.col("node").alias("anc"), F.col("anc").alias("__up")).hint("merge")
        reached = F.explode(F.array_compact(F.array("anc", "__up")))
        pairs = pairs.join(higher, "anc", "left").select("start", reached.alias("anc"))
    return pairs
