"""Org chart (``staff``): profile fields, department rollups and hierarchy traversal.

Reachability follows the contract of a recursive walk from the roots (rows with a NULL
manager) down the reporting links, but is computed bottom-up by pointer jumping
(``operators.graph``): about log2(depth) Spark rounds instead of one per level, with no
recursion limit. Every id is visited once however many paths reach it, so duplicate ids
and cycles cannot loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import json as js
from ledgerlake.operators.graph import (
    ancestors_or_self,
    climb_to_roots,
    tree_descendant_counts,
)
from ledgerlake.plans.orders import build_order_items
from ledgerlake.session import materialize
from ledgerlake.sources.tables import read_table


def build_employee_details(staff: DataFrame) -> DataFrame:
    doc = js.parse(F.col("employee_details"))
    return staff.select(
        "employee_id",
        "manager_id",
        "employee_name",
        js.string_at(doc, "$.department").alias("department"),
        js.whole_at(doc, "$.salary").alias("salary"),
        js.is_valid(F.col("employee_details")).alias("valid_json"),
    )


def employee_details_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department and salary read from each employee's details JSON."""
    return build_employee_details(read_table(spark, tables_dir, "staff"))


def department_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: names ordered by employee id, headcount and salary total."""
    fields = employee_details_fields(spark, tables_dir)
    grouped = fields.groupBy("department").agg(
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("employee_name").isNotNull(),
                    F.struct("employee_id", "employee_name"),
                )
            )
        ).alias("__names"),
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("salary").alias("salary_total"),
    )
    return grouped.select(
        "department",
        F.array_join(F.transform("__names", lambda e: e["employee_name"]), ", ").alias(
            "employee_names"
        ),
        "employee_count",
        "salary_total",
    )


def _graph(staff: DataFrame):
    ids = staff.select(F.col("employee_id").alias("node")).distinct()
    links = (
        staff.filter(F.col("manager_id").isNotNull())
        .select(F.col("employee_id").alias("node"), F.col("manager_id").alias("parent"))
        .distinct()
    )
    roots = staff.filter(F.col("manager_id").isNull()).select(
        F.col("employee_id").alias("node")
    ).distinct()
    return climb_to_roots(ids, links, roots)


def _reached_rows(staff: DataFrame, reached: DataFrame) -> DataFrame:
    """Staff rows with a NULL manager or a reached manager."""
    reached_managers = reached.select(F.col("node").alias("manager_id"), F.lit(True).alias("__r"))
    flagged = staff.join(reached_managers.hint("merge"), "manager_id", "left")
    return flagged.filter(F.col("manager_id").isNull() | F.col("__r").isNotNull()).drop("__r")


def employee_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every org-chart row reachable from a root by following reports downward."""
    staff = read_table(spark, tables_dir, "staff").select(
        "employee_id", "manager_id", "employee_name"
    )
    reached, _ = _graph(staff)
    return _reached_rows(staff, reached).select("employee_id", "manager_id", "employee_name")


def employee_hierarchy_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reachable employee's fewest links from a root, and that root."""
    staff = read_table(spark, tables_dir, "staff").select("employee_id", "manager_id")
    reached, _ = _graph(staff)
    return reached.select(
        F.col("node").alias("employee_id"),
        F.col("dist").cast("int").alias("depth"),
        F.col("root").alias("root_id"),
    )


def unreachable_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows no root reaches: 'orphan' when an upward path ends at a missing manager,
    otherwise 'cycle'."""
    staff = read_table(spark, tables_dir, "staff").select("employee_id", "manager_id")
    reached, missing = _graph(staff)
    reached_managers = reached.select(F.col("node").alias("manager_id"), F.lit(True).alias("__r"))
    ids = staff.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("__id")).distinct()
    lost = missing.select(F.col("node").alias("manager_id"), F.lit(True).alias("__m"))
    rows = (
        staff.filter(F.col("manager_id").isNotNull())
        .join(reached_managers, "manager_id", "left")
        .filter(F.col("__r").isNull())
        .join(ids, "manager_id", "left")
        .join(lost, "manager_id", "left")
    )
    reason = F.when(F.col("__id").isNull() | F.col("__m").isNotNull(), F.lit("orphan")).otherwise(
        F.lit("cycle")
    )
    return rows.select("employee_id", "manager_id", reason.alias("reason"))


def subtree_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reachable id: distinct reachable ids below it, and its direct reports.

    The reached rows form a forest (each id's shortest-path parent) plus extra links
    where an id is held by several rows. Forest subtree sizes come from
    ``tree_descendant_counts`` in about log2(depth) rounds. Only ids above the manager
    of an extra link can reach more than their forest subtree; for those the exact set
    below is a union of forest subtrees (``_headcount_with_extra_links``).
    """
    staff = read_table(spark, tables_dir, "staff").select("employee_id", "manager_id")
    reached, _ = _graph(staff)
    rows = _reached_rows(staff, reached).filter(F.col("manager_id").isNotNull())
    # As large as the staff, like all tables per node here: shuffled, never broadcast.
    depth = reached.select("node", "dist")

    # Shortest-path parent of each non-root id: a reached manager one level up.
    of_employee = depth.select(F.col("node").alias("employee_id"), F.col("dist").alias("e_dist"))
    of_manager = depth.select(F.col("node").alias("manager_id"), F.col("dist").alias("m_dist"))
    with_depth = rows.join(of_employee.hint("merge"), "employee_id").join(of_manager.hint("merge"), "manager_id")
    tree_edges = (
        with_depth.filter((F.col("e_dist") > 0) & (F.col("m_dist") == F.col("e_dist") - 1))
        .groupBy("employee_id")
        .agg(F.min("manager_id").alias("parent"))
        .select(F.col("employee_id").alias("node"), "parent")
        .transform(materialize)
    )
    extra = (
        with_depth.join(
            tree_edges.select(
                F.col("node").alias("employee_id"), F.col("parent").alias("manager_id"), F.lit(True).alias("__t")
            ).hint("merge"),
            ["employee_id", "manager_id"],
            "left",
        )
        .filter(F.col("__t").isNull() & (F.col("employee_id") != F.col("manager_id")))
        .select(F.col("manager_id").alias("p"), F.col("employee_id").alias("c"))
        .distinct()
        .transform(materialize)
    )
    max_depth = reached.agg(F.max("dist")).first()[0] or 0
    below, jumps = tree_descendant_counts(tree_edges, max(max_depth, 1))
    size = reached.select("node").join(below.hint("merge"), "node", "left").select(
        "node", (F.coalesce(F.col("below"), F.lit(0)) + 1).alias("size")
    )
    counts = _headcount_with_extra_links(extra, jumps, depth, size)
    direct = (
        rows.filter(F.col("employee_id") != F.col("manager_id"))
        .select(F.col("manager_id").alias("node"), "employee_id")
        .distinct()
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    return (
        reached.select("node")
        .join(direct.hint("merge"), "node", "left")
        .join(counts.hint("merge"), "node", "left")
        .select(
            F.col("node").alias("employee_id"),
            F.coalesce(F.col("direct_reports"), F.lit(0)).cast("bigint").alias("direct_reports"),
            F.col("headcount").cast("bigint").alias("headcount"),
        )
    )


def employee_order_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee paired with every order item, nested per employee.

    The pairing is employees x items: materialising it (a cross join, or arrays of all
    items repeated for every employee) grows with the product of both tables. The job
    instead keeps one row per employee with the employee object and the rollup of the
    item set every employee is paired with, computed once as a distributed aggregate
    (how many items, how many distinct products, the price total). The per-item objects
    stay in ``order_items``; nesting them under every employee would copy the whole item
    table once per employee.
    """
    staff = read_table(spark, tables_dir, "staff")
    items = build_order_items(read_table(spark, tables_dir, "order_documents"))
    totals = items.agg(
        F.count(F.lit(1)).alias("item_count"),
        F.countDistinct("product").alias("product_count"),
        F.sum("price").alias("price_total"),
    ).first()
    details = js.parse(F.col("employee_details"))
    employee = F.to_json(
        F.struct(
            details.alias("details"),
            F.col("employee_id").alias("id"),
            F.col("employee_name").alias("name"),
        )
    )
    return staff.select(
        F.col("employee_id").cast("string").alias("employee_id_str"),
        "employee_name",
        employee.alias("employee_object"),
        F.lit(totals["item_count"]).cast("bigint").alias("paired_items"),
        F.lit(totals["product_count"]).cast("bigint").alias("paired_products"),
        F.lit(totals["price_total"]).cast("decimal(38,0)").alias("paired_price_total"),
    )


def _headcount_with_extra_links(
    extra: DataFrame, jumps: list[DataFrame], depth: DataFrame, size: DataFrame
) -> DataFrame:
    """Exact distinct-descendant counts (``node, headcount``) given forest subtree sizes
    ``size`` (node, size including itself) and the extra links ``extra`` (p -> c).

    Following forest links from x until the first extra link e = (p -> c) shows that
    the ids x reaches, with x, are x's subtree united with R_e for every e whose p lies
    in x's subtree, where R_e is c's subtree together with R_f for every f whose p lies
    in R_e. So the set is a union of forest subtrees rooted at x and at the closed set
    Z(x) of extra-link children; forest subtrees are nested or disjoint, so its size is
    the sum of the sizes of the roots that no other root of the union lies below.
    Only ids on the forest path above some p are affected; the work is proportional to
    the number of extra links times the depth.
    """
    starts = (
        extra.select(F.col("p").alias("node"))
        .unionByName(extra.select(F.col("c").alias("node")))
        .distinct()
    )
    chains = ancestors_or_self(starts, jumps).transform(materialize)
    # (x, p, c): x on the forest path from p upward, so e = (p, c) counts for x.
    affected = extra.join(chains.withColumnRenamed("start", "p"), "p").select(
        F.col("anc").alias("x"), "p", "c"
    )
    # e -> f when f's manager lies in c_e's subtree (c_e on the path above p_f).
    link = (
        extra.alias("e")
        .join(chains.alias("ch"), F.col("ch.anc") == F.col("e.c"))
        .join(extra.alias("f"), F.col("f.p") == F.col("ch.start"))
        .select(F.col("e.p").alias("p"), F.col("e.c").alias("c"), F.col("f.c").alias("z"))
    )
    closure = extra.select("p", "c", F.col("c").alias("z")).unionByName(link).distinct()
    closure = materialize(closure, "extra-links")
    before = closure.count()
    while True:
        grown = (
            closure.alias("a")
            .join(closure.alias("b"), F.col("a.z") == F.col("b.c"))
            .select(F.col("a.p").alias("p"), F.col("a.c").alias("c"), F.col("b.z").alias("z"))
        )
        closure = materialize(closure.unionByName(grown).distinct(), "extra-links")
        after = closure.count()
        if after == before:
            break
        before = after
    reach = affected.join(closure, ["p", "c"]).select("x", "z").distinct()
    elements = reach.unionByName(affected.select("x", F.col("x").alias("z"))).distinct()

    # Forest ancestors-or-self of every element: chains for extra-link children, and
    # for x the part of a p's chain at or above x.
    x_paths = (
        affected.groupBy("x").agg(F.min("p").alias("p"))
        .join(chains.withColumnRenamed("start", "p"), "p")
        .join(depth.select(F.col("node").alias("x"), F.col("dist").alias("dx")).hint("merge"), "x")
        .join(depth.select(F.col("node").alias("anc"), F.col("dist").alias("da")).hint("merge"), "anc")
        .filter(F.col("da") <= F.col("dx"))
        .select(F.col("x").alias("node"), "anc")
    )
    ancestors = chains.select(F.col("start").alias("node"), "anc").unionByName(x_paths).distinct()
    dominated = (
        elements.join(ancestors.withColumnRenamed("node", "z"), "z")
        .filter(F.col("anc") != F.col("z"))
        .join(elements.select("x", F.col("z").alias("anc")), ["x", "anc"], "left_semi")
        .select("x", "z")
        .distinct()
    )
    union_size = (
        elements.join(dominated, ["x", "z"], "left_anti")
        .join(size.withColumnRenamed("node", "z").hint("merge"), "z")
        .groupBy("x")
        .agg(F.sum("size").alias("union_size"))
    )
    return (
        size.join(union_size.withColumnRenamed("x", "node"), "node", "left")
        .select(
            "node",
            (F.coalesce(F.col("union_size"), F.col("size")) - 1).alias("headcount"),
        )
    )
