"""Sales jobs on small hand-built tables: five sample sales with hand-worked results,
plus odd rows (NULL amounts and dates, ties, band edges, unknown customers)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import write_tables
from ledgerlake.plans import sales

SALES_DDL = (
    "sale_id bigint, customer_id bigint, product_id bigint, sale_date date, "
    "sale_amount decimal(10,2), product_category string, sale_details string, "
    "parent_sale_id bigint, loaded_at timestamp_ntz"
)
CUSTOMER_DDL = "customer_id bigint, customer_name string, customer_region string"
LOADED = dt.datetime(2023, 2, 1)


def sale(sid, cid, day, amount, cat, details, parent=None, loaded=LOADED):
    d = dt.date(2023, 1, day) if day else None
    a = Decimal(amount) if amount is not None else None
    return (sid, cid, 1, d, a, cat, details, parent, loaded)


SEED_SALES = [
    sale(1, 101, 1, "100.00", "Electronics", '{"warranty": "1 year", "color": "black"}'),
    sale(2, 102, 2, "200.00", "Clothing", '{"size": "M", "color": "red"}'),
    sale(3, 101, 3, "150.00", "Electronics", '{"warranty": "2 years", "color": "white"}'),
    sale(4, 103, 4, "300.00", "Furniture", '{"material": "wood", "color": "brown"}'),
    sale(5, 104, 5, "250.00", "Electronics", '{"warranty": "1 year", "color": "black"}'),
]
SEED_CUSTOMERS = [
    (101, "John Doe", "North"),
    (102, "Jane Smith", "South"),
    (103, "Alice Johnson", "East"),
    (104, "Bob Brown", "West"),
]


def seed_dir(spark, scratch, extra_sales=(), extra_customers=()):
    return write_tables(
        spark,
        scratch,
        {
            "shop_sales": (SEED_SALES + list(extra_sales), SALES_DDL),
            "customer_dim": (SEED_CUSTOMERS + list(extra_customers), CUSTOMER_DDL),
        },
    )


def test_seed_report_matches_hand_worked_result(spark, scratch):
    tables = seed_dir(spark, scratch)
    rows = sales.sales_report(spark, tables, "2023-01-01", "2023-01-31").collect()
    got = [
        (r.customer_region, r.sale_amount, r.running_total, r.sales_rank, r.sale_category,
         list(r.product_categories), r.sale_month)
        for r in rows
    ]
    month = dt.date(2023, 1, 1)
    assert got == [
        ("East", Decimal("300.00"), Decimal("300.00"), 1, "High", ["Furniture"], month),
        ("North", Decimal("100.00"), Decimal("100.00"), 2, "Medium", ["Electronics", "Electronics"], month),
        ("North", Decimal("150.00"), Decimal("250.00"), 1, "Medium", ["Electronics", "Electronics"], month),
        ("South", Decimal("200.00"), Decimal("200.00"), 1, "Medium", ["Clothing"], month),
        ("West", Decimal("250.00"), Decimal("250.00"), 1, "High", ["Electronics"], month),
    ]
    assert rows[0].customer_info == "Alice Johnson - East"
    assert rows[0].sale_details_json == '{"color":"brown","material":"wood"}'


def test_seed_warranty_labels_full_match_and_search(spark, scratch):
    tables = seed_dir(spark, scratch)
    full = [r.warranty_info for r in sales.warranty_labels(spark, tables).collect()]
    assert full == [None] * 5
    searched = {
        (r.customer_region, r.sale_amount): r.warranty_info
        for r in sales.warranty_labels_search(spark, tables).collect()
    }
    assert searched == {
        ("East", Decimal("300.00")): None,
        ("North", Decimal("100.00")): "1 year warranty",
        ("North", Decimal("150.00")): "2 years warranty",
        ("South", Decimal("200.00")): None,
        ("West", Decimal("250.00")): "1 year warranty",
    }


def test_labels_on_exact_text_trailing_newline_and_null(spark, scratch):
    extra = [
        sale(10, 101, 6, "10.00", "Tools", '"warranty": "2 years"'),
        sale(11, 101, 6, "10.00", "Tools", '"warranty": "2 years"\n'),
        sale(12, 101, 6, "10.00", "Tools", None),
        sale(13, 101, 6, "10.00", "Tools", '{"warranty":"1 year"}'),
    ]
    tables = seed_dir(spark, scratch, extra)
    full = [
        r.warranty_info
        for r in sales.warranty_labels(spark, tables).collect()
        if r.sale_amount == Decimal("10.00")
    ]
    assert sorted(full, key=str) == sorted(["2 years warranty", None, None, None], key=str)
    searched = [
        r.warranty_info
        for r in sales.warranty_labels_search(spark, tables).collect()
        if r.sale_amount == Decimal("10.00")
    ]
    assert sorted(searched, key=str) == sorted(
        ["2 years warranty", "2 years warranty", None, None], key=str
    )


def test_running_total_and_rank_with_ties_nulls_and_hot_region(spark, scratch):
    extra = [
        sale(20, 105, 7, "50.00", "Toys", None),
        sale(21, 105, 7, "50.00", "Toys", None),
        sale(22, 105, 8, None, "Toys", None),
        sale(23, 105, None, "5.00", "Toys", None),
        sale(24, 999, 7, "70.00", "Toys", None),
        sale(25, None, 7, "70.00", "Toys", None),
    ] + [sale(100 + i, 105, 9, "1.00", None, None) for i in range(40)]
    customers = [(105, "Hot Buyer", None), (105, "Hot Buyer", None)]
    tables = seed_dir(spark, scratch, extra, customers)
    totals = {
        (r.sale_id, r.running_total)
        for r in sales.region_running_total(spark, tables).collect()
        if r.customer_region is None
    }
    # Two copies of customer 105 double every pair; same-day rows share the total;
    # the NULL-dated row sees the whole region.
    assert (20, Decimal("200.00")) in totals and (21, Decimal("200.00")) in totals
    assert (22, Decimal("200.00")) in totals
    assert (100, Decimal("280.00")) in totals
    assert (23, Decimal("290.00")) in totals
    ranks = {
        (r.sale_id, r.sales_rank)
        for r in sales.region_sales_rank(spark, tables).collect()
        if r.customer_region is None
    }
    assert (22, 1) in ranks and (20, 3) in ranks and (23, 7) in ranks and (100, 9) in ranks


def test_latest_version_breaks_ties_by_amount_then_details(spark, scratch):
    later = dt.datetime(2023, 3, 1)
    extra = [
        sale(30, 101, 6, "10.00", "Tools", "a", loaded=later),
        sale(30, 101, 6, "12.00", "Tools", "a", loaded=later),
        sale(30, 101, 6, "12.00", "Tools", "b", loaded=later),
        sale(30, 101, 6, "99.00", "Tools", "z", loaded=LOADED),
        sale(30, 101, 6, "12.00", "Tools", "b", loaded=later),
    ]
    tables = seed_dir(spark, scratch, extra)
    rows = [r for r in sales.sales_latest_version(spark, tables).collect() if r.sale_id == 30]
    assert len(rows) == 1
    assert (rows[0].sale_amount, rows[0].sale_details) == (Decimal("12.00"), "b")


def test_sale_chains_roots_orphans_ambiguity_and_cycles(spark, scratch):
    extra = [
        sale(40, 101, 6, "1.00", "Tools", None),
        sale(41, 101, 6, "1.00", "Tools", None, parent=40),
        sale(42, 101, 6, "1.00", "Tools", None, parent=41),
        sale(43, 101, 6, "1.00", "Tools", None, parent=777),
        sale(44, 101, 6, "1.00", "Tools", None, parent=43),
        sale(45, 101, 6, "1.00", "Tools", None, parent=40),
        sale(45, 101, 6, "1.00", "Tools", None, parent=41),
        sale(46, 101, 6, "1.00", "Tools", None, parent=45),
        sale(47, 101, 6, "1.00", "Tools", None, parent=48),
        sale(48, 101, 6, "1.00", "Tools", None, parent=47),
    ]
    # A long chain exercises many doubling rounds.
    extra += [sale(200 + i, 101, 6, "1.00", "Tools", None, parent=(199 + i) if i else 40) for i in range(130)]
    tables = seed_dir(spark, scratch, extra)
    got = {r.sale_id: (r.root_sale_id, r.depth, r.orphan) for r in sales.sale_chains(spark, tables).collect()}
    assert got[40] == (40, 0, False)
    assert got[42] == (40, 2, False)
    assert got[43] == (43, 0, True)
    assert got[44] == (43, 1, True)
    assert got[45] == (None, None, None)
    assert got[46] == (None, None, None)
    assert got[47] == (None, None, None)
    assert got[329] == (40, 130, False)


def test_category_arrays_keep_duplicates_in_binary_order(spark, scratch):
    extra = [
        sale(50, 106, 6, "1.00", "garden", None),
        sale(51, 106, 6, "1.00", "Garden ", None),
        sale(52, 106, 6, "1.00", "Garden", None),
        sale(52, 106, 6, "1.00", "Garden", None),
        sale(53, 106, 6, "1.00", None, None),
    ]
    tables = seed_dir(spark, scratch, extra)
    rows = {
        r.customer_id: (list(r.product_categories), r.sale_count)
        for r in sales.customer_category_arrays(spark, tables, "2023-01-01", "2023-01-31").collect()
    }
    assert rows[106] == (["Garden", "Garden", "Garden ", "garden"], 5)
    assert rows[101] == (["Electronics", "Electronics"], 2)


def test_category_lists_are_made_after_the_last_shuffle(spark, data_root, scratch, monkeypatch):
    """A busy customer's list stands in each of its rows: shuffled, it would fill the disk."""
    src = f"{data_root}/sf0.001"
    written, replace_table = [], sales.replace_table
    monkeypatch.setattr(sales, "replace_table", lambda df, *a, **k: written.append(df) or replace_table(df, *a, **k))
    sales.monthly_sales_report(spark, src, scratch)
    for report in (sales.sales_report(spark, src), *written):
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        made = [line for line in plan.splitlines() if "array_repeat" in line]
        assert made == plan.splitlines()[:1]
    assert len(written) == 1


def test_long_category_lists_are_spread_over_tasks(spark, monkeypatch):
    """A busy customer's rows come from several tasks, still ordered by region and date."""
    monkeypatch.setattr(sales, "ENTRIES_PER_TASK", 1000)
    days = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 2).cast("int"))
    sold = spark.range(300).select(
        F.lit(1).cast("bigint").alias("customer_id"), days.alias("sale_date"),
        F.col("id").cast("decimal(10,2)").alias("sale_amount"),
        F.lit("toys").alias("product_category"), F.lit(None).cast("string").alias("sale_details"),
    )
    customers = spark.createDataFrame([(1, "Ann", "north"), (1, "Ann", None)], CUSTOMER_DDL)
    report = sales.build_sales_report(sold, customers, "2024-01-01", "2024-01-31")
    rows = report.select("*", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == 600 and {len(x.product_categories) for x in rows} == {300}
    order = [(x.customer_region is None, x.sale_date) for x in rows]
    assert order == sorted(order)
    assert len({x.task for x in rows}) > 4
