"""Sales reporting over ``shop_sales`` and ``customer_dim``.

Pairs: a sale joined to every customer row with the same ``customer_id`` (inner
equi-join: unmatched and NULL ids drop, repeated customer rows multiply). Regions are
used as stored, NULL being one region of its own.

Scale notes. The customer table grows with the sales table, so the pair join is a
shuffle join; one customer may hold a large share of the sales, which adaptive execution
splits (skew join). Running totals and ranks are computed on per-(region, date) and
per-(region, amount) aggregates and joined back (see ``operators.windows``), so a hot
region never lands in one sorting task. Per-customer category lists are carried as
(category, count) pairs and expanded only in the final projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import json as js
from ledgerlake.functions.arrays import empty_if_null, expand_counts, join_strings, wrap
from ledgerlake.functions.bands import amount_band
from ledgerlake.functions.dates import month_start
from ledgerlake.functions.text import first_match_label, trimmed
from ledgerlake.operators.approx import bounded_distinct_count
from ledgerlake.operators.graph import follow_parents
from ledgerlake.operators.joins import left_join_null_safe
from ledgerlake.operators.windows import (
    latest_per_key,
    rank_descending,
    rank_table,
    running_total,
    running_total_table,
)
from ledgerlake.session import scratch_path
from ledgerlake.sources.session_tables import create_temp_table, insert_into_temp
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.writers import read_current, replace_table

# Warranty rules: (regular expression on the raw details text, label), first match wins.
WARRANTY_RULES = [
    ('"warranty": "1 year"', "1 year warranty"),
    ('"warranty": "2 years"', "2 years warranty"),
]

# Entries of category lists that one task of an ordered report writes.
ENTRIES_PER_TASK = 20_000_000

REPORT_COLUMNS = [
    "customer_name", "customer_region", "product_category", "sale_date", "sale_amount",
    "running_total", "sales_rank", "sale_month", "customer_info", "sale_category",
    "product_categories", "sale_details_json",
]


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def sale_pairs(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join of sales to customers on ``customer_id``."""
    return sales.join(
        customers.select("customer_id", "customer_name", "customer_region"),
        "customer_id",
        "inner",
    )


def category_counts(sales: DataFrame, group_keys: list[str]) -> DataFrame:
    """Per ``group_keys``: sorted array of (category, count) pairs of non-null
    categories. Map-side combined; the array length is the number of distinct
    categories, not the number of sales."""
    per_cat = (
        sales.filter(F.col("product_category").isNotNull())
        .groupBy(*group_keys, F.col("product_category").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_cat.groupBy(*group_keys).agg(
        F.array_sort(F.collect_list(F.struct("value", "n"))).alias("__cat_counts")
    )


def build_report_rows(sales: DataFrame, customers: DataFrame, period_keys: list[str]) -> DataFrame:
    """What the report says of every pair of a sale and a customer row, for ``finish_report``
    to complete; windows and category lists are taken per ``period_keys`` (empty for a single
    period, ``["sale_month"]`` for monthly).

    Everything that sales are joined to is worked out first, per customer, date and amount.
    The sales with their details text are then shuffled once, by all three, so that a busy
    customer's rows spread over many tasks.
    """
    region = ["customer_region", *period_keys]
    amounts = sales.groupBy("customer_id", *period_keys, "sale_date", "sale_amount").agg(
        F.count(F.lit(1)).alias("__sales"), F.sum("sale_amount").alias("__amount")
    )
    pairs = sale_pairs(amounts, customers)
    totals = running_total_table(pairs, region, "sale_date", "__amount")
    ranks = rank_table(pairs, region, "sale_amount", rows="__sales")
    with_total = left_join_null_safe(pairs.drop("__sales", "__amount"), totals, [*region, "sale_date"])
    with_rank = left_join_null_safe(with_total, ranks, [*region, "sale_amount"])
    cats = category_counts(sales, ["customer_id", *period_keys])
    found = with_rank.join(cats, ["customer_id", *period_keys], "left").select(
        *[F.col(k).alias(f"__{k}") for k in ("customer_id", "sale_date", "sale_amount")],
        "customer_name", "customer_region", "running_total", "sales_rank", "__cat_counts",
    )
    joined = sales.join(
        found,
        (F.col("customer_id") == F.col("__customer_id"))
        & F.col("sale_date").eqNullSafe(F.col("__sale_date"))
        & F.col("sale_amount").eqNullSafe(F.col("__sale_amount")),
    )
    return joined.select(
        "customer_name", "customer_region", "product_category", "sale_date", "sale_amount",
        "running_total", "sales_rank", month_start(F.col("sale_date")).alias("sale_month"),
        "__cat_counts", "sale_details",
    )


def finish_report(rows: DataFrame) -> DataFrame:
    """Report columns of ``build_report_rows``, in the order that the rows have.

    A customer's category list is as long as its sales and stands in each of their rows, so
    the rows are sorted and dealt to tasks first and get their lists last."""
    return rows.select(
        "customer_name",
        "customer_region",
        "product_category",
        "sale_date",
        "sale_amount",
        "running_total",
        "sales_rank",
        "sale_month",
        F.concat("customer_name", F.lit(" - "), "customer_region").alias("customer_info"),
        amount_band(F.col("sale_amount")).alias("sale_category"),
        empty_if_null(expand_counts(F.col("__cat_counts"))).alias("product_categories"),
        js.canonical_text(F.col("sale_details")).alias("sale_details_json"),
    )


def _list_entries(sales: DataFrame) -> int:
    """About how many entries the category lists of a report on ``sales`` have in all: each of
    a customer's rows has a list as long as the customer's sales."""
    per_customer = sales.where("customer_id is not null").groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    return int(per_customer.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0)


def _order_report(rows: DataFrame, list_entries: int) -> DataFrame:
    """Order ``rows`` by region and date, NULLs last.

    Rows are short before they get their lists, so adaptive execution would put a busy customer's
    into a few tasks. If the lists are long, there are as many tasks as their entries need, and
    amounts part the rows of a region and day."""
    order = [F.col("customer_region").asc_nulls_last(), F.col("sale_date").asc_nulls_last()]
    if list_entries <= ENTRIES_PER_TASK:
        return rows.orderBy(*order)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(usual, list_entries // ENTRIES_PER_TASK)
    return rows.repartitionByRange(tasks, *order, "sale_amount").sortWithinPartitions(*order)


def build_sales_report(
    sales: DataFrame, customers: DataFrame, start, end
) -> DataFrame:
    """Sales report for one period ``[start, end]`` (inclusive), ordered by region and
    date with NULLs last."""
    in_period = sales.filter(
        F.col("sale_date").between(F.lit(_as_date(start)), F.lit(_as_date(end)))
    )
    rows = build_report_rows(in_period, customers, [])
    return finish_report(_order_report(rows, _list_entries(in_period)))


def sales_report(
    spark: SparkSession, tables_dir: str, start="2024-01-01", end="2024-01-31"
) -> DataFrame:
    """Per sale in the period: region running total and rank, month, customer label,
    amount band, the customer's categories in the period and normalised details."""
    return build_sales_report(
        read_table(spark, tables_dir, "shop_sales"),
        read_table(spark, tables_dir, "customer_dim"),
        start,
        end,
    )


def _monthly_rows(sales: DataFrame, customers: DataFrame) -> DataFrame:
    dated = sales.filter(F.col("sale_date").isNotNull()).withColumn(
        "sale_month", month_start(F.col("sale_date"))
    )
    return build_report_rows(dated, customers, ["sale_month"])


def build_monthly_sales_report(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The sales report with every calendar month as its own period."""
    return finish_report(_monthly_rows(sales, customers))


def monthly_sales_report(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the all-months report partitioned by ``sale_month``; return it read back."""
    rows = _monthly_rows(
        read_table(spark, tables_dir, "shop_sales"),
        read_table(spark, tables_dir, "customer_dim"),
    )
    # Rebalance by month before the partitioned write: adaptive execution groups each
    # month's rows into few tasks (splitting a busy month, merging small ones), so the
    # output has a few files per month instead of one per task and month. The write needs
    # sorted months and would otherwise sort the finished report.
    report = finish_report(rows.hint("rebalance", "sale_month").sortWithinPartitions("sale_month"))
    target = output_dir or scratch_path(spark, "monthly_sales_report")
    replace_table(report, target, partition_by=["sale_month"])
    return read_current(spark, target, report.schema).select(*REPORT_COLUMNS)


def build_warranty_labels(sales: DataFrame, customers: DataFrame, whole: bool) -> DataFrame:
    label = first_match_label(F.col("sale_details"), WARRANTY_RULES, whole=whole)
    return sale_pairs(sales, customers).select(
        "customer_name",
        "customer_region",
        "product_category",
        "sale_date",
        "sale_amount",
        join_strings(F.array_compact(wrap(label)), ", ").alias("warranty_info"),
    )


def warranty_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each sale by the first warranty pattern its entire details text matches."""
    return build_warranty_labels(
        read_table(spark, tables_dir, "shop_sales"),
        read_table(spark, tables_dir, "customer_dim"),
        whole=True,
    ).orderBy(F.col("customer_region").asc_nulls_last(), F.col("sale_date").asc_nulls_last())


def warranty_labels_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each sale by the first warranty pattern found anywhere in its details."""
    return build_warranty_labels(
        read_table(spark, tables_dir, "shop_sales"),
        read_table(spark, tables_dir, "customer_dim"),
        whole=False,
    )


def warranty_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and amount per region and searched warranty label."""
    labels = warranty_labels_search(spark, tables_dir)
    return labels.groupBy("customer_region", "warranty_info").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("sale_amount").alias("amount_total")
    )


def region_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of sale amounts per region over the whole history, by date."""
    pairs = sale_pairs(
        read_table(spark, tables_dir, "shop_sales"),
        read_table(spark, tables_dir, "customer_dim"),
    )
    return running_total(pairs, ["customer_region"], "sale_date", "sale_amount").select(
        "sale_id", "customer_region", "sale_date", "sale_amount", "running_total"
    )


def region_sales_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every sale within its region by amount (NULL amounts highest)."""
    pairs = sale_pairs(
        read_table(spark, tables_dir, "shop_sales"),
        read_table(spark, tables_dir, "customer_dim"),
    )
    return rank_descending(pairs, ["customer_region"], "sale_amount").select(
        "sale_id", "customer_region", "sale_amount", "sales_rank"
    )


def band_counts_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales count and amount per region, month and amount band."""
    pairs = sale_pairs(
        read_table(spark, tables_dir, "shop_sales"),
        read_table(spark, tables_dir, "customer_dim"),
    )
    return pairs.groupBy(
        "customer_region",
        month_start(F.col("sale_date")).alias("sale_month"),
        amount_band(F.col("sale_amount")).alias("sale_category"),
    ).agg(F.count(F.lit(1)).alias("sale_count"), F.sum("sale_amount").alias("amount_total"))


def customer_category_arrays(
    spark: SparkSession, tables_dir: str, start="2024-01-01", end="2024-03-31"
) -> DataFrame:
    """Per customer with sales in the period: sorted categories (duplicates kept)."""
    sales = read_table(spark, tables_dir, "shop_sales").filter(
        F.col("customer_id").isNotNull()
        & F.col("sale_date").between(F.lit(_as_date(start)), F.lit(_as_date(end)))
    )
    per_cat = sales.groupBy("customer_id", F.col("product_category").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_cat.groupBy("customer_id").agg(
        empty_if_null(
            expand_counts(
                F.array_sort(
                    F.collect_list(F.when(F.col("value").isNotNull(), F.struct("value", "n")))
                )
            )
        ).alias("product_categories"),
        F.sum("n").alias("sale_count"),
    )


def monthly_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals and distinct buyers per normalised region."""
    pairs = sale_pairs(
        read_table(spark, tables_dir, "shop_sales"),
        read_table(spark, tables_dir, "customer_dim"),
    )
    return pairs.groupBy(
        F.upper(trimmed(F.col("customer_region"))).alias("region"),
        month_start(F.col("sale_date")).alias("sale_month"),
    ).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("sale_amount").alias("amount_total"),
        F.countDistinct("customer_id").alias("distinct_customers"),
    )


def unknown_customer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows whose customer is NULL or missing from the customer table."""
    sales = read_table(spark, tables_dir, "shop_sales")
    known = read_table(spark, tables_dir, "customer_dim").select("customer_id")
    null_ids = sales.filter(F.col("customer_id").isNull()).withColumn(
        "reason", F.lit("null_customer")
    )
    unknown = (
        sales.filter(F.col("customer_id").isNotNull())
        .join(known, "customer_id", "left_anti")
        .withColumn("reason", F.lit("unknown_customer"))
    )
    cols = ["sale_id", "customer_id", "sale_date", "sale_amount", "reason"]
    return null_ids.select(*cols).unionByName(unknown.select(*cols))


def latest_sale_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most recent sale (date, then load time, then sale id)."""
    sales = read_table(spark, tables_dir, "shop_sales").filter(
        F.col("customer_id").isNotNull()
    )
    cols = ["customer_id", "sale_id", "sale_date", "sale_amount", "product_category", "loaded_at"]
    return latest_per_key(
        sales.select(*cols),
        ["customer_id"],
        [F.col("sale_date"), F.col("loaded_at"), F.col("sale_id")],
    )


def build_latest_version(sales: DataFrame) -> DataFrame:
    """One row per sale: latest ``loaded_at``, then greatest amount, then greatest
    details text (NULLs lowest)."""
    return latest_per_key(sales, ["sale_id"], ["loaded_at", "sale_amount", "sale_details"])


def sales_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve re-delivered and corrected sale rows to each sale's latest version."""
    return build_latest_version(read_table(spark, tables_dir, "shop_sales"))


def sale_rejection_reason():
    """First failing validation check of a raw sale row, NULL when it passes."""
    details = F.col("sale_details")
    return (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("sale_date").isNull(), F.lit("null_sale_date"))
        .when(F.col("sale_amount").isNull(), F.lit("null_sale_amount"))
        .when(details.isNotNull() & js.parse(details).isNull(), F.lit("invalid_details"))
    )


def build_sales_ingest(sales: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw sales into (current sales with ``known_customer``, rejected rows)."""
    checked = sales.withColumn("reason", sale_rejection_reason())
    rejected = checked.filter(F.col("reason").isNotNull())
    accepted = checked.filter(F.col("reason").isNull()).drop("reason")
    latest = build_latest_version(accepted)
    known_ids = customers.select("customer_id").distinct().withColumn("known", F.lit(True))
    current = latest.join(known_ids, "customer_id", "left").select(
        *sales.columns, F.coalesce(F.col("known"), F.lit(False)).alias("known_customer")
    )
    return current, rejected


def sales_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load raw sales into the current-sales table (one row per sale) and write rejected
    rows with a reason to a quarantine table; returns the current-sales table."""
    current, rejected = build_sales_ingest(
        read_table(spark, tables_dir, "shop_sales"),
        read_table(spark, tables_dir, "customer_dim"),
    )
    target = output_dir or scratch_path(spark, "sales_ingest")
    replace_table(rejected, f"{target}/quarantine")
    replace_table(current, f"{target}/current_sales")
    return read_current(spark, f"{target}/current_sales", current.schema)


def sale_details_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of each sale's details JSON."""
    sales = read_table(spark, tables_dir, "shop_sales")
    parsed = sales.select("sale_id", "sale_details", js.parse(F.col("sale_details")).alias("doc"))
    doc = F.col("doc")
    return parsed.select(
        "sale_id",
        js.is_valid(F.col("sale_details")).alias("valid_json"),
        js.string_at(doc, "$.color").alias("color"),
        js.string_at(doc, "$.warranty").alias("warranty"),
        js.string_at(doc, "$.size").alias("size"),
        js.string_at(doc, "$.material").alias("material"),
    )


def region_amount_quantiles_approx(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles of sale amounts per region (rank error about 1/accuracy
    of the region's row count). The quantile sketch is merged map-side, so a hot region
    costs one sketch per task, not one sort."""
    pairs = sale_pairs(
        read_table(spark, tables_dir, "shop_sales"),
        read_table(spark, tables_dir, "customer_dim"),
    ).filter(F.col("sale_amount").isNotNull())
    amount = F.col("sale_amount").cast("double")
    q = F.percentile_approx(amount, [0.25, 0.5, 0.75], accuracy)
    return (
        pairs.groupBy("customer_region")
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
        .select(
            "customer_region",
            "row_count",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def distinct_customers_per_category_month_approx(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Distinct buyers per category and month, within 5% for every group
    (``operators.approx.bounded_distinct_count``)."""
    sales = read_table(spark, tables_dir, "shop_sales").select(
        "product_category", month_start(F.col("sale_date")).alias("sale_month"), "customer_id"
    )
    return bounded_distinct_count(
        sales, ["product_category", "sale_month"], "customer_id", "approx_customers"
    )


def customer_dim_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids held with differing names or regions."""
    dim = read_table(spark, tables_dir, "customer_dim")
    variants = dim.select("customer_id", "customer_name", "customer_region").distinct()
    return (
        variants.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("variants"))
        .filter(F.col("variants") > 1)
    )


STAGED_SALES_SCHEMA = (
    "sale_id bigint, customer_id bigint, product_id bigint, sale_amount decimal(10,2), "
    "days_before_today int, sale_date date, parent_sale_id bigint"
)


def relative_date_staging(
    spark: SparkSession, tables_dir: str, today=None, view_name: str = "staged_sales"
) -> DataFrame:
    """Stage sales into a session table with dates re-based to ``today``.

    Each sale keeps its distance in days from the latest sale date, so the newest sale
    is dated ``today`` and one sold ten days earlier is dated ten days before today. A sale
    without a date stays without one.
    The session table ``view_name`` is created empty with its schema and the staged
    rows are inserted as a snapshot (reliable checkpoint in the shared checkpoint
    folder), so later changes to the sales table do not alter it.
    """
    sales = read_table(spark, tables_dir, "shop_sales")
    today_col = F.current_date() if today is None else F.lit(_as_date(today))
    latest = sales.agg(F.max("sale_date")).first()[0]
    if latest is None:
        latest = dt.date.today()
    age = F.datediff(F.lit(latest), F.col("sale_date"))
    staged = sales.select(
        F.col("sale_id"),
        F.col("customer_id"),
        F.col("product_id"),
        F.col("sale_amount"),
        age.alias("days_before_today"),
        F.date_sub(today_col, age).alias("sale_date"),
        F.col("parent_sale_id"),
    )
    create_temp_table(spark, view_name, STAGED_SALES_SCHEMA)
    return insert_into_temp(spark, view_name, staged)


def sale_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow parent links from every sale to the first sale of its chain.

    ``root_sale_id`` is the last sale reached: one without a parent link, or one whose
    parent is not a sale (then ``orphan`` is true). ``depth`` counts the links
    followed. A chain through a sale with several different parents, or into a cycle,
    has no defined first sale and gives NULLs. Computed by pointer jumping, so a chain
    of length L costs about log2(L) rounds.
    """
    sales = read_table(spark, tables_dir, "shop_sales")
    nodes = sales.select(F.col("sale_id").alias("node")).distinct()
    links = (
        sales.filter(F.col("parent_sale_id").isNotNull())
        .select(F.col("sale_id").alias("node"), F.col("parent_sale_id").alias("parent"))
        .distinct()
    )
    chains = follow_parents(nodes, links)
    return chains.select(
        F.col("node").alias("sale_id"),
        F.col("top").alias("root_sale_id"),
        F.col("dist").cast("int").alias("depth"),
        (F.col("status") == "absent").alias("orphan"),
    )


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month.

    Every sale counts with its latest version; those without customer or date are left out.
    Purchases are reduced to one row per customer and month before anything else, so a busy
    customer costs no more than the months it bought in."""
    sales = read_table(spark, tables_dir, "shop_sales")
    latest = sales.groupBy("sale_id").agg(
        F.max_by(F.struct("customer_id", "sale_date"), "loaded_at").alias("sale")
    )
    months = (
        latest.select("sale.customer_id", month_start(F.col("sale.sale_date")).alias("month"))
        .dropna()
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (
        months.join(first, "customer_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"),
    )
