"""Revenue over time: how a month's figure was restated as sales arrived or were corrected,
and what is left of it after returns and exchanges.

Scale notes. Both jobs reduce the sales to one row per sale (and load month) first, by
aggregates that combine before the shuffle. Restatements are sums of changes: a new version
adds to one month and takes from another, so no month is summed again for each date on which
it is looked at. Follow-up sales are summed per original before they meet it, so an original
with many of them is no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.functions.text import trimmed
from ledgerlake.operators.graph import follow_parents
from ledgerlake.plans.sales import build_latest_version
from ledgerlake.session import scratch_path
from ledgerlake.sources.session_tables import create_temp_table, insert_into_temp
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.writers import replace_table

AMOUNT_TYPE = "decimal(20,2)"


def build_restatement(sales: DataFrame) -> DataFrame:
    """Sale month by known month: see ``revenue_restatement``."""
    loaded = month_start(F.col("loaded_at"))
    # the last version of each sale in each month in which it was loaded
    versions = sales.groupBy("sale_id", loaded.alias("known_month")).agg(
        F.max(F.struct("loaded_at", "sale_amount", "sale_details", "sale_date")).alias("sale")
    ).select(
        "sale_id",
        "known_month",
        F.struct(month_start(F.col("sale.sale_date")).alias("month"), "sale.sale_amount").alias("new"),
    )
    earlier = F.lag("new").over(Window.partitionBy("sale_id").orderBy("known_month"))
    entries = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("sale")),
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("sale")),
    )
    changes = (
        versions.withColumn("old", earlier)
        .select("known_month", F.inline(entries))
        .where(F.col("sale").isNotNull())
        .groupBy(F.col("sale.month").alias("sale_month"), "known_month")
        .agg(
            F.sum("sign").alias("sales"),
            F.sum(F.when(F.col("sale.sale_amount").isNotNull(), F.col("sign"))).alias("priced"),
            F.sum(F.col("sign") * F.col("sale.sale_amount")).alias("amount"),
        )
    )
    # known months are numbered, so that a total can be carried to the next change
    months = sales.agg(F.array_sort(F.collect_set(loaded)).alias("months"))
    months = months.select(F.posexplode("months").alias("number", "known_month"))
    in_order = Window.partitionBy("sale_month").orderBy("number")
    up_to = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = months.select(F.max("number").alias("last")).scalar()
    until = F.coalesce(F.lead("number").over(in_order) - 1, last)
    carried = changes.join(F.broadcast(months), "known_month").select(
        "sale_month",
        "number",
        F.sum("sales").over(up_to).alias("sale_count"),
        F.coalesce(F.sum("priced").over(up_to), F.lit(0)).alias("priced"),
        F.sum("amount").over(up_to).alias("total"),
        F.coalesce("amount", F.lit(0)).alias("change"),
        until.alias("until"),
    )
    return (
        carried.where(F.col("sale_count") > 0)
        .select("*", F.explode(F.sequence("number", "until")).alias("at"))
        .join(F.broadcast(months.withColumnRenamed("number", "at")), "at")
        .select(
            "sale_month",
            "known_month",
            "sale_count",
            F.when(F.col("priced") > 0, F.col("total")).cast(AMOUNT_TYPE).alias("amount_total"),
            F.when(F.col("at") == F.col("number"), F.col("change"))
            .otherwise(F.lit(0))
            .cast(AMOUNT_TYPE)
            .alias("amount_change"),
        )
    )


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale month's revenue as it was known at every later month end.

    A sale is known from the month in which its first row was loaded, and counts with the
    last row loaded by the month end in question. ``amount_change`` is what the known month
    added to (or took from) the sale month. In the last known month the totals are those of
    the sales' latest versions.
    """
    return build_restatement(read_table(spark, tables_dir, "shop_sales"))


STAGED_CHAIN_SCHEMA = (
    "sale_id bigint, parent_sale_id bigint, customer_region string, sale_date date, "
    "sale_amount decimal(10,2)"
)


def customer_regions(customers: DataFrame) -> DataFrame:
    """One region per customer, trimmed and upper-cased; NULL where several differ."""
    region = F.upper(trimmed(F.col("customer_region")))
    return customers.groupBy("customer_id").agg(
        F.when(F.min(region) == F.max(region), F.min(region)).alias("customer_region")
    )


def build_net_sales(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(net sales by region and month of the original sale, rejected sales).

    ``staged`` holds each sale once, with its parent sale. Sales whose parents lead in a
    circle have no original and are rejected.
    """
    chains = follow_parents(
        staged.select(F.col("sale_id").alias("node")),
        staged.where(F.col("parent_sale_id").isNotNull()).select(
            F.col("sale_id").alias("node"), F.col("parent_sale_id").alias("parent")
        ),
    ).select(F.col("node").alias("sale_id"), "top")
    sales = staged.join(chains, "sale_id")
    rejected = sales.where(F.col("top").isNull()).drop("top")
    per_original = (
        sales.where(F.col("top").isNotNull())
        .groupBy("top")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("sale_amount").alias("net"))
    )
    net = (
        staged.join(per_original, F.col("sale_id") == F.col("top"))
        .groupBy("customer_region", month_start(F.col("sale_date")).alias("sale_month"))
        .agg(
            F.count(F.lit(1)).alias("original_count"),
            (F.sum("sales") - F.count(F.lit(1))).alias("follow_up_count"),
            F.sum("sale_amount").cast(AMOUNT_TYPE).alias("gross_amount"),
            F.sum("net").cast(AMOUNT_TYPE).alias("net_amount"),
        )
    )
    return net, rejected


def net_sales_by_region_month(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    view_name: str = "staged_sale_chains",
) -> DataFrame:
    """Revenue net of returns, exchanges and other follow-up sales, credited to the region
    and month of the original sale.

    The sales are staged with region and parent sale in the session table ``view_name``;
    sales that lead to no original are written to a quarantine table.
    """
    sales = build_latest_version(read_table(spark, tables_dir, "shop_sales"))
    regions = customer_regions(read_table(spark, tables_dir, "customer_dim"))
    create_temp_table(spark, view_name, STAGED_CHAIN_SCHEMA)
    staged = insert_into_temp(spark, view_name, sales.join(regions, "customer_id", "left"))
    net, rejected = build_net_sales(staged)
    root = output_dir or scratch_path(spark, "net_sales")
    replace_table(rejected, f"{root}/quarantine")
    return net
