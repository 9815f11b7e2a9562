"""Sales under warranty at each month end.

A covered sale is never repeated for each of its months: it adds to the month in which its
cover begins and subtracts from the one after it ends. These changes are summed per region and
month first, so the running totals sort at most one row per month of a region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import json as js
from ledgerlake.functions.text import matches_whole
from ledgerlake.plans.revenue import customer_regions
from ledgerlake.plans.sales import build_latest_version
from ledgerlake.sources.tables import read_table

#: Months that stand for a cover without end; longer ones are cut to it.
ENDLESS = 1_000_000


def covered_months(warranty: Column) -> Column:
    """Months of a warranty such as ``6 months``, ``2 years`` or ``lifetime``; NULL for others."""
    digits = F.regexp_extract(warranty, r"\A([0-9]+) ", 1).try_cast("decimal(38,0)")
    number = F.least(F.coalesce(digits, F.lit(ENDLESS)), F.lit(ENDLESS)).cast("int")
    return (
        F.when(warranty == "lifetime", ENDLESS)
        .when(matches_whole(warranty, "[0-9]+ months?"), number)
        .when(matches_whole(warranty, "[0-9]+ years?"), F.least(number * 12, F.lit(ENDLESS)))
    )


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def build_warranty_cover(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Cover of ``sales`` (each once) by region: see ``warranty_cover_by_month``."""
    # one step at a time, so that no text is parsed again for every use of what it says
    details = sales.where("sale_date IS NOT NULL").select(
        "customer_id", "sale_amount", _month_number(F.col("sale_date")).alias("begin"),
        js.parse(F.col("sale_details")).alias("details"),
    )
    warranties = details.withColumn("warranty", js.string_at(F.col("details"), "$.warranty"))
    terms = warranties.withColumn("months", F.coalesce(covered_months(F.col("warranty")), F.lit(0)))
    # sales without cover only tell how far the months go: they end where they begin
    per_customer = (
        terms.withColumn("customer_id", F.when(F.col("months") > 0, F.col("customer_id")))
        .groupBy("customer_id", "begin", "months")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count("sale_amount").alias("amounts"),
            F.coalesce(F.sum("sale_amount"), F.lit(0)).cast("decimal(20,2)").alias("total"),
        )
    )
    measures = ["sales", "amounts", "total"]
    begin = F.struct(F.col("begin").alias("month"), *measures)
    end = F.struct((F.col("begin") + F.col("months")).alias("month"), *((-F.col(x)).alias(x) for x in measures))
    changes = (
        per_customer.join(regions, "customer_id", "left")
        .select("customer_region", "begin", F.inline(F.array(begin, end)))
        .groupBy("customer_region", "month")
        .agg(F.max("begin").alias("begin"), *(F.sum(x).alias(x) for x in measures))
        # over all regions, which have one row per month by now
        .withColumn("last", F.max("begin").over(Window.partitionBy()))
        .where("month <= last")
    )
    along = Window.partitionBy("customer_region").orderBy("month")
    until = F.coalesce(F.lead("month").over(along) - 1, "last")
    cover = changes.select(
        "customer_region", "month", until.alias("until"), *(F.sum(x).over(along).alias(x) for x in measures)
    ).where("sales > 0")
    month = F.explode(F.sequence("month", "until")).alias("month")
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return cover.select("customer_region", month, *measures).select(
        "customer_region",
        F.last_day(first_day).alias("month_end"),
        F.col("sales").alias("sale_count"),
        F.when(F.col("amounts") > 0, F.col("total")).cast("decimal(20,2)").alias("amount_total"),
    )


def warranty_cover_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sales, and for what amount, are under warranty at each month end per region.

    Each sale counts with its latest version. A warranty of n months covers n month ends, the
    first being that of the sale's own month; a lifetime warranty covers all up to the month of
    the latest sale. Customers without one clear region share a NULL region.
    """
    sales = read_table(spark, tables_dir, "shop_sales")
    # neither is used, and versions that differ in these alone count alike
    sales = build_latest_version(sales.drop("product_category", "parent_sale_id"))
    return build_warranty_cover(sales, customer_regions(read_table(spark, tables_dir, "customer_dim")))
