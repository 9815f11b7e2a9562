"""What customers buy after what.

Sales are first reduced to one row per customer and day with the day's categories, so the
window that finds a customer's next day sorts at most one row per calendar day, however many
sales a busy customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import trimmed
from ledgerlake.sources.tables import read_table


def build_next_categories(sales: DataFrame) -> DataFrame:
    """Steps between the categories of the latest versions of ``sales``: see
    ``next_purchase_categories``."""
    latest = sales.groupBy("sale_id").agg(
        F.max_by(F.struct("customer_id", "sale_date", "product_category"), "loaded_at").alias("sale")
    )
    days = (
        latest.select("sale.*")
        .dropna()
        .groupBy("customer_id", "sale_date")
        .agg(F.collect_set(F.lower(trimmed(F.col("product_category")))).alias("categories"))
    )
    following = F.lead("categories").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    steps = (
        days.select("customer_id", "categories", following.alias("next_categories"))
        .where(F.col("next_categories").isNotNull())
        .select("customer_id", F.explode("categories").alias("category"), "next_categories")
    )
    # the steps from a category are counted by a row without a next category
    with_total = F.explode(F.array_append("next_categories", F.lit(None).cast("string")))
    counts = (
        steps.select("customer_id", "category", with_total.alias("next_category"))
        .groupBy("category", "next_category", "customer_id")
        .agg(F.count(F.lit(1)).alias("steps"))
        .groupBy("category", "next_category")
        .agg(F.sum("steps").alias("step_count"), F.count(F.lit(1)).alias("customer_count"))
    )
    all_steps = F.max(F.when(F.col("next_category").isNull(), F.col("step_count"))).over(
        Window.partitionBy("category")
    )
    return (
        counts.withColumn("share", F.col("step_count") / all_steps)
        .where(F.col("next_category").isNotNull())
        .select("category", "next_category", "step_count", "customer_count", "share")
    )


def next_purchase_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which categories customers turn to next after buying in a category.

    A step leads from a day on which a customer buys to the next day on which they do.
    ``step_count`` counts the steps with ``category`` on the first day and ``next_category`` on
    the second, ``share`` their part of all steps from ``category``. Sales without customer,
    date or category are left out.
    """
    return build_next_categories(read_table(spark, tables_dir, "shop_sales"))
