"""Restated and net revenue on hand-built sales."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import write_tables
from ledgerlake.plans import revenue, sales
from ledgerlake.sources.tables import SCHEMAS


def sale(sale_id, day, amount, loaded, parent=None, customer=1):
    amount = None if amount is None else Decimal(amount)
    day = None if day is None else dt.date.fromisoformat(day)
    return (sale_id, customer, 1, day, amount, "toys", None, parent, dt.datetime.fromisoformat(loaded))


def tables(spark, folder, rows, customers=((1, "Ann", "north"),)):
    return write_tables(
        spark,
        folder,
        {
            "shop_sales": (rows, SCHEMAS["shop_sales"]),
            "customer_dim": (list(customers), SCHEMAS["customer_dim"]),
        },
    )


def test_corrected_date_moves_a_sale_to_another_month(spark, scratch):
    rows = [
        sale(1, "2024-01-05", 10, "2024-01-06"),
        sale(1, "2024-02-01", 12, "2024-03-02"),
        sale(2, "2024-01-09", None, "2024-02-01"),
        sale(2, "2024-01-09", None, "2024-02-01"),
    ]
    found = revenue.revenue_restatement(spark, tables(spark, scratch, rows)).collect()
    got = {
        (r.sale_month.month, r.known_month.month): (r.sale_count, r.amount_total, r.amount_change)
        for r in found
    }
    assert got == {
        (1, 1): (1, 10, 10),
        (1, 2): (2, 10, 0),
        (1, 3): (1, None, -10),
        (2, 3): (1, 12, 12),
    }


def test_last_known_month_has_the_latest_versions(spark, data_root):
    folder = f"{data_root}/odd"
    restated = revenue.revenue_restatement(spark, folder)
    last = restated.agg(F.max("known_month")).first()[0]
    now = restated.where(F.col("known_month") == F.lit(last))
    latest = sales.sales_latest_version(spark, folder).groupBy(
        F.trunc("sale_date", "month").alias("sale_month")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("sale_amount").alias("total"))
    columns = ["sale_month", "sale_count", "amount_total"]
    assert {tuple(r) for r in now.select(columns).collect()} == {tuple(r) for r in latest.collect()}


def test_follow_ups_are_credited_to_the_original_and_cycles_rejected(spark, scratch):
    rows = [
        sale(1, "2024-01-05", 100, "2024-01-06"),
        sale(2, "2024-02-05", -30, "2024-02-06", parent=1, customer=2),
        sale(3, "2024-03-05", 5, "2024-03-06", parent=2, customer=2),
        sale(4, "2024-01-07", 7, "2024-01-08", parent=99, customer=3),
        sale(5, "2024-01-07", 7, "2024-01-08", parent=6),
        sale(6, "2024-01-07", 7, "2024-01-08", parent=5),
        sale(7, None, None, "2024-01-08", customer=None),
    ]
    customers = [(1, "Ann", " North\t"), (1, "Ann", "north"), (2, "Bo", "east"), (3, "C", "a"), (3, "C", "b")]
    folder = tables(spark, f"{scratch}/tables", rows, customers)
    got = revenue.net_sales_by_region_month(spark, folder, f"{scratch}/out").collect()
    january = dt.date(2024, 1, 1)
    assert {tuple(r) for r in got} == {
        ("NORTH", january, 1, 2, 100, 75),
        (None, january, 1, 0, 7, 7),
        (None, None, 1, 0, None, None),
    }
    rejected = spark.read.parquet(f"{scratch}/out/quarantine/version-00000001").collect()
    assert {r.sale_id for r in rejected} == {5, 6}
    assert spark.table("staged_sale_chains").count() == 7


def test_net_amounts_add_up_to_all_counted_sales(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    net = revenue.net_sales_by_region_month(spark, folder, scratch).agg(F.sum("net_amount")).first()[0]
    rejected = spark.read.parquet(f"{scratch}/quarantine/version-00000001").select("sale_id")
    counted = sales.sales_latest_version(spark, folder).join(rejected, "sale_id", "left_anti")
    assert net == counted.agg(F.sum("sale_amount")).first()[0]
