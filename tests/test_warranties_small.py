"""Warranty cover of a few built sales."""

import datetime as dt
from decimal import Decimal

from ledgerlake.plans.warranties import build_warranty_cover, warranty_cover_by_month

DDL = "customer_id bigint, sale_date date, sale_amount decimal(10,2), sale_details string"


def test_cover_begins_and_ends_with_the_month(spark):
    def sale(customer, month, amount, warranty):
        return customer, dt.date(2024, month, 15), amount and Decimal(amount), f'{{"warranty": "{warranty}"}}'

    rows = [
        sale(1, 1, 10, "2 months"), sale(1, 2, None, "1 month"), sale(1, 4, 5, "lifetime"), sale(2, 3, None, "1 year"),
        sale(1, 1, 7, "0 months"), sale(1, 1, 7, "2  months"), sale(1, 5, 7, "none"), sale(3, 5, 1, "9" * 50 + " years"),
        (1, None, Decimal(3), '{"warranty": "1 year"}'), (1, dt.date(2024, 1, 1), Decimal(3), None),
    ]
    regions = spark.createDataFrame([(1, "NORTH"), (3, None)], "customer_id bigint, customer_region string")
    got = {
        (r.customer_region, r.month_end.month): (r.sale_count, r.amount_total)
        for r in build_warranty_cover(spark.createDataFrame(rows, DDL), regions).collect()
    }
    assert got == {
        ("NORTH", 1): (1, 10), ("NORTH", 2): (2, 10), ("NORTH", 4): (1, 5), ("NORTH", 5): (1, 5),
        (None, 3): (1, None), (None, 4): (1, None), (None, 5): (2, 1),
    }


def test_lifetime_cover_goes_on_to_the_latest_sale_of_any_kind(spark):
    rows = [
        (1, dt.date(2023, 11, 30), Decimal(10), '{"warranty": "lifetime"}'),
        (1, dt.date(2024, 2, 1), Decimal(3), "no json"), (None, dt.date(2024, 1, 1), None, '{"warranty": "1 month"}'),
    ]
    regions = spark.createDataFrame([(1, "NORTH")], "customer_id bigint, customer_region string")
    got = {tuple(r) for r in build_warranty_cover(spark.createDataFrame(rows, DDL), regions).collect()}
    ends = [dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    assert got == {("NORTH", end, 1, Decimal(10)) for end in ends} | {(None, ends[2], 1, None)}


def test_details_are_shuffled_once_and_parsed_once(spark, data_root):
    plan = warranty_cover_by_month(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    # a parse reads the text in a list and in an object
    assert plan.count("parseJson") == 2 and "Subquery" not in plan
    packed = next(line for line in plan.splitlines() if "struct(loaded_at" in line)
    assert packed.count("sale_details#") == 1 and "product_category" not in plan
