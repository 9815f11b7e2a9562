"""Steps between categories on a few built sales."""

import datetime as dt

from ledgerlake.plans.journeys import build_next_categories

DDL = "sale_id bigint, customer_id bigint, sale_date date, product_category string, loaded_at timestamp_ntz"


def test_steps_lead_from_day_to_day(spark):
    bought = [
        (1, 1, " Toys\n"), (1, 1, "toys"), (1, 3, "books"), (1, 3, "toys"), (1, 9, "books"),
        (2, 2, "toys"), (2, 4, "books"), (3, 5, "toys"), (None, 6, "toys"), (2, None, "toys"), (2, 8, None),
    ]
    rows = [
        (n, customer, day and dt.date(2024, 1, day), category, dt.datetime(2024, 2, 1))
        for n, (customer, day, category) in enumerate(bought)
    ]
    # sale 5 was first recorded with another category, and its last version came twice
    rows += [(5, 2, dt.date(2024, 1, 2), "garden", dt.datetime(2024, 1, 5)), rows[5]]
    got = sorted(tuple(r) for r in build_next_categories(spark.createDataFrame(rows, DDL)).collect())
    assert got == [("books", "books", 1, 1, 1.0), ("toys", "books", 3, 2, 1.0), ("toys", "toys", 1, 1, 1 / 3)]
