"""Order document jobs on hand-built documents, including malformed ones."""

from decimal import Decimal

DDL = "order_id bigint, order_data string"
DOCS = [
    (1, '{"items": [{"price": 140, "product": "anchor"}, {"product": "rope", "price": 155}], "order": {"amount": 295}, "customer": {"name": "Harbour Supply"}}'),
    (2, '{"order": {"amount": "410.5"}, "customer": {"name": "Quay Lights"}, "items": [{"product": "lamp", "price": 170.5}, {"price": "240", "product": "bell"}]}'),
    (3, '{"Customer": {"name": "Case Co"}, "order": {"amount": 100}, "items": []}'),
    (4, '{"customer": {"name": "No Items"}, "order": {"amount": null}}'),
    (5, '{"customer": {"name": "Trunc'),
    (6, None),
    (7, '{"customer": {"name": "Null Items"}, "order": {"amount": true}, "items": null}'),
    (1, '{"items": [{"price": 140, "product": "anchor"}, {"product": "rope", "price": 155}], "order": {"amount": 295}, "customer": {"name": "Harbour Supply"}}'),
]


def test_text_after_a_json_value_is_invalid(spark):
    from pyspark.sql import functions as F

    from ledgerlake.functions import json as js

    texts = {
        '{"a":1}': True, ' {"a": 1}\n': True, "[1, 2]": True, '"x"': True, "7": True,
        '{"a":1} trailing': False, '{"a":1}{"b":2}': False, "1,2": False, "1],[2": False,
        "1}": False, '1,"b":2': False, "": False, " ": False,
    }
    rows = spark.createDataFrame([(x,) for x in texts], "t string")
    got = {r.t: r.v for r in rows.select("t", js.is_valid(F.col("t")).alias("v")).collect()}
    assert got == texts
