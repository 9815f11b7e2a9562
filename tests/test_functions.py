"""Column helpers on odd values: JSON type checks, rounding, whole-text matching,
array joining with NULL elements."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import json as js


def test_json_reads_check_types(spark):
    rows = [
        ('{"s": "x", "n": 2.5, "q": "-2.5", "b": true, "z": null, "a": [1, 2], "o": {"k": 1}}',),
        ("not json",),
        ("",),
        (None,),
        (' {"s": "é"}\n',),
    ]
    df = spark.createDataFrame(rows, "t string").select("t", js.parse(F.col("t")).alias("d"))
    got = df.select(
        js.is_valid(F.col("t")).alias("valid"),
        js.string_at(F.col("d"), "$.s").alias("s"),
        js.string_at(F.col("d"), "$.n").alias("n_as_string"),
        js.whole_at(F.col("d"), "$.n").alias("n"),
        js.whole_at(F.col("d"), "$.q").alias("q"),
        js.whole_at(F.col("d"), "$.b").alias("b"),
        js.double_at(F.col("d"), "$.z").alias("z"),
        F.size(js.array_at(F.col("d"), "$.a")).alias("a"),
        js.array_at(F.col("d"), "$.o").isNull().alias("o_not_array"),
        js.canonical_text(F.col("t")).alias("c"),
    ).collect()
    first = got[0]
    assert first.valid is True and first.s == "x" and first.n_as_string is None
    assert first.n == Decimal(3) and first.q == Decimal(-3) and first.b is None
    assert first.z is None and first.a == 2 and first.o_not_array is True
    assert first.c == '{"a":[1,2],"b":true,"n":2.5,"o":{"k":1},"q":"-2.5","s":"x","z":null}'
    assert [r.valid for r in got[1:]] == [False, False, None, True]
    assert got[4].s == "é" and got[4].c == '{"s":"é"}'
