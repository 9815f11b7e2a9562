"""Table helpers: replace with a new schema, conform partial and reordered inserts,
snapshots that ignore later writes to their source."""

import datetime as dt

from ledgerlake.plans import sales
from ledgerlake.sources.session_tables import (
    conform,
    create_or_replace_table,
    create_temp_table,
    insert_into,
    insert_into_temp,
    snapshot_temp_table,
)


def test_replace_then_insert_partial_and_reordered_columns(spark, scratch):
    path = f"{scratch}/t"
    create_or_replace_table(spark, path, "a bigint, b string")
    create_or_replace_table(spark, path, "id bigint, day date, note string")
    rows = spark.createDataFrame([("2024-02-29", 7)], "DAY string, id int")
    insert_into(rows, path, "id bigint, day date, note string")
    got = spark.read.parquet(path).collect()
    assert [tuple(r) for r in got] == [(7, dt.date(2024, 2, 29), None)]


def test_snapshot_ignores_later_source_changes(spark, scratch):
    path = f"{scratch}/src"
    spark.createDataFrame([(1,)], "x bigint").write.parquet(path)
    snap = snapshot_temp_table(spark.read.parquet(path), "snap_test")
    spark.createDataFrame([(2,)], "x bigint").write.mode("append").parquet(path)
    assert sorted(r.x for r in spark.table("snap_test").collect()) == [1]
    create_temp_table(spark, "staging_test", "x bigint, y string")
    insert_into_temp(spark, "staging_test", spark.createDataFrame([(5,)], "x int"))
    insert_into_temp(spark, "staging_test", conform(spark.createDataFrame([("b", 6)], "y string, x int"), "x bigint, y string"))
    assert sorted(tuple(r) for r in spark.table("staging_test").collect()) == [(5, None), (6, "b")]
    assert snap.count() == 1


def test_relative_dates_keep_the_gap_to_the_latest_sale(spark, data_root):
    staged = sales.relative_date_staging(spark, f"{data_root}/sf0.001", today="2030-06-30")
    rows = staged.collect()
    assert rows and max(r.sale_date for r in rows if r.sale_date) == dt.date(2030, 6, 30)
    dated = [r for r in rows if r.sale_date]
    assert all(dt.date(2030, 6, 30) - r.sale_date == dt.timedelta(days=r.days_before_today) for r in dated)
    undated = [r for r in rows if not r.sale_date]
    assert undated and all(r.days_before_today is None for r in undated)


def test_a_table_can_be_written_after_a_failed_write(spark, scratch):
    import pytest
    from pyspark.sql import functions as F

    from ledgerlake.sources.writers import read_current, replace_table

    path = f"{scratch}/table"
    replace_table(spark.range(3), path)
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("bigint")).alias("id"))
    with pytest.raises(Exception):
        replace_table(broken, path)
    assert read_current(spark, path).count() == 3
    replace_table(spark.range(5), path)
    assert read_current(spark, path).count() == 5
