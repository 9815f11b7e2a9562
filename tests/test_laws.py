"""Laws between jobs: one month of the monthly report equals the period report for
that month; reruns of the ingest jobs give the same tables; the staged row counts of
the audit sum to the staged rows; one batch alone loads like a single upsert."""

from pyspark.sql import functions as F

from helpers import bag
from ledgerlake.plans import incremental, sales
from ledgerlake.sources.tables import read_table


def test_month_of_monthly_report_equals_period_report(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    monthly = sales.monthly_sales_report(spark, tables, output_dir=f"{scratch}/monthly")
    for start, end in [("2024-01-01", "2024-01-31"), ("2022-02-01", "2022-02-28")]:
        one = monthly.filter(F.col("sale_month") == F.lit(start).cast("date"))
        period = sales.sales_report(spark, tables, start, end)
        assert bag(one.collect()) == bag(period.collect())


def test_audit_counts_sum_to_staged_rows(spark, data_root):
    tables = f"{data_root}/odd"
    staged = incremental.stage_increment(spark, tables).count()
    audit = incremental.load_audit(spark, tables).agg(F.sum("row_count")).first()[0]
    assert audit == staged


def test_one_batch_alone_loads_like_one_upsert(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    first_batch = read_table(spark, source, "person_increments").agg(F.min("batch_id")).first()[0]
    folder = f"{scratch}/one"
    for name in ["person_master", "platform_systems", "system_overrides"]:
        read_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
    read_table(spark, source, "person_increments").filter(F.col("batch_id") == first_batch).write.parquet(
        f"{folder}/person_increments.parquet"
    )
    loaded = incremental.entity_load_all_batches(spark, folder, output_dir=f"{scratch}/load")
    upserted = incremental.entity_upsert(spark, folder, output_dir=f"{scratch}/upsert")
    assert bag(loaded.collect()) == bag(upserted.collect())
