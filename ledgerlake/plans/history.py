"""Versioned record history (``record_versions``): point-in-time reads, retention,
change listing and time-stamped loads.

The record table keeps every version of every record (id, data, created_at,
version_ts) instead of relying on a storage engine's time travel. A read "as of" a time
picks, per id, the newest version written at or before it; retention drops versions no
such read at or after the cutoff can return.

Scale notes. Latest-version selection is a partial/final sort aggregate
(``latest_per_key``), so an id with a very long history ships one row per task. Retention
needs, per id, only the newest version at or before the cutoff, another aggregate,
joined back on id; no window sorts a whole id's history in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.windows import latest_per_key
from ledgerlake.session import scratch_path
from ledgerlake.sources.session_tables import conform, create_or_replace_table, insert_into
from ledgerlake.sources.tables import read_table, schema_of
from ledgerlake.sources.writers import read_current, replace_table

RECORD_COLUMNS = ["id", "data", "created_at", "version_ts"]


def _ts(value) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def build_as_of(history: DataFrame, at) -> DataFrame:
    """State of each id at ``at``: the version with the greatest ``version_ts`` at or
    before it, ties to the greatest data (NULL lowest). NULL timestamps never count."""
    visible = history.filter(F.col("version_ts").isNotNull() & (F.col("version_ts") <= _ts(at)))
    return latest_per_key(
        visible.select(*RECORD_COLUMNS), ["id"], [F.col("version_ts"), F.col("data")]
    )


def history_as_of(spark: SparkSession, tables_dir: str, at="2024-06-30 00:00:00") -> DataFrame:
    """Rebuild the record table as it stood at ``at``."""
    return build_as_of(read_table(spark, tables_dir, "record_versions"), at)


def build_retention(history: DataFrame, cutoff) -> DataFrame:
    """Versions a read at or after ``cutoff`` may need: per id, every version from the
    newest one at or before the cutoff onward (all versions if none is that old)."""
    timed = history.filter(F.col("version_ts").isNotNull())
    anchor = (
        timed.filter(F.col("version_ts") <= _ts(cutoff))
        .groupBy("id")
        .agg(F.max("version_ts").alias("__anchor"))
    )
    return (
        timed.join(anchor, "id", "left")
        .filter(F.col("__anchor").isNull() | (F.col("version_ts") >= F.col("__anchor")))
        .select(*RECORD_COLUMNS)
    )


def history_retention(
    spark: SparkSession,
    tables_dir: str,
    now="2025-01-01 00:00:00",
    retention_days: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Drop versions no read within the retention window can need, and write the kept
    rows as the new version of the history table; returns them read back."""
    now_ts = dt.datetime.fromisoformat(now) if isinstance(now, str) else now
    cutoff = now_ts - dt.timedelta(days=retention_days)
    kept = build_retention(read_table(spark, tables_dir, "record_versions"), cutoff)
    target = output_dir or scratch_path(spark, "history_retention")
    replace_table(kept, target)
    return read_current(spark, target, schema_of("record_versions"))


def history_changes_between(
    spark: SparkSession,
    tables_dir: str,
    t1="2024-03-31 00:00:00",
    t2="2024-06-30 00:00:00",
) -> DataFrame:
    """Records whose state at ``t2`` is new or differs in data from their state at ``t1``."""
    history = read_table(spark, tables_dir, "record_versions")
    before = build_as_of(history, t1).select("id", F.col("data").alias("data_before"))
    after = build_as_of(history, t2).select(
        "id", F.col("data").alias("data_after"), F.col("version_ts").alias("version_ts_after")
    )
    joined = after.join(before.withColumn("__had", F.lit(True)), "id", "left")
    change = F.when(F.col("__had").isNull(), F.lit("added")).when(
        ~F.col("data_after").eqNullSafe(F.col("data_before")), F.lit("changed")
    )
    return (
        joined.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select("id", "change", "data_before", "data_after", "version_ts_after")
    )


def timestamped_load(
    spark: SparkSession,
    tables_dir: str,
    now="2025-01-01 12:00:00",
    output_dir: str | None = None,
) -> DataFrame:
    """Create the record table (id, data, created_at), replacing any old one, and append
    every history row stamped with the load time ``now`` (the session's local time
    when None); returns the table."""
    schema = "id bigint, data string, created_at timestamp_ntz"
    target = output_dir or scratch_path(spark, "timestamped_load")
    create_or_replace_table(spark, target, schema)
    stamp = F.localtimestamp() if now is None else _ts(now)
    rows = read_table(spark, tables_dir, "record_versions").select(
        "id", "data", stamp.alias("created_at")
    )
    insert_into(rows, target, schema)
    return spark.read.schema(schema).parquet(target)


def history_versions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record versions written per day and band of 1000 ids, to size retention windows.
    Repeated rows are one version; versions without a time form a day of their own."""
    versions = read_table(spark, tables_dir, "record_versions").distinct()
    band = F.col("id") - F.pmod("id", F.lit(1000))
    return versions.groupBy(
        F.col("version_ts").cast("date").alias("version_day"), band.alias("id_band")
    ).agg(F.count(F.lit(1)).alias("version_count"))


def build_time_shift(history: DataFrame, now=None) -> DataFrame:
    """``history`` with all times moved alike, so that the newest version is from ``now`` (the
    session's local time when None). Without any version time, nothing moves."""
    stamp = F.localtimestamp() if now is None else _ts(now)
    gap = history.select(F.coalesce(stamp - F.max("version_ts"), F.expr("INTERVAL '0' DAY")))
    moved = {x: F.col(x) + gap.scalar() for x in ("created_at", "version_ts")}
    return history.withColumns(moved)


def history_time_shift(
    spark: SparkSession, tables_dir: str, now="2025-01-01 12:00:00", output_dir: str | None = None
) -> DataFrame:
    """Reload the record history as fresh sample data: the newest version is stamped with the
    load time, and the time between any two stamps stays as it was. The table at
    ``output_dir`` takes the declared schema and replaces the version before it."""
    schema = schema_of("record_versions")
    shifted = build_time_shift(read_table(spark, tables_dir, "record_versions"), now)
    target = output_dir or scratch_path(spark, "history_time_shift")
    replace_table(conform(shifted, schema), target)
    return read_current(spark, target, schema)
