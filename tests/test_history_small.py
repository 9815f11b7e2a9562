"""History jobs on hand-built versions: exact-time reads, ties, NULL timestamps and
retention edges."""

import datetime as dt

from helpers import write_tables
from ledgerlake.plans import history

DDL = "id bigint, data string, created_at timestamp_ntz, version_ts timestamp_ntz"
C = dt.datetime(2024, 1, 1)


def ts(month, day=1):
    return dt.datetime(2024, month, day)


VERSIONS = [
    (1, "a", C, ts(1)), (1, "b", C, ts(3, 31)), (1, "c", C, ts(6, 30)), (1, "d", C, ts(7)),
    (2, "x", C, ts(2)), (2, "y", C, ts(2)), (2, None, C, ts(2)),
    (3, "only old", C, ts(1)),
    (4, "never", C, None),
    (5, "late", C, ts(5)),
    (6, None, C, ts(1)), (6, None, C, ts(5)),
    (1, "a", C, ts(1)),
]


def test_as_of_changes_and_retention(spark, scratch):
    tables = write_tables(spark, scratch, {"record_versions": (VERSIONS, DDL)})
    state = {r.id: r.data for r in history.history_as_of(spark, tables, "2024-06-30 00:00:00").collect()}
    assert state == {1: "c", 2: "y", 3: "only old", 5: "late", 6: None}
    changes = {r.id: (r.change, r.data_before, r.data_after) for r in history.history_changes_between(spark, tables).collect()}
    assert changes == {1: ("changed", "b", "c"), 5: ("added", None, "late")}
    kept_df = history.history_retention(
        spark, tables, now="2024-06-01 00:00:00", retention_days=1, output_dir=f"{scratch}/kept"
    )
    kept = sorted(((r.id, r.data) for r in kept_df.collect()), key=str)
    assert kept == sorted(
        [(1, "b"), (1, "c"), (1, "d"), (2, "x"), (2, "y"), (2, None), (3, "only old"), (5, "late"), (6, None)],
        key=str,
    )
    # Reads at or after the cutoff see the same state on the kept rows as on all rows.
    source = spark.read.parquet(f"{tables}/record_versions.parquet")
    for at in ["2024-05-31 00:00:00", "2024-06-15 00:00:00", "2030-01-01 00:00:00"]:
        a = sorted(map(tuple, history.build_as_of(kept_df, at).collect()), key=str)
        b = sorted(map(tuple, history.build_as_of(source, at).collect()), key=str)
        assert a == b


def test_timestamped_load_replaces_and_stamps(spark, scratch):
    tables = write_tables(spark, scratch, {"record_versions": (VERSIONS, DDL)})
    out = f"{scratch}/loaded"
    history.timestamped_load(spark, tables, output_dir=out).count()
    rows = history.timestamped_load(spark, tables, now="2025-01-01 12:00:00", output_dir=out).collect()
    assert len(rows) == len(VERSIONS)
    assert {r.created_at for r in rows} == {dt.datetime(2025, 1, 1, 12)}


def test_time_shift_keeps_gaps_to_the_microsecond(spark):
    rows = [
        (1, "a", dt.datetime(2020, 2, 28, 1, 2, 3, 456789), dt.datetime(2020, 3, 1, 0, 0, 0, 1)),
        (1, "a", dt.datetime(2020, 2, 28, 1, 2, 3, 456789), dt.datetime(2020, 3, 1, 0, 0, 0, 1)),
        (2, None, None, dt.datetime(2024, 3, 1)),
        (3, "c", dt.datetime(2021, 1, 1), None),
    ]
    now = dt.datetime(2025, 1, 1, 12)
    moved = history.build_time_shift(spark.createDataFrame(rows, DDL), now).collect()
    gap = now - dt.datetime(2024, 3, 1)
    assert [tuple(r) for r in moved] == [
        (i, d, *(None if t is None else t + gap for t in times)) for i, d, *times in rows
    ]


def test_time_shift_without_times_moves_nothing(spark):
    rows = [(1, "a", dt.datetime(2020, 1, 1), None)]
    table = spark.createDataFrame(rows, DDL)
    assert [tuple(r) for r in history.build_time_shift(table).collect()] == rows
    assert history.build_time_shift(table.limit(0)).count() == 0
