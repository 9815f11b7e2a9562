"""Incremental load on five sample rows with hand-worked results and on rows built to
hit every outcome."""

import datetime as dt

from helpers import write_tables
from ledgerlake.plans import incremental

INC_DDL = (
    "person_id bigint, account_number string, platform string, code string, map_id bigint, "
    "start_date date, batch_id bigint, insert_timestamp timestamp_ntz"
)
TARGET_DDL = (
    "person_id bigint, account_number string, platform string, code string, map_id bigint, "
    "start_date date, system_id bigint, change_operation string, batch_id bigint, "
    "insert_timestamp timestamp_ntz, update_timestamp timestamp_ntz"
)
SYSTEMS_DDL = "rec_sys_id bigint, mpi_tpc_prd_platform string"
OVERRIDES_DDL = "system_id bigint, platform string, account_prefix bigint, account_sign bigint"

T0 = dt.datetime(2023, 1, 1, 8)
T1 = dt.datetime(2023, 6, 1, 8)
SYSTEMS = [(1, "Rise_EOS"), (2, "Elastic_EOS"), (3, "SWL_EOS"), (4, "SWL_DDS"), (5, "SWL_AMS")]
OVERRIDES = [
    (5, "Rise_EOS", 55000000000, -1),
    (3, "Elastic_EOS", 33000000000, -1),
    (42, "SWL_EOS", 42000000000, -1),
    (42, "SWL_DDS", 42000000000, -1),
    (42, "SWL_AMS", 42000000000, -1),
]


def day(n):
    return dt.date(2023, 1, n)


def seed(spark, folder, increments=None, target=None):
    increments = increments or [
        (101, "ACC123", "Rise_EOS", "Code1", 1, day(1), 10, T1),
        (102, "ACC124", "Elastic_EOS", "Code2", 2, day(2), 10, T1),
        (103, "ACC125", "SWL_EOS", "Code3", 3, day(3), 10, T1),
        (104, "ACC126", "SWL_DDS", "Code4", 4, day(4), 10, T1),
        (105, "ACC127", "SWL_AMS", "Code5", 5, day(5), 10, T1),
    ]
    target = target if target is not None else [
        (201, "ACC123", "Rise_EOS", "Code1", 1, day(1), 1, "U", 1, T0, T0),
        (202, "ACC124", "Elastic_EOS", "Code2", 2, day(2), 2, "U", 1, T0, T0),
        (203, "ACC125", "SWL_EOS", "Code3", 3, day(3), 3, "U", 1, T0, T0),
    ]
    return write_tables(
        spark,
        folder,
        {
            "person_increments": (increments, INC_DDL),
            "person_master": (target, TARGET_DDL),
            "platform_systems": (SYSTEMS, SYSTEMS_DDL),
            "system_overrides": (OVERRIDES, OVERRIDES_DDL),
        },
    )


def test_system_lookup_appends_extra_mappings(spark, scratch):
    tables = seed(spark, scratch)
    rows = incremental.system_lookup(spark, tables).collect()
    assert len(rows) == 10
    derived = sorted((r.system_id, r.account_prefix, r.account_sign) for r in rows if r.account_sign == 1)
    assert derived == [(i, i * 1_000_000_000, 1) for i in range(1, 6)]


def test_seed_upsert_updates_three_and_inserts_two(spark, scratch):
    tables = seed(spark, scratch)
    staged = {r.account_number: r for r in incremental.stage_increment(spark, tables).collect()}
    assert {a: (r.system_id, r.change_operation, r.rn) for a, r in staged.items()} == {
        "ACC123": (1, "U", 1), "ACC124": (2, "U", 1), "ACC125": (3, "U", 1),
        "ACC126": (4, "I", 1), "ACC127": (5, "I", 1),
    }
    result = {r.account_number: r for r in incremental.entity_upsert(spark, tables).collect()}
    assert {a: (r.person_id, r.change_operation) for a, r in result.items()} == {
        "ACC123": (101, "U"), "ACC124": (102, "U"), "ACC125": (103, "U"),
        "ACC126": (104, "I"), "ACC127": (105, "I"),
    }
    # Updated rows keep their original insert time and take the batch row's time.
    assert result["ACC123"].insert_timestamp == T0
    assert result["ACC123"].update_timestamp == T1
    assert result["ACC126"].insert_timestamp == T1


def test_every_outcome_and_null_keys(spark, scratch):
    target = [
        (1, "A", "Rise_EOS", "c", 1, day(1), 1, "I", 1, T0, T0),
        (2, "B", "Elastic_EOS", "c", 2, day(1), 2, "I", 1, T0, None),
    ]
    increments = [
        (11, "A", "Rise_EOS", None, 1, None, 10, T1),       # updated, code set to NULL
        (12, "A", "SWL_EOS", "x", 1, day(2), 10, T1),       # flagged U, nothing to update
        (13, "B", "Elastic_EOS", "x", 9, day(2), 10, T1),   # flagged I, key already held
        (14, "C", "Rise_EOS", "x", 1, day(2), 11, T1),      # inserted
        (15, None, "Rise_EOS", "x", 1, day(2), 11, T1),     # NULL account: inserted
        (16, "C", "Rise_EOS", "y", 1, day(2), 11, T0),      # older duplicate key: dropped
        (17, "D", "Nope", "x", 1, day(2), 11, None),        # unknown platform, NULL time
    ]
    tables = seed(spark, scratch, increments, target)
    audit = {(r.batch_id, r.outcome): r.row_count for r in incremental.load_audit(spark, tables).collect()}
    assert audit == {
        (10, "updated"): 1, (10, "skipped_update"): 1, (10, "skipped_insert"): 1,
        (11, "inserted"): 3,
    }
    result = incremental.entity_upsert(spark, tables).collect()
    assert len(result) == 5
    updated = [r for r in result if r.account_number == "A"][0]
    assert (updated.person_id, updated.code, updated.start_date) == (11, None, None)
    assert sorted(r.person_id for r in result if r.change_operation == "I") == [2, 14, 15, 17]
    flagged = {r.person_id: r.reason for r in incremental.increment_validation(spark, tables).collect()}
    assert flagged == {15: "null_key", 17: "unknown_platform"}


def test_batch_by_batch_load_resumes_to_the_same_target(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    whole = incremental.entity_load_all_batches(spark, tables, output_dir=f"{scratch}/whole")
    partial_dir = f"{scratch}/resumed"
    incremental.entity_load_all_batches(spark, tables, output_dir=partial_dir, stop_after=1)
    resumed = incremental.entity_load_all_batches(spark, tables, output_dir=partial_dir)
    assert resumed.exceptAll(whole).count() == 0
    assert whole.exceptAll(resumed).count() == 0
    audits = spark.read.parquet(f"{partial_dir}/audit/*/*")
    assert audits.count() > 0
