"""Properties of the incremental load on generated inputs: no target row is lost,
audit counts sum to the staged rows, and results do not depend on partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import bag
from ledgerlake.plans import incremental
from ledgerlake.sources.tables import read_table

PLATFORMS = ["Rise_EOS", "Elastic_EOS", "SWL_EOS", "Unknown", None]
ACCOUNTS = ["A", "B", "C", "A ", None]

account = st.sampled_from(ACCOUNTS)
platform = st.sampled_from(PLATFORMS)
map_id = st.one_of(st.none(), st.integers(1, 3))
stamp = st.one_of(st.none(), st.integers(0, 3).map(lambda h: dt.datetime(2024, 1, 1, h)))

target_rows = st.lists(st.tuples(account, st.sampled_from(PLATFORMS[:3]), st.integers(1, 3)), max_size=6)
increment_rows = st.lists(st.tuples(account, platform, map_id, stamp, st.integers(1, 2)), max_size=8)


def _write(spark, folder, targets, increments):
    from helpers import write_tables
    from test_incremental_small import INC_DDL, OVERRIDES, OVERRIDES_DDL, SYSTEMS, SYSTEMS_DDL, TARGET_DDL

    t0 = dt.datetime(2023, 1, 1)
    target = [
        (100 + i, a, p, "c", m, None, 1, "I", 1, t0, None) for i, (a, p, m) in enumerate(targets)
    ]
    inc = [
        (200 + i, a, p, "x", m, None, 10 * b, ts) for i, (a, p, m, ts, b) in enumerate(increments)
    ]
    return write_tables(
        spark,
        folder,
        {
            "person_increments": (inc, INC_DDL),
            "person_master": (target, TARGET_DDL),
            "platform_systems": (SYSTEMS, SYSTEMS_DDL),
            "system_overrides": (OVERRIDES, OVERRIDES_DDL),
        },
    )


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(targets=target_rows, increments=increment_rows)
def test_upsert_properties(spark, tmp_path_factory, targets, increments):
    folder = str(tmp_path_factory.mktemp("props"))
    tables = _write(spark, folder, targets, increments)
    staged = incremental.stage_increment(spark, tables)
    audit = incremental.load_audit(spark, tables)
    result = incremental.entity_upsert(spark, tables, output_dir=f"{folder}/out")
    original = read_table(spark, tables, "person_master")
    assert result.count() >= original.count()
    # Every original row survives with its key and insert time.
    kept = bag(original.select("account_number", "platform", "insert_timestamp").collect())
    new = bag(result.select("account_number", "platform", "insert_timestamp").collect())
    assert not (kept - new)
    total = audit.agg({"row_count": "sum"}).first()[0] or 0
    assert total == staged.count()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = incremental.entity_upsert(spark, tables, output_dir=f"{folder}/out3")
        assert bag(again.collect()) == bag(result.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
