"""Batch loads through the change log against upserting each batch into the whole target."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import bag, write_tables
from ledgerlake.plans import incremental
from ledgerlake.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2024, 1, 1)
PLATFORMS = ["p1", "p2", "p3", None]
BATCHES = 3


def person_tables(spark, folder):
    """Busy and repeated accounts, null keys, ties and late rows in a few batches."""
    rng = random.Random(11)

    def row(person_id, batch, at):
        account = rng.choice(["busy", "busy", *map(str, range(20)), None])
        return person_id, account, rng.choice(PLATFORMS), rng.choice("xyz"), rng.randrange(3), None, batch, at

    master = []
    for i in range(60):
        *first, batch, at = row(i, 0, T0)
        master.append((*first, 1, "I", batch, at, None))
    changes = []
    for i in range(100):
        late = dt.timedelta(days=rng.randrange(40))
        changes.append(row(1000 + i, 1 + i % BATCHES, rng.choice([T0 + late, T0, None])))
    return write_tables(
        spark,
        folder,
        {
            "person_master": (master, SCHEMAS["person_master"]),
            "person_increments": (changes + changes[:9], SCHEMAS["person_increments"]),
            "platform_systems": ([(1, "p1"), (2, "p2"), (3, "p1")], SCHEMAS["platform_systems"]),
            "system_overrides": ([(7, "p3", 1, 1)], SCHEMAS["system_overrides"]),
        },
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return person_tables(spark, str(tmp_path_factory.mktemp("person")))


def targets_by_upsert(spark, tables):
    """The target after each batch, every one written whole."""
    increment = read_table(spark, tables, "person_increments")
    lookup = incremental.system_lookup(spark, tables)
    target = read_table(spark, tables, "person_master").select(*incremental.TARGET_COLUMNS)
    for batch in range(1, BATCHES + 1):
        staged = incremental.build_stage_increment(increment.where(F.col("batch_id") == batch), lookup, target)
        target = incremental.build_entity_upsert(target, staged).checkpoint()
        yield batch, target


def test_resumed_feed_leads_to_the_target_after_every_batch(spark, tables, scratch):
    incremental.account_change_feed(spark, tables, scratch, stop_after=1)
    feed = incremental.account_change_feed(spark, tables, scratch)
    keys = feed.select("batch_id", "row_origin", "row_id")
    assert keys.distinct().count() == feed.count() > 0
    master = read_table(spark, tables, "person_master")
    for batch, target in targets_by_upsert(spark, tables):
        followed = incremental.changed_target(master, feed.where(F.col("batch_id") <= batch))
        assert bag(followed.select(*incremental.TARGET_COLUMNS).collect()) == bag(target.collect())
    # the load shares the folder and has nothing left to do
    loaded = incremental.entity_load_all_batches(spark, tables, scratch)
    assert bag(loaded.collect()) == bag(target.collect())
    assert spark.read.parquet(f"{scratch}/changes/*/*").count() == feed.count()


@pytest.mark.parametrize("target_rows", [20, 5000])
def test_rows_written_follow_the_batches_not_the_target(spark, tables, scratch, target_rows):
    same = (F.lit("p1"), F.lit("x"), F.lit(1).cast("bigint"), F.lit(None).cast("date"))
    person = ["person_id", "account_number", "platform", "code", "map_id", "start_date"]
    rows = spark.range(target_rows).select("id", F.col("id").cast("string"), *same).toDF(*person)
    now = F.lit(T0).cast("timestamp_ntz")
    rows = rows.withColumns({"batch_id": F.lit(0).cast("bigint"), "insert_timestamp": now})
    target = rows.withColumns(
        {"system_id": F.lit(1).cast("bigint"), "change_operation": F.lit("I"), "update_timestamp": now}
    )
    increment = rows.where("person_id < 10").withColumn("batch_id", F.col("person_id") % 2)
    lookup = incremental.system_lookup(spark, tables)
    applied = incremental.apply_pending(spark, scratch, increment, target, lookup)
    assert [spark.read.parquet(x.changes).count() for x in applied] == [5, 5]


def test_changed_start_tables_are_loaded_from_the_start(spark, tables, scratch):
    increment = read_table(spark, tables, "person_increments").where("batch_id = 1")
    lookup = incremental.system_lookup(spark, tables)
    master = read_table(spark, tables, "person_master")
    first = incremental.apply_pending(spark, scratch, increment, master, lookup)
    assert incremental.apply_pending(spark, scratch, increment, master, lookup) == first
    smaller = master.where("person_id % 2 = 0")
    assert incremental.apply_pending(spark, scratch, increment, smaller, lookup) != first


def test_a_batch_more_costs_few_jobs(spark, tables, scratch):
    """All batches are worked out and written together; one more costs no job of its own."""
    master, lookup = read_table(spark, tables, "person_master"), incremental.system_lookup(spark, tables)
    rows = read_table(spark, tables, "person_increments")
    jobs = {}
    for batches in (2, 7):
        spark.sparkContext.setJobGroup(f"load-{batches}", "")
        increment = rows.withColumn("batch_id", F.col("person_id") % batches)
        applied = incremental.apply_pending(spark, f"{scratch}/{batches}", increment, master, lookup)
        assert len(applied) == batches
        jobs[batches] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"load-{batches}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[7] == jobs[2]


def test_a_changed_batch_undoes_the_later_ones(spark, tables, scratch):
    """Batch 2 changes nothing at first: its only row has a known key and another map."""
    master, lookup = read_table(spark, tables, "person_master"), incremental.system_lookup(spark, tables)
    schema = SCHEMAS["person_increments"]
    rows = [(1, "new", "p1", "x", 1, None, 1, T0), (2, "new", "p1", "x", 2, None, 2, T0),
            (3, "other", "p1", "x", 1, None, 3, T0)]

    def load(increments):
        applied = incremental.apply_pending(spark, scratch, spark.createDataFrame(increments, schema), master, lookup)
        assert applied == incremental.committed_progress(spark, scratch)
        found = incremental.read_changes(spark, applied, master).select("batch_id", "person_id", "change_operation")
        return sorted(map(tuple, found.collect()))

    assert load(rows) == [(1, 1, "I"), (3, 3, "I")]
    assert load([rows[0], (2, "new", "p1", "y", 1, None, 2, T0)]) == [(1, 1, "I"), (2, 2, "U")]


def test_batches_are_staged_with_one_shuffle_of_each_table(spark, tables):
    lookup = incremental.system_lookup(spark, tables)
    increment, master = (read_table(spark, tables, x) for x in ("person_increments", "person_master"))
    plan = incremental.stage_batches(increment, lookup, master)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
