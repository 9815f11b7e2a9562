"""Account histories against a plain per-account loop, with accounts cut into time ranges."""

import datetime as dt
import random

import pytest

from helpers import bag, write_tables
from ledgerlake.operators.ranges import RANGE, cut_hot_keys
from ledgerlake.plans import accounts
from ledgerlake.sources.tables import SCHEMAS

VERSION = (
    "account_number string, platform string, valid_from timestamp_ntz, person_id bigint, "
    "code string, map_id bigint, start_date date, batch_id bigint, incremental boolean"
)
DAY = dt.datetime(2024, 1, 1)


def random_versions(count: int) -> list[tuple]:
    """Late rows, ties and repeats; one account holds most of the rows."""
    rng = random.Random(7)
    rows = []
    for person_id in range(count):
        account = "busy" if rng.random() < 0.8 else f"a{rng.randrange(5)}"
        at = DAY + dt.timedelta(hours=rng.randrange(count))
        state = (rng.choice(["x", "y", None]), rng.choice([1, None]), None)
        rows.append((account, "p", at, person_id, *state, rng.randrange(4), rng.random() < 0.7))
    return rows + rows[: count // 4]


def expected_intervals(rows: list[tuple]) -> list[tuple]:
    best: dict = {}
    for row in rows:
        at = row[:3]
        if at not in best or (row[8], row[3]) > (best[at][8], best[at][3]):
            best[at] = row
    kept: dict = {}
    for at in sorted(best):
        states = kept.setdefault(at[:2], [])
        if not states or states[-1][4:7] != best[at][4:7]:
            states.append(best[at])
    out = []
    for states in kept.values():
        ends = [*(x[2] for x in states[1:]), None]
        out += [(*x[:3], end, *x[3:8]) for x, end in zip(states, ends, strict=True)]
    return out


@pytest.mark.parametrize("most_rows", [10, 1_000_000])
def test_intervals_equal_a_loop_over_each_account(spark, most_rows):
    rows = random_versions(400)
    got = accounts.build_intervals(spark.createDataFrame(rows, VERSION), most_rows)
    assert bag(got.collect()) == bag(expected_intervals(rows))


def test_only_hot_keys_are_cut_and_ranges_follow_the_order(spark):
    rows = [("hot", x) for x in range(1000)] + [("cold", x) for x in range(5)]
    cut = cut_hot_keys(spark.createDataFrame(rows, "k string, x int"), ["k"], "x", 100, ranges=10)
    found = sorted(cut.collect(), key=lambda r: (r.k, r.x))
    assert {r[RANGE] for r in found if r.k == "cold"} == {0}
    ranges = [r[RANGE] for r in found if r.k == "hot"]
    assert ranges == sorted(ranges) and set(ranges) == set(range(1, 11))
    assert max(ranges.count(x) for x in set(ranges)) < 150


def test_rows_without_key_or_time_are_quarantined(spark, scratch):
    increment = [
        (1, "a", "p", "x", 1, None, 5, DAY),
        (2, None, "p", "x", 1, None, 5, DAY),
        (3, "a", None, "x", 1, None, 5, DAY),
        (4, "a", "p", "x", 1, None, 5, None),
    ]
    tables = {
        "person_increments": (increment, SCHEMAS["person_increments"]),
        "person_master": ([], SCHEMAS["person_master"]),
    }
    folder = write_tables(spark, f"{scratch}/tables", tables)
    got = accounts.account_history_intervals(spark, folder, f"{scratch}/out")
    assert [(r.person_id, r.valid_to) for r in got.collect()] == [(1, None)]
    rejected = spark.read.parquet(f"{scratch}/out/quarantine/version-00000001")
    assert {r.person_id for r in rejected.collect()} == {2, 3, 4}
