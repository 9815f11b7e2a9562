"""History of the person/account data: what was known of an account, and for how long.

The person target keeps only the newest state of an account. The states it went through are
still there as loaded rows: those of the target and all increments. ``build_intervals`` puts
them in order of time, whatever batch they came with, and drops those that repeat the state
before, so every interval stands for a real change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.ranges import MOST_ROWS, cut_hot_keys, neighbour
from ledgerlake.operators.windows import latest_per_key
from ledgerlake.session import materialize, scratch_path
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.writers import read_current, replace_table

ACCOUNT = ["account_number", "platform"]
#: Columns that make up an account's state.
STATE = ["code", "map_id", "start_date"]


def account_versions(target: DataFrame, increments: DataFrame) -> DataFrame:
    """Every row that gives an account's state, with its time (``valid_from``) and whether it
    came with an increment."""
    columns = [*ACCOUNT, "valid_from", "person_id", *STATE, "batch_id", "incremental"]
    held = target.withColumns(
        {
            "valid_from": F.coalesce("update_timestamp", "insert_timestamp"),
            "incremental": F.lit(False),
        }
    )
    received = increments.withColumns(
        {"valid_from": F.col("insert_timestamp"), "incremental": F.lit(True)}
    )
    return held.select(*columns).unionByName(received.select(*columns))


def build_intervals(versions: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Validity intervals per account and platform, without gaps or overlaps.

    Of versions at the same time one counts: an increment before a target row, then the
    greatest person_id. An account with more than ``most_rows`` versions is cut into ranges
    of time that pass their last version on, so no task sorts all of them.
    """
    single = latest_per_key(
        versions, [*ACCOUNT, "valid_from"], [F.col("incremental"), F.col("person_id")]
    ).drop("incremental")
    ranged = cut_hot_keys(materialize(single, "account-versions"), ACCOUNT, "valid_from", most_rows)
    state = F.struct(*STATE)
    changes = (
        neighbour(ranged, ACCOUNT, "valid_from", state, "__before")
        .where(F.col("__before").isNull() | ~state.eqNullSafe(F.col("__before")))
        .drop("__before")
    )
    ended = neighbour(changes, ACCOUNT, "valid_from", F.col("valid_from"), "valid_to", following=True)
    return ended.select(*ACCOUNT, "valid_from", "valid_to", "person_id", *STATE, "batch_id")


def account_history_intervals(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One gapless history of validity intervals per account and platform, from the person
    target and all increments.

    Written as a table of its own. Rows without account, platform or time can't be placed;
    they go to a quarantine table beside it.
    """
    versions = account_versions(
        read_table(spark, tables_dir, "person_master"),
        read_table(spark, tables_dir, "person_increments"),
    )
    root = output_dir or scratch_path(spark, "account_history")
    placed = F.col("account_number").isNotNull() & F.col("platform").isNotNull()
    placed &= F.col("valid_from").isNotNull()
    replace_table(versions.where(~placed), f"{root}/quarantine")
    history = build_intervals(versions.where(placed))
    replace_table(history, f"{root}/history")
    return read_current(spark, f"{root}/history", history.schema)
