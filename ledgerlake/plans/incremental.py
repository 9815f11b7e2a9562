"""Incremental person/account load.

Steps of one load:

1. ``build_system_lookup``: one row per source system, with an account prefix derived
   from its id and sign 1, plus the extra platform mappings appended (not substituted),
   so a platform may map to several systems.
2. ``build_stage_increment``: each increment row is enriched with the systems of its
   platform, flagged 'U' when the target already holds its (account_number, map_id) and
   'I' otherwise, and reduced to the newest row per (platform, account_number).
3. ``build_entity_upsert``: staged 'U' rows overwrite target rows with the same
   (account_number, platform); staged 'I' rows whose (account_number, platform) is new are
   appended. Because step 2 classifies on (account, map) and step 3 merges on
   (account, platform), a staged row can also be skipped; ``build_load_audit`` counts the
   four outcomes per batch.

Scale notes. The lookup is a few rows per source system and is broadcast after a size
check. Target-key lookups are joins against the distinct target keys; the busy account
is a hot key that adaptive skew-join handling splits. Newest-row selection is a
partial/final sort aggregate (``latest_per_key``), not a window sort per key.
"""

from __future__ import annotations

import json
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerlake.operators.approx import bounded_distinct_count
from ledgerlake.operators.joins import broadcast_if_small, flag_matches
from ledgerlake.operators.merge import apply_updates, new_rows
from ledgerlake.operators.windows import latest_in_place, latest_per_key
from ledgerlake.session import materialize, scratch_path
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.writers import (
    folder_names,
    is_directory,
    read_current,
    replace_table,
    write_texts,
)

# Multiplier turning a source-system id into its account-number prefix.
ACCOUNT_PREFIX_FACTOR = 1_000_000_000

TARGET_COLUMNS = [
    "person_id", "account_number", "platform", "code", "map_id", "start_date", "system_id",
    "change_operation", "batch_id", "insert_timestamp", "update_timestamp",
]
STAGED_COLUMNS = [*TARGET_COLUMNS, "rn"]
# Columns an update overwrites; account_number, platform and insert_timestamp are kept.
UPDATED_COLUMNS = [
    "person_id", "code", "map_id", "start_date", "system_id", "change_operation",
    "batch_id", "update_timestamp",
]
CLASSIFY_KEYS = ["account_number", "map_id"]
MERGE_KEYS = ["account_number", "platform"]
KEY_COLUMNS = ["account_number", "platform", "map_id"]
# Accounts are dealt into so many shares when many batches are staged together.
ACCOUNT_SHARES = 512
# Tasks that write the audit of many batches, each with a small file per batch.
AUDIT_TASKS = 16


def build_system_lookup(systems: DataFrame, overrides: DataFrame) -> DataFrame:
    derived = systems.select(
        F.col("rec_sys_id").alias("system_id"),
        F.col("mpi_tpc_prd_platform").alias("platform"),
        (F.col("rec_sys_id").cast("bigint") * F.lit(ACCOUNT_PREFIX_FACTOR).cast("bigint"))
        .alias("account_prefix"),
        F.lit(1).cast("bigint").alias("account_sign"),
    )
    extra = overrides.select("system_id", "platform", "account_prefix", "account_sign")
    return derived.unionByName(extra)


def system_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform lookup: derived prefix and sign per source system plus extra mappings."""
    return build_system_lookup(
        read_table(spark, tables_dir, "platform_systems"),
        read_table(spark, tables_dir, "system_overrides"),
    )


def _with_systems(increment: DataFrame, lookup: DataFrame) -> DataFrame:
    systems = broadcast_if_small(lookup.select("platform", "system_id"))
    return increment.join(systems, "platform", "left")


def _newest(
    candidates: DataFrame, operation: Column, keys: list[str], pick=latest_per_key, kept: tuple = ()
) -> DataFrame:
    staged = candidates.select(
        "person_id", "account_number", "platform", "code", "map_id", "start_date",
        "system_id",
        operation.alias("change_operation"),
        "batch_id", "insert_timestamp",
        F.col("insert_timestamp").alias("update_timestamp"),
        F.lit(1).alias("rn"),
        *kept,
    )
    # Newest insert_timestamp (NULL last), then greatest person_id, then smallest
    # system_id (NULL last).
    return pick(
        staged, keys, [F.col("insert_timestamp"), F.col("person_id"), -F.col("system_id")]
    ).select(*STAGED_COLUMNS, *kept)


def build_stage_increment(
    increment: DataFrame, lookup: DataFrame, target: DataFrame
) -> DataFrame:
    flagged = flag_matches(_with_systems(increment, lookup), target, CLASSIFY_KEYS, "__seen")
    operation = F.when(F.col("__seen"), F.lit("U")).otherwise(F.lit("I"))
    return _newest(flagged, operation, ["platform", "account_number"])


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "person_increments"),
        read_table(spark, tables_dir, "person_master"),
        system_lookup(spark, tables_dir),
    )


def stage_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged increment: enriched, flagged I/U, newest row per (platform, account).
    The staged rows are snapshotted (reliable checkpoint) so later writes to the target
    cannot change them."""
    increment, target, lookup = _inputs(spark, tables_dir)
    return build_stage_increment(increment, lookup, target).checkpoint(eager=True)


def build_entity_upsert(target: DataFrame, staged: DataFrame) -> DataFrame:
    """New target after applying the staged rows (see module docstring)."""
    updates = staged.filter(F.col("change_operation") == "U").select(
        *MERGE_KEYS, *UPDATED_COLUMNS
    )
    updated = apply_updates(target.select(*TARGET_COLUMNS), updates, MERGE_KEYS, UPDATED_COLUMNS)
    inserts = new_rows(
        staged.filter(F.col("change_operation") == "I").select(*TARGET_COLUMNS),
        target,
        MERGE_KEYS,
    )
    return updated.unionByName(inserts)


def build_load_audit(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged row count per (batch_id, outcome) against the original target."""
    return _count_outcomes(flag_matches(staged, target, MERGE_KEYS, "__held"))


def _count_outcomes(flagged: DataFrame) -> DataFrame:
    is_update = F.col("change_operation") == "U"
    outcome = (
        F.when(is_update & F.col("__held"), F.lit("updated"))
        .when(is_update, F.lit("skipped_update"))
        .when(~F.col("__held"), F.lit("inserted"))
        .otherwise(F.lit("skipped_insert"))
    )
    return flagged.groupBy("batch_id", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of the staged increment per batch: updated, inserted, skipped."""
    increment, target, lookup = _inputs(spark, tables_dir)
    staged = build_stage_increment(increment, lookup, target)
    return build_load_audit(target, staged)


def entity_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the staged increment to the person target and write the new target as one
    replacement (plus the outcome audit); returns the new target read back."""
    increment, target, lookup = _inputs(spark, tables_dir)
    staged = build_stage_increment(increment, lookup, target).checkpoint(eager=True)
    root = output_dir or scratch_path(spark, "entity_upsert")
    replace_table(build_load_audit(target, staged), f"{root}/audit")
    new_target = build_entity_upsert(target, staged)
    replace_table(new_target, f"{root}/target")
    return read_current(spark, f"{root}/target", new_target.schema)


def build_increment_validation(increment: DataFrame, lookup: DataFrame) -> DataFrame:
    """Increment rows that cannot be loaded cleanly, with the first failing check."""
    platforms = broadcast_if_small(
        lookup.select("platform").dropna().distinct().withColumn("__known", F.lit(True))
    )
    checked = increment.join(platforms, "platform", "left")
    reason = (
        F.when(
            F.col("account_number").isNull() | F.col("platform").isNull()
            | F.col("map_id").isNull(),
            F.lit("null_key"),
        )
        .when(F.col("__known").isNull(), F.lit("unknown_platform"))
        .when(F.col("insert_timestamp").isNull(), F.lit("null_timestamp"))
    )
    return (
        checked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("person_id", "batch_id", "account_number", "platform", "reason")
    )


def increment_validation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag increment rows that fail validation and write them to a quarantine table."""
    flagged = build_increment_validation(
        read_table(spark, tables_dir, "person_increments"), system_lookup(spark, tables_dir)
    )
    root = output_dir or scratch_path(spark, "increment_validation")
    replace_table(flagged, f"{root}/quarantine")
    return read_current(spark, f"{root}/quarantine", flagged.schema)


def target_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge keys (account_number, platform) held by more than one target row."""
    target = read_table(spark, tables_dir, "person_master").filter(
        F.col("account_number").isNotNull()
    )
    return (
        target.groupBy("account_number", "platform")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array_sort(F.collect_list("person_id")).alias("person_ids"),
        )
        .filter(F.col("row_count") > 1)
    )


def distinct_accounts_per_platform_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accounts per batch and platform, within 5% for every group
    (``operators.approx.bounded_distinct_count``)."""
    increment = read_table(spark, tables_dir, "person_increments")
    return bounded_distinct_count(
        increment, ["batch_id", "platform"], "account_number", "approx_accounts"
    )


#: A target row's name for good: the table that it came from and its person_id there.
ROW_KEY = ["row_origin", "row_id"]
CHANGE_COLUMNS = [
    "batch_id", *ROW_KEY, *[c for c in TARGET_COLUMNS if c != "batch_id"],
]
PROGRESS_SCHEMA = (
    "entry bigint, place bigint, batch_id bigint, changes string, row_count bigint, "
    "checksum bigint, basis bigint"
)


def _checksum(df: DataFrame) -> Column:
    return F.coalesce(F.sum(F.shiftright(F.xxhash64(*df.columns), 24)), F.lit(0))


def _progress_entries(spark: SparkSession, root: str) -> list[Row]:
    if not is_directory(spark, f"{root}/progress_log"):
        return []
    return spark.read.schema(PROGRESS_SCHEMA).json(f"{root}/progress_log").orderBy("entry").collect()


def _applied_batches(entries: list[Row]) -> list[Row]:
    """A batch applied again takes its old place and undoes the old ones from there on."""
    applied: list[Row] = []
    for x in entries:
        applied[x.place:] = [Row(batch_id=x.batch_id, changes=x.changes, row_count=x.row_count,
                                 checksum=x.checksum, basis=x.basis)]
    return applied


def committed_progress(spark: SparkSession, root: str) -> list[Row]:
    """The applied batches in order, each with the folder of its changes (none if it changed
    nothing), the number and checksum of its rows, and the checksum of the tables that the load
    started from."""
    return _applied_batches(_progress_entries(spark, root))


def read_changes(spark: SparkSession, applied: list[Row], target: DataFrame) -> DataFrame:
    """The change log of the ``applied`` batches: every row that a batch inserted or updated,
    with its values after the batch. ``target`` gives the columns' types."""
    schema = with_row_keys(target).select(*CHANGE_COLUMNS).schema
    folders = [x.changes for x in applied if x.changes]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def with_row_keys(initial: DataFrame) -> DataFrame:
    return initial.select(
        F.lit("master").alias("row_origin"), F.col("person_id").alias("row_id"), *TARGET_COLUMNS
    )


def changed_target(initial: DataFrame, changes: DataFrame) -> DataFrame:
    """The target with its row keys after ``changes``: each row's newest entry in the log, and
    the initial rows that have none."""
    newest = latest_in_place(changes.repartition(*ROW_KEY), ROW_KEY, [F.col("batch_id")])
    kept = with_row_keys(initial).join(newest.select(*ROW_KEY), ROW_KEY, "left_anti")
    return kept.unionByName(newest)


def _codes(*columns: pa.ChunkedArray) -> list[list]:
    """The columns with a number for each different value, NULL staying None."""
    both = pa.chunked_array([x for c in columns for x in c.chunks], columns[0].type).combine_chunks()
    codes = both.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    codes = [None if x != x else x for x in codes.tolist()]
    return [codes[: len(columns[0])], codes[len(columns[0]) :]]


def _classify(staged: pa.Table, target: pa.Table) -> pa.Table:
    """Stage the rows of some accounts, batch by batch.

    ``staged`` has the newest row per batch, platform and account, ``target`` the accounts'
    platforms and maps before the first batch. A row sees what earlier batches left: its
    operation is set, and ``__held`` says whether the target holds its account and platform.
    ``row_id`` and ``inserted_at`` name the target row that it updates if one of these batches
    inserted it."""
    staged = staged.drop_columns("__share").sort_by("batch_id")
    target = target.filter(pc.is_in(target["account_number"], staged["account_number"]))
    staged_keys, target_keys = zip(*(_codes(staged[c], target[c]) for c in KEY_COLUMNS), strict=True)
    maps: dict = {}
    for account, platform, map_id in zip(*target_keys, strict=True):
        maps.setdefault(account, {}).setdefault(platform, set()).add(map_id)
    operations, held, updated, inserted = [], [], [], {}
    keys = zip(staged["batch_id"].to_pylist(), *staged_keys, strict=True)
    for _, batch in groupby(enumerate(keys), lambda row: row[1][0]):
        changes = []
        for place, (_, account, platform, map_id) in batch:
            known = maps.get(account, {})
            is_update = map_id is not None and any(map_id in x for x in known.values())
            is_held = platform is not None and platform in known
            operations.append("U" if is_update else "I")
            held.append(is_held)
            updated.append(inserted.get((account, platform)) if is_update and is_held else None)
            if is_update == is_held and account is not None:
                changes.append((place, account, platform, map_id, is_update))
        for place, account, platform, map_id, is_update in changes:
            if platform is None:  # matches no later row, so it stays as it is
                maps.setdefault(account, {}).setdefault(None, set()).add(map_id)
                continue
            maps.setdefault(account, {})[platform] = {map_id}
            if not is_update:
                inserted[account, platform] = place
    places = pa.array(updated, pa.int64())
    at = staged.column_names.index("change_operation")
    staged = staged.set_column(at, "change_operation", pa.array(operations, pa.string()))
    staged = staged.append_column("__held", pa.array(held, pa.bool_()))
    staged = staged.append_column("row_id", staged["person_id"].take(places))
    return staged.append_column("inserted_at", staged["insert_timestamp"].take(places))


def stage_batches(increment: DataFrame, lookup: DataFrame, target: DataFrame) -> DataFrame:
    """All batches of ``increment`` staged in one pass, each against the target that the earlier
    ones leave (``_classify``).

    Rows of different accounts never meet in a load, so accounts are dealt to tasks first, and
    all steps run there without another shuffle. A busy one has no more rows in ``_classify`` than
    platforms per batch, and different maps in the target."""
    share = F.pmod(F.xxhash64("account_number"), F.lit(ACCOUNT_SHARES))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.withColumn("__share", share).repartition("__share")

    newest = _newest(
        _with_systems(dealt(increment), lookup),
        F.lit(None).cast("string"),
        ["__share", "batch_id", "platform", "account_number"],
        latest_in_place,
        ("__share",),
    )
    # columns of their own, as both tables may come from the same one
    keys = target.where("account_number is not null").select(*[F.col(c).alias(c) for c in KEY_COLUMNS])
    keys = dealt(keys).distinct()
    found = newest.drop("__share").withColumns(
        {"__held": F.lit(True), "row_id": F.col("person_id"), "inserted_at": F.col("insert_timestamp")}
    )
    schema = StructType([StructField(x.name, x.dataType) for x in found.schema])  # all may be NULL
    return newest.groupBy("__share").cogroup(keys.groupBy("__share")).applyInArrow(_classify, schema)


def build_changes(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Every row that the batches of ``stage_batches`` insert or update, with its values after
    the batch. ``target`` has row keys and is the one before the first batch."""
    is_update = F.col("change_operation") == "U"
    updates = staged.where(is_update & F.col("__held"))
    of_target = target.drop(*UPDATED_COLUMNS).join(
        updates.where("row_id is null").select(*MERGE_KEYS, *UPDATED_COLUMNS), MERGE_KEYS
    )
    inserted = F.lit("increment").alias("row_origin")
    of_batches = updates.where("row_id is not null").withColumns(
        {"row_origin": inserted, "insert_timestamp": F.col("inserted_at")}
    )
    inserts = staged.where(~is_update & ~F.col("__held")).withColumns(
        {"row_origin": inserted, "row_id": F.col("person_id")}
    )
    parts = [x.select(*CHANGE_COLUMNS) for x in (of_target, of_batches, inserts)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def apply_pending(
    spark: SparkSession,
    root: str,
    increment: DataFrame,
    initial: DataFrame,
    lookup: DataFrame,
    stop_after: int | None = None,
) -> list[Row]:
    """Bring the change log at ``root`` up to date with all of ``increment``, batch by batch,
    and return the applied batches (``committed_progress``).

    Batches that are applied with the rows they have now are left alone. From the first
    new or changed batch on, all are applied again to the state before it; all of them are if
    the initial target or the lookup changed. So the log always equals that of a load of the
    same tables from the start.

    What all pending batches change is worked out and written together, with a folder of audit
    and one of changes per batch, so the target is read once and a batch more costs no Spark job.
    Then each batch in turn is committed by a small entry of its own in the progress log; a
    batch without one is not applied.
    """
    basis = initial.agg(_checksum(initial)).first()[0] ^ lookup.agg(_checksum(lookup)).first()[0]
    batches = (
        increment.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("row_count"), _checksum(increment).alias("checksum"))
        .orderBy("batch_id")
        .collect()
    )
    entries = _progress_entries(spark, root)
    applied = _applied_batches(entries)
    same = 0
    for batch, old in zip(batches, applied, strict=False):
        if (*batch, basis) != (old.batch_id, old.row_count, old.checksum, old.basis):
            break
        same += 1
    applied, pending = applied[:same], batches[same:]
    if stop_after is not None:
        pending = pending[:stop_after]
    if not pending:
        return applied
    waiting = increment.filter(F.col("batch_id").between(pending[0].batch_id, pending[-1].batch_id))
    target = changed_target(initial, read_changes(spark, applied, initial)) if applied else with_row_keys(initial)
    staged = materialize(stage_batches(waiting, lookup, target), "staged-batches")
    # the folder's column is a copy, so that the files of a batch have all columns
    of_batch = F.col("batch_id").alias("batch")
    audit = _count_outcomes(staged).select("*", of_batch).repartition(AUDIT_TASKS, "batch")
    replace_table(audit, f"{root}/audit", partition_by=["batch"])
    changes = build_changes(target, staged).select("*", of_batch).hint("rebalance", "batch")
    written = replace_table(changes, f"{root}/changes", partition_by=["batch"])
    changed = folder_names(spark, written)
    log = {}
    for number, batch in enumerate(pending, entries[-1].entry + 1 if entries else 0):
        folder = f"batch={batch.batch_id}"
        commit = {"batch_id": batch.batch_id, "changes": f"{written}/{folder}" if folder in changed else None,
                  "row_count": batch.row_count, "checksum": batch.checksum, "basis": basis}
        entry = {"entry": number, "place": len(applied), **commit}
        log[f"{root}/progress_log/{number:08d}.json"] = json.dumps(entry)
        applied.append(Row(**commit))
    write_texts(spark, log)
    return applied


def entity_load_all_batches(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the incremental load batch by batch in ascending ``batch_id``.

    Each batch is staged against the target that the earlier ones leave; the rows that it changes
    are added to a change log, then the progress is committed. The target is the initial one with each
    row's newest entry in the log, so a batch costs writes for what it changes, however large
    the target is. A run started again with the same ``output_dir`` resumes after the last
    committed batch and picks up batches and rows that arrived since (``apply_pending``).
    ``stop_after`` stops after that many batches (for resumable runs in bounded steps).
    Returns the final target.
    """
    increment, initial, lookup = _inputs(spark, tables_dir)
    root = output_dir or scratch_path(spark, "entity_load_all_batches")
    applied = apply_pending(spark, root, increment, initial, lookup, stop_after)
    return changed_target(initial, read_changes(spark, applied, initial)).select(*TARGET_COLUMNS)


def account_change_feed(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Every change that the batch loads make to the person target, so that copies can follow
    it without rereading it.

    Runs what is pending of the batch load at ``output_dir`` (see ``entity_load_all_batches``,
    which can share the folder) and returns its change log. ``row_origin`` and ``row_id`` name
    the target row; its newest entry up to a batch is its state after that batch.
    """
    increment, initial, lookup = _inputs(spark, tables_dir)
    root = output_dir or scratch_path(spark, "account_change_feed")
    applied = apply_pending(spark, root, increment, initial, lookup, stop_after)
    return read_changes(spark, applied, initial)
