"""Session settings and shared scratch locations.

Jobs never create their own SparkSession; they take the caller's. ``tune`` applies the
runtime settings the jobs are designed around (adaptive execution with skew-join
splitting and partition coalescing). ``checkpoint_root`` returns the shared folder the
cluster names in ``spark.checkpoint.dir``; every snapshot, checkpoint and job output that
has no explicit location goes below it, never to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Enable adaptive query execution features the plans rely on at scale."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that snapshot or write results need a "
            "shared folder"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(root or fallback)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerlake/{name}-{uuid.uuid4().hex}"


#: Spark removes the shuffle files of a query when it ends, not some time later.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as parquet below the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but the re-read table carries its real
    file size as statistics, so iterative self-joins (pointer jumping) keep accurate
    join-size estimates instead of compounding the estimates of earlier rounds. The
    shuffle files behind the table are removed as soon as it is written.
    """
    return _write_and_read(df, scratch_path(df.sparkSession, name))


class RoundTable:
    """The state of an iterative job: every round's table replaces the one before it.

    ``keep`` writes a round like ``materialize`` and then removes the table that the last
    call wrote, so only the DataFrame of the latest call may be read.
    """

    def __init__(self, name: str) -> None:
        self._name = name
        self._path: str | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        last, self._path = self._path, scratch_path(spark, self._name)
        table = _write_and_read(df, self._path)
        if last:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(last)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return table
