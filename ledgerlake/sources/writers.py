"""Table writes that readers observe atomically.

A managed table is a folder of numbered versions (``version-00000001``, ...). A writer
adds the next version with a normal Spark write; Spark's output committer creates the
``_SUCCESS`` marker only after every task has committed, so a version is visible once,
whole. Readers pick the newest committed version: they see the old table or the new one,
never a mix, and an interrupted write leaves the previous version current.
Old versions are left in place for time travel and for the operator to expire.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "version-"
DRAFTS_AT_ONCE = 16


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path, jvm


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path, _ = _filesystem(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def folder_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the folders in the folder at ``path``."""
    fs, root, _ = _filesystem(spark, path)
    return {x.getPath().getName() for x in fs.listStatus(root) if x.isDirectory()}


def write_texts(spark: SparkSession, texts: dict[str, str]) -> None:
    """Write new small text files by path, which readers see whole or not at all and in the order
    given: none appears before all those ahead of it. Only their drafts are written side by side."""

    def draft(path: str):
        fs, target, jvm = _filesystem(spark, path)
        written = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{target.getName()}")
        stream = fs.create(written, True)
        stream.write(texts[path].encode())
        stream.close()
        return fs, written, target

    with ThreadPoolExecutor(DRAFTS_AT_ONCE) as pool:
        drafts = list(pool.map(draft, texts))
    for fs, written, target in drafts:
        if fs.exists(target) or not fs.rename(written, target):
            raise FileExistsError(f"cannot write {target}")


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of the managed table at ``path``, ascending."""
    fs, root, jvm = _filesystem(spark, path)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(_PREFIX):]))
    return sorted(versions)


def next_version(spark: SparkSession, path: str) -> int:
    """Number after all versions at ``path``, those that a failed write left included."""
    fs, root, _ = _filesystem(spark, path)
    names = [x.getPath().getName() for x in fs.listStatus(root)] if fs.exists(root) else []
    return 1 + max((int(x[len(_PREFIX):]) for x in names if x.startswith(_PREFIX)), default=0)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:08d}"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the managed table at ``path``."""
    spark = df.sparkSession
    target = version_path(path, next_version(spark, path))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_current(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the newest committed version of the managed table at ``path``."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(path, versions[-1]))


def append_table(df: DataFrame, path: str) -> str:
    """Append ``df`` to a plain parquet folder (used for quarantine and audit logs)."""
    df.write.mode("append").parquet(path)
    return path
