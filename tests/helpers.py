"""Comparison of Spark results with DuckDB statements over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = [
    "shop_sales", "customer_dim", "platform_systems", "system_overrides", "person_master",
    "person_increments", "staff", "order_documents", "order_dates", "record_versions",
]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_bag(df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols
    a, b = bag(got), bag(expected)
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    assert a == b, f"spark-only {only_spark}; sql-only {only_sql}"


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small test tables ({name: (rows, ddl)}) as ``<folder>/<name>.parquet``."""
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
