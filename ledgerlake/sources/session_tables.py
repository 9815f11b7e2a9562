"""Typed tables created, replaced, inserted into and snapshotted from jobs.

* ``create_or_replace_table``  an empty table with a declared schema at a path,
  discarding any old rows and schema;
* ``create_temp_table``        an empty session table (temp view) with a schema;
* ``snapshot_temp_table``      a query's rows frozen as a session table: the rows are
  written by a reliable checkpoint in the shared checkpoint folder, so later writes to
  the query's sources do not change them and a lost executor does not lose them;
* ``conform``                  rows cast and reordered by column name to a target
  schema (missing columns NULL), e.g. ISO date strings to dates;
* ``insert_into``              conformed rows appended to a table at a path;
* ``insert_into_temp``         conformed rows appended to a session table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def create_or_replace_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    empty = spark.createDataFrame([], _schema(schema))
    empty.write.mode("overwrite").parquet(path)
    return spark.read.schema(empty.schema).parquet(path)


def create_temp_table(spark: SparkSession, name: str, schema: StructType | str) -> DataFrame:
    empty = spark.createDataFrame([], _schema(schema))
    empty.createOrReplaceTempView(name)
    return spark.table(name)


def snapshot_temp_table(df: DataFrame, name: str) -> DataFrame:
    frozen = df.checkpoint(eager=True)
    frozen.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    target = _schema(schema)
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in target.fields:
        source = present.get(field.name.lower())
        value = F.col(source) if source else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def insert_into(df: DataFrame, path: str, schema: StructType | str) -> None:
    conform(df, schema).write.mode("append").parquet(path)


def insert_into_temp(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    current = spark.table(name)
    combined = current.unionByName(conform(df, current.schema))
    return snapshot_temp_table(combined, name)
