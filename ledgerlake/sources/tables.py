"""Declared schemas of the warehouse's raw tables and their readers.

Raw files are always read with the declared schema, so a drifting file fails loudly
instead of silently changing types, and Spark can skip schema inference. Timestamps
carry no time zone (``timestamp_ntz``), so results never depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "shop_sales": (
        "sale_id bigint, customer_id bigint, product_id bigint, sale_date date, "
        "sale_amount decimal(10,2), product_category string, sale_details string, "
        "parent_sale_id bigint, loaded_at timestamp_ntz"
    ),
    "customer_dim": "customer_id bigint, customer_name string, customer_region string",
    "platform_systems": "rec_sys_id bigint, mpi_tpc_prd_platform string",
    "system_overrides": (
        "system_id bigint, platform string, account_prefix bigint, account_sign bigint"
    ),
    "person_master": (
        "person_id bigint, account_number string, platform string, code string, "
        "map_id bigint, start_date date, system_id bigint, change_operation string, "
        "batch_id bigint, insert_timestamp timestamp_ntz, update_timestamp timestamp_ntz"
    ),
    "person_increments": (
        "person_id bigint, account_number string, platform string, code string, "
        "map_id bigint, start_date date, batch_id bigint, insert_timestamp timestamp_ntz"
    ),
    "staff": (
        "employee_id bigint, manager_id bigint, employee_name string, "
        "employee_details string"
    ),
    "order_documents": "order_id bigint, order_data string",
    "order_dates": "order_id bigint, order_date date",
    "record_versions": (
        "id bigint, data string, created_at timestamp_ntz, version_ts timestamp_ntz"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


#: Input of one micro-batch: bounded by size, so that many small files make few micro-batches, and
#: large enough to keep all cores of a cluster busy.
BYTES_PER_TRIGGER = 1 << 30


def read_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table as a file stream.

    ``<tables_dir>/<name>.parquet`` may be a folder of parquet files, where every file
    already there and every file that lands later becomes input of a micro-batch
    (oldest first, about ``BYTES_PER_TRIGGER`` per batch), or a single
    parquet file, which is then the stream's only input.
    """
    from ledgerlake.sources.writers import is_directory

    path = table_path(tables_dir, name)
    reader = (
        spark.readStream.schema(schema_of(name))
        .option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
        .option("latestFirst", "false")
    )
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
