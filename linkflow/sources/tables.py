"""Reading the stored tables with their declared schemas.

A tables folder holds one Parquet file (or folder) per table, named after it.
Readers always pass a schema, so Spark reads only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkflow import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "trajectories": schemas.TRAJECTORY,
    "position_messages": schemas.TOPIC_RECORD,
    "archived_positions": schemas.ARCHIVED_POSITION,
    "range_requests": schemas.RANGE_REQUEST,
    "events": schemas.EVENT,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
