"""Typed readers for the Parquet tables the jobs consume.

Each reader selects the columns it needs with their fixed types, so Spark
prunes the scan to those columns and pushes later filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schema import (
    CSV_LINE_SCHEMA,
    RECORD_SCHEMA,
    SCHEDULE_SCHEMA,
    SCORED_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir`` (a folder or a single file)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream can watch for table ``name``.

    A file stream needs a folder or a glob; a one-alternative glob matches the
    table whether it is stored as one file or as a folder of part files.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: its columns, in its order, with its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed flight deliveries with the fixed 33-column flight schema."""
    return conform(read_table(spark, tables_dir, "flight_records"), RECORD_SCHEMA)


def read_scheduled_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "scheduled_flights"), SCHEDULE_SCHEMA)


def read_scored_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "scored_flights"), SCORED_SCHEMA)


def read_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "flight_csv_lines"), CSV_LINE_SCHEMA)


def read_model_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_slots").select(
        F.col("model_id").cast("string"),
        F.col("slot").cast("int"),
        F.col("name").cast("string"),
        F.col("coefficient").cast("double"),
        F.col("intercept").cast("double"),
    )


def read_forest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forest_nodes").select("model_id", "treeID", "nodeData")
