"""Shared plumbing: file-stream sources, idempotent batch sinks, running."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from contrail.session import path_exists

BATCH_COLUMN = "batch_id"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder or glob), oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into ``path/batch_id=<id>``, replacing an earlier
    attempt of the same batch (and nothing else)."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs under ``path`` (empty when none were written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
        timeout_s: float | None = None) -> None:
    """Start a stream from its checkpoint and run it until the input that is
    available now has been processed (or, for a continuous job, until
    ``timeout_s``)."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    try:
        if available_now:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def for_each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so the batch is computed once for several sinks."""
    def handler(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            fn(df, batch_id)
        finally:
            df.unpersist()
    return handler
