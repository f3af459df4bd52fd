"""Logs that streaming sinks write, one folder per attempt at a micro-batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acervo.sources.versioned import read_if_written


def attempt_folder(batch_id: int) -> str:
    """A new folder for one attempt; a batch that runs again after a stop gets another one."""
    return f"batch={batch_id:012d}/attempt={uuid.uuid4().hex}"


def write_whole(rows: DataFrame, folder: str) -> None:
    """Write few rows as a single file, so that either all of them appear or none."""
    rows.coalesce(1).write.mode("errorifexists").parquet(folder)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log with its ``batch`` and ``attempt``; empty while no batch has been written."""
    return read_if_written(spark, spark.read.schema(f"{schema}, batch bigint, attempt string").parquet, path, f"{schema}, batch bigint, attempt string")


def once_per_batch(log: DataFrame) -> DataFrame:
    """The rows of one attempt at each batch. For small logs whose attempts are each written whole."""
    first = F.min("attempt").over(Window.partitionBy("batch"))
    return log.withColumn("__first", first).where("attempt = __first").drop("__first")
