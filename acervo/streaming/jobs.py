"""Streaming jobs over a folder of source tables.

Each job streams ``fonte_decisoes.parquet`` from ``tables_dir`` through the
survivor tracker and the change sink into a fresh folder under the shared
root, runs until every available file is processed, and returns the current
result read from its batch logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acervo.plans import jobs
from acervo.session import fresh_dir
from acervo.streaming import decisions, feed


def _where_to_look(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder that holds a table's files and a pattern that picks them.

    A table stored as one file is streamed from the tables folder with a file name
    filter; a table stored as a folder of parts is streamed from that folder. Only a
    listing is needed to tell: the content column is pruned, no file is read.
    """
    path = jobs.table_path(tables_dir, name)
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    single = len(listed) == 1 and listed[0].path.rstrip("/").endswith(f"/{name}.parquet")
    return (tables_dir, f"{name}.parquet") if single else (path, None)


def stream_decisions(spark: SparkSession, tables_dir: str) -> str:
    """Run the stream over the decision table; returns the output folder."""
    output = fresh_dir(spark, "stream")
    folder, pattern = _where_to_look(spark, tables_dir, jobs.DECISIONS)
    decisions.run_stream(spark, folder, jobs.chambers(spark, tables_dir), output, file_pattern=pattern)
    return output


def stream_treat_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.current_treated(spark, stream_decisions(spark, tables_dir))


def stream_rate_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.rate_by_area(spark, stream_decisions(spark, tables_dir))


def stream_rate_by_month_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.rate_by_month(spark, stream_decisions(spark, tables_dir))


def stream_quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decisions.quarantine_counts(spark, stream_decisions(spark, tables_dir))


def stream_month_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly shares that each lot of the feed moved, as they stood after it."""
    output = fresh_dir(spark, "feed")
    folder, pattern = _where_to_look(spark, tables_dir, jobs.FEED)
    feed.run_feed(spark, folder, jobs.chambers(spark, tables_dir), output, pattern)
    return feed.month_updates(spark, output)
