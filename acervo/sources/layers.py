"""Medallion layers (raw, bronze, silver, gold) of published tables.

Publishing fully replaces a table: the new content is written to a fresh
folder and becomes current only when its manifest row is committed, so a
republish never appends or mixes old rows, and a failed publish leaves the
previous content readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.sources.versioned import LOG_SCHEMA, VersionedTable, read_if_written

LAYERS = ("raw", "bronze", "silver", "gold")


def layer_table(spark: SparkSession, root: str, layer: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/{layer}/{name}", f"{layer}.{name}")


def publish(df: DataFrame, root: str, layer: str, name: str, made_from: str | None = None) -> DataFrame:
    """Replace ``layer.name`` with ``df``; returns the table as published.

    ``made_from`` names the state of the sources, so that ``read_if_made_from`` can tell
    whether the table still follows from them.
    """
    table = layer_table(df.sparkSession, root, layer, name)
    staged = table.stage(df)
    table.commit(staged, operation="PUBLISH", fingerprint=made_from)
    return df.sparkSession.read.schema(df.schema).parquet(staged.folder)


def read_if_made_from(spark: SparkSession, root: str, layer: str, name: str, made_from: str) -> DataFrame | None:
    """The current table if it was published from this state of its sources."""
    latest = layer_table(spark, root, layer, name).latest()
    return spark.read.parquet(latest.folder) if latest and latest.fingerprint == made_from else None


def publish_together(items: Sequence[tuple[DataFrame, str, str, str]]) -> list[DataFrame]:
    """Publish independent tables concurrently: each (df, root, layer, name) runs
    as its own Spark job from a driver thread, so the cluster works on all of
    them at once. Results come back in the order given."""
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        futures = [pool.submit(publish, *item) for item in items]
        return [f.result() for f in futures]


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return layer_table(spark, root, layer, name).read()


def published(spark: SparkSession, root: str) -> DataFrame:
    """(camada, tabela, linhas, pasta) of the current version of every published table."""
    log = read_if_written(spark, spark.read.schema(LOG_SCHEMA).json, f"{root.rstrip('/')}/*/*/_log/*", LOG_SCHEMA)
    latest = log.groupBy("tabela").agg(F.max_by(F.struct("linhas", "pasta"), "versao").alias("v"))
    return latest.select(
        F.split("tabela", r"\.")[0].alias("camada"),
        F.split("tabela", r"\.")[1].alias("tabela"),
        F.col("v.linhas").alias("linhas"),
        F.col("v.pasta").alias("pasta"),
    )


def layer_counts(spark: SparkSession, root: str, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Rows of every table in every layer; a layer without tables gives one row
    with null table and count. Sorted by layer order, then table name."""
    order = spark.createDataFrame(
        [(layer, i) for i, layer in enumerate(layers)], "camada string, ordem int"
    )
    tables = published(spark, root).select("camada", "tabela", "linhas")
    out = order.join(tables, "camada", "left")
    return out.orderBy("ordem", F.asc_nulls_first("tabela")).select(
        "camada", "tabela", F.col("linhas").cast("bigint").alias("linhas")
    )


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register every published table as a temporary view named after the table.

    Each view is a projection over the files, not the file relation itself, so
    it cannot be written through: analysts can query the layers but not change
    them (an ``INSERT INTO`` a bare file view would append to the layer).
    """
    names = []
    for row in published(spark, root).collect():
        df = spark.read.parquet(row.pasta)
        df.select(*[F.col(c).alias(c) for c in df.columns]).createOrReplaceTempView(row.tabela)
        names.append(row.tabela)
    return names


def query(spark: SparkSession, root: str, sql: str) -> DataFrame:
    """Answer free SQL (Spark dialect) against the published layers, read-only.

    The text becomes the body of a temporary view, which takes queries only, so
    statements that insert, create or drop are refused.
    """
    register_views(spark, root)
    name = f"answer_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TEMPORARY VIEW {name} AS {sql}")
    answer = spark.table(name)
    spark.catalog.dropTempView(name)
    return answer

