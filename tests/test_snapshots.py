"""Versioned snapshots and layers: skip unchanged, schema drift, clamp, interruption."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from acervo.sources import layers, snapshots
from acervo.sources.snapshots import csv_source
from acervo.sources.versioned import VersionedTable

SOURCE = csv_source("decisoes")
AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _summary_of(summary):
    from pyspark.sql import functions as F

    def run(df):
        if "DtHrMov" not in df.columns:
            df = df.withColumn("DtHrMov", F.lit(None).cast("string"))
        return summary(df)

    return run


def test_publish_replaces_and_failed_publish_keeps_previous(spark, workdir):
    root = os.path.join(workdir, "layers")
    full = spark.createDataFrame([(str(i),) for i in range(10)], "k string")
    layers.publish(full, root, "bronze", "t")
    layers.publish(full.limit(5), root, "bronze", "t")
    layers.publish(full, root, "bronze", "t")
    assert sorted(r.k for r in layers.read_layer(spark, root, "bronze", "t").collect()) == sorted(
        str(i) for i in range(10)
    )
    table = VersionedTable(spark, os.path.join(root, "bronze", "t"))
    table.stage(full.limit(1))  # a publish that stopped before its commit
    assert layers.read_layer(spark, root, "bronze", "t").count() == 10


def test_layer_counts_report_empty_layers(spark, workdir):
    root = os.path.join(workdir, "layers")
    layers.publish(spark.createDataFrame([("a",)], "k string"), root, "silver", "x")
    rows = [tuple(r) for r in layers.layer_counts(spark, root).collect()]
    assert rows == [("raw", None, None), ("bronze", None, None), ("silver", "x", 1), ("gold", None, None)]


def test_layer_views_are_read_only(spark, workdir):
    root = os.path.join(workdir, "layers")
    layers.publish(spark.createDataFrame([("a",)], "k string"), root, "gold", "somente_leitura")
    assert layers.query(spark, root, "SELECT count(*) AS n FROM somente_leitura").first().n == 1
    with pytest.raises(Exception):
        spark.sql("INSERT INTO somente_leitura VALUES ('b')")
    assert layers.read_layer(spark, root, "gold", "somente_leitura").count() == 1
