"""Arrays of records inside JSON documents, flattened to text rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_records(
    df: DataFrame,
    array_col: str,
    fields: Sequence[str],
    keep: Sequence[str] = (),
    position: str | None = "posicao",
) -> DataFrame:
    """One row per array element: ``keep`` columns, the 0-based position and each
    element field as text (numbers as their decimal text, null kept null).

    Sibling columns not listed in ``keep`` are dropped.
    """
    exploded = df.select(
        *keep, F.posexplode(F.col(array_col)).alias("__pos", "__elem")
    )
    cols = [F.col(k) for k in keep]
    if position:
        cols.append(F.col("__pos").cast("int").alias(position))
    cols += [F.col("__elem")[f].cast("string").alias(f) for f in fields]
    return exploded.select(*cols)


def latest_document(df: DataFrame, order_col: str, payload: str) -> DataFrame:
    """The ``payload`` column of the row with the greatest ``order_col``, as one row.

    A global ``max_by`` aggregate: each task keeps one candidate, so only one row
    per task crosses the shuffle.
    """
    return df.agg(F.max_by(F.col(payload), F.col(order_col)).alias(payload))


def read_json_records(
    spark: SparkSession,
    path: str,
    field: str,
    element_fields: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read JSON documents and return one text row per element of ``field``.

    Documents may span several lines. Every element field is read as text, so
    the JSON literal is kept (``19`` gives ``'19'``); null stays null; keys not
    asked for are dropped.
    """
    element = T.StructType([T.StructField(f, T.StringType()) for f in element_fields])
    schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in keep]
        + [T.StructField(field, T.ArrayType(element))]
    )
    docs = spark.read.option("multiLine", True).schema(schema).json(path)
    return flatten_records(docs, field, element_fields, keep=keep, position=None)
