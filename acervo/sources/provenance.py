"""All-text rows stamped with where and when they came from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROVENANCE_COLUMNS = ("_arquivo_origem", "_hash_arquivo", "_ingerido_em")


def utc_stamp(at: dt.datetime) -> str:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` of an instant (naive values are taken as UTC)."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")


def as_text(df: DataFrame, col: str) -> Column:
    """A column as text; null stays null.

    Timestamps are written in UTC whatever the session time zone; nested
    values become JSON text.
    """
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        # Shift by the session zone so that rendering in that zone shows UTC.
        tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
        return F.date_format(F.to_utc_timestamp(c, tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def with_provenance(df: DataFrame, origin: str, fingerprint: str, at: dt.datetime) -> DataFrame:
    """Cast every column to text and add file name, content fingerprint and UTC
    ingest time to the second. The stamps are literals: no per-row work."""
    cols = [as_text(df, c).alias(c) for c in df.columns]
    return df.select(
        *cols,
        F.lit(origin).alias("_arquivo_origem"),
        F.lit(fingerprint).alias("_hash_arquivo"),
        F.lit(utc_stamp(at)).alias("_ingerido_em"),
    )
