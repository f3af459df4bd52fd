"""Numbered full-replacement versions of a table, as plain Parquet plus a manifest.

Layout under a table's root::

    data/<unique id>/part-*.parquet    one folder per written version
    _log/<version>-<id>/part-*.json     one manifest row per committed version

A write stages its data in a fresh folder first and commits by writing the
manifest row last. Readers only follow committed manifest rows, so a job
stopped mid-write leaves no visible partial version, and the next run commits
the next number: none is skipped or repeated. Each version keeps its own
schema. One writer per table at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

LOG_SCHEMA = T.StructType(
    [
        T.StructField("versao", T.IntegerType()),
        T.StructField("operacao", T.StringType()),
        T.StructField("pasta", T.StringType()),
        T.StructField("hash_arquivo", T.StringType()),
        T.StructField("linhas", T.LongType()),
        T.StructField("colunas", T.IntegerType()),
        T.StructField("gravado_em_us", T.LongType()),
        T.StructField("tabela", T.StringType()),
    ]
)


def read_if_written(spark: SparkSession, read: Callable[[str], DataFrame], path: str, schema: T.StructType | str) -> DataFrame:
    """What ``read`` finds at ``path``, or no rows if nothing was ever written there.

    Only a missing path counts as that; any other error, such as denied access, is raised.
    """
    try:
        return read(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)  # Spark then plans no tasks for it


@dataclass(frozen=True)
class Staged:
    """Data written but not yet committed."""

    folder: str
    rows: int
    columns: int


@dataclass(frozen=True)
class Version:
    number: int
    folder: str
    fingerprint: str | None
    rows: int


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name or self.root.rsplit("/", 1)[-1]

    # -- reading ---------------------------------------------------------------------

    def log(self) -> DataFrame:
        """Committed manifest rows (a handful per table), oldest first.

        Should two entries ever carry the same number, the first committed wins.
        """
        entries = read_if_written(self.spark, self.spark.read.schema(LOG_SCHEMA).json, f"{self.root}/_log/*", LOG_SCHEMA)
        first = entries.groupBy("versao").agg(F.min_by(F.struct(*LOG_SCHEMA.names), "gravado_em_us").alias("e"))
        return first.select("e.*").orderBy("versao")

    def _latest_row(self):
        return self.log().orderBy(F.desc("versao")).first()

    def latest(self) -> Version | None:
        row = self._latest_row()
        return None if row is None else Version(row.versao, row.pasta, row.hash_arquivo, row.linhas)

    def version(self, number: int | None = None) -> Version | None:
        """The requested version, clamped to the latest; None when nothing is committed."""
        latest = self.latest()
        if latest is None or number is None or number >= latest.number:
            return latest
        row = self.log().where(F.col("versao") == number).first()
        if row is None:
            raise ValueError(f"{self.name}: no version {number}")
        return Version(row.versao, row.pasta, row.hash_arquivo, row.linhas)

    def read(self, number: int | None = None) -> DataFrame:
        v = self.version(number)
        if v is None:
            raise ValueError(f"{self.name}: no committed version")
        return self.spark.read.parquet(v.folder)

    # -- writing ---------------------------------------------------------------------

    def stage(self, df: DataFrame) -> Staged:
        """Write ``df`` into a fresh data folder; nothing becomes visible yet."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder)
        rows = self.spark.read.schema(df.schema).parquet(folder).count()
        return Staged(folder, rows, len(df.columns))

    def commit(self, staged: Staged, *, operation: str, fingerprint: str | None = None) -> int:
        """Make a staged folder the next version by writing its manifest row."""
        latest = self._latest_row()
        number = 0 if latest is None else latest.versao + 1
        now = dt.datetime.now(dt.timezone.utc)
        micros = int(now.timestamp() * 1_000_000)
        if latest is not None:
            micros = max(micros, latest.gravado_em_us + 1)
        entry = self.spark.createDataFrame(
            [(number, operation, staged.folder, fingerprint, staged.rows, staged.columns, micros, self.name)],
            LOG_SCHEMA,
        )
        # A unique folder per attempt: a stopped earlier attempt at this number
        # left no committed row and is simply never read; nothing is replaced.
        entry.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_log/{number:010d}-{uuid.uuid4().hex}")
        return number

    def write(self, df: DataFrame, *, operation: str, fingerprint: str | None = None) -> int:
        return self.commit(self.stage(df), operation=operation, fingerprint=fingerprint)

    def history(self) -> DataFrame:
        """(versao, operacao, linhas, colunas, hash_arquivo, gravado_em), oldest first."""
        return self.log().select(
            "versao",
            "operacao",
            "linhas",
            "colunas",
            "hash_arquivo",
            F.timestamp_micros("gravado_em_us").alias("gravado_em"),
        )
