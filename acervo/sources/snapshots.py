"""Lossless, versioned ingestion of delivered source files.

A source is a name plus a reader that turns a delivered file into rows. Each
ingest fingerprints the file; when the fingerprint equals the latest
snapshot's, nothing is written (re-delivery is a no-op, A -> B -> A makes three
versions). Otherwise the rows are cast to text, stamped with provenance and
written as a new full snapshot. Versions count per source.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.sources.fingerprint import fingerprint_of
from acervo.sources.provenance import with_provenance
from acervo.sources.text_files import read_text_csv
from acervo.sources.versioned import Staged, VersionedTable

Reader = Callable[[SparkSession, str], DataFrame]
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    name: str
    reader: Reader


@dataclass(frozen=True)
class IngestResult:
    source: str
    written: bool
    version: int


def csv_source(name: str) -> Source:
    return Source(name, lambda spark, path: read_text_csv(spark, path))


def snapshot_table(spark: SparkSession, root: str, source: str) -> VersionedTable:
    return VersionedTable(spark, f"{root.rstrip('/')}/{source}", source)


def file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def stage_snapshot(
    spark: SparkSession, root: str, source: Source, path: str, at: dt.datetime
) -> tuple[str, Staged | None]:
    """Fingerprint ``path`` and, when it differs from the latest snapshot, write
    its stamped rows to a staging folder. Returns (fingerprint, staged or None)."""
    table = snapshot_table(spark, root, source.name)
    fp, _ = fingerprint_of(spark, path)
    latest = table.latest()
    if latest is not None and latest.fingerprint == fp:
        return fp, None
    rows = with_provenance(source.reader(spark, path), file_name(path), fp, at)
    return fp, table.stage(rows)


def ingest_if_changed(
    spark: SparkSession, root: str, source: Source, path: str, at: dt.datetime | None = None
) -> IngestResult:
    """Write a new snapshot of ``path`` only when its content changed."""
    at = at or dt.datetime.now(dt.timezone.utc)
    table = snapshot_table(spark, root, source.name)
    fp, staged = stage_snapshot(spark, root, source, path, at)
    if staged is None:
        return IngestResult(source.name, False, table.latest().number)
    version = table.commit(staged, operation="WRITE", fingerprint=fp)
    return IngestResult(source.name, True, version)


def ingest_all(
    spark: SparkSession,
    root: str,
    deliveries: Sequence[tuple[Source, str]],
    at: dt.datetime | None = None,
) -> list[IngestResult]:
    """Ingest several sources one after another (no transaction across them)."""
    return [ingest_if_changed(spark, root, source, path, at) for source, path in deliveries]


def read_snapshot(spark: SparkSession, root: str, source: str, version: int | None = None) -> DataFrame:
    """Latest or as-of read; a version past the end reads the source's latest."""
    return snapshot_table(spark, root, source).read(version)


def resolved_version(spark: SparkSession, root: str, source: str, version: int | None) -> int:
    v = snapshot_table(spark, root, source).version(version)
    if v is None:
        raise ValueError(f"{source}: no snapshot")
    return v.number


def history(spark: SparkSession, root: str, sources: Sequence[str]) -> DataFrame:
    """(fonte, versao, linhas, hash_arquivo, gravado_em) for every snapshot, oldest first."""
    parts = [
        snapshot_table(spark, root, s)
        .history()
        .select(F.lit(s).alias("fonte"), "versao", "linhas", "hash_arquivo", "gravado_em")
        for s in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("fonte", "versao")


def compare_versions(
    spark: SparkSession,
    root: str,
    source: str,
    summary: Callable[[DataFrame], DataFrame],
    versions: tuple[int, int] | None = None,
) -> DataFrame:
    """Run one aggregate over two snapshots, tagged by version (versao).

    Defaults to the previous and the latest version. With a single version
    there is nothing to compare: a message says so and the result is empty
    (same columns).
    """
    table = snapshot_table(spark, root, source)
    latest = table.latest()
    if latest is None:
        raise ValueError(f"{source}: no snapshot")
    if versions is None:
        if latest.number == 0:
            log.warning("%s has only one version; nothing to compare", source)
            only = summary(table.read(0)).select(F.lit(0).cast("int").alias("versao"), "*")
            return only.where(F.lit(False))
        versions = (latest.number - 1, latest.number)
    parts = [summary(table.read(v)).select(F.lit(v).cast("int").alias("versao"), "*") for v in versions]
    return parts[0].unionByName(parts[1]).orderBy("versao")


def only_one_version(spark: SparkSession, root: str, source: str) -> bool:
    latest = snapshot_table(spark, root, source).latest()
    return latest is not None and latest.number == 0
