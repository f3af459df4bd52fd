"""Treating decision records continuously as they arrive.

Pipeline:

1. ``decision_stream`` reads raw records with the declared all-text schema
   (no inference), a bounded number of bytes per micro-batch.
2. ``SurvivorSink`` keeps, per trimmed document id, the record that the batch
   treatment keeps (the first by the 11 extract columns, code point order,
   nulls last). Each micro-batch is reduced to one record per id and compared with
   those logged so far for the same ids, so what is known lies in files and not
   in memory, however many ids there are.
3. Records that take over are treated with the static crosswalk and go to a valid
   sink and a quarantine sink, each a log folder per batch id. A batch re-run after
   a restart writes a new attempt folder with the same rows (batches replay
   deterministically), which the latest-wins reading absorbs: no row counts twice or
   is lost, and nothing is ever overwritten.

The current result of an id is its entry from the latest batch in either sink,
so a later, smaller record that displaces an earlier survivor (or moves it
between valid and quarantine) replaces it exactly: the final result equals
the batch treatment whatever the batch boundaries.

Reports keep running counts: with each micro-batch the sink also logs what its rows add
to each reason, month and area, and what the rows that they replace take away. A report
sums these few changes and never reads decisions again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acervo.functions import month_key, percent, trim_spaces
from acervo.operators.dedup import dedup_first
from acervo.plans import court
from acervo.sources.extract import EXPORT_COLUMNS, EXTRACT_COLUMNS
from acervo.sources.versioned import VersionedTable
from acervo.streaming import logs

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
#: Files of one micro-batch, long texts included, which are never read. A larger file comes alone.
BATCH_BYTES = 1 << 30


def decision_stream(
    spark: SparkSession, folder: str, file_pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Raw decision records from Parquet files landing in ``folder``.

    Every file counts, whatever its name, unless ``file_pattern`` picks some. A micro-batch
    takes the waiting files up to ``BATCH_BYTES``, as each costs seconds however little it
    holds; ``files_per_batch`` bounds their number instead.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(RAW_SCHEMA).option(*limit)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


@dataclass
class SurvivorSink:
    """Finds the records of one micro-batch that take over, and logs them and what they change."""

    root: str
    chambers: DataFrame

    def taking_over(self, batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
        """One record per id: those of new ids, and those that rank before the ``earlier`` one."""
        if earlier is None:
            return dedup_first(batch.select(*EXTRACT_COLUMNS), trim_spaces(F.col("_id")), EXTRACT_COLUMNS)
        known = earlier.select("registro.*", F.lit(True))
        records = batch.select(*EXTRACT_COLUMNS, F.lit(False).alias("__known")).union(known)
        # Between equal records the known one stays, so a repeat changes nothing.
        best = dedup_first(records, trim_spaces(F.col("_id")), [*EXTRACT_COLUMNS, F.desc("__known")])
        return best.where(~F.col("__known")).select(*EXTRACT_COLUMNS)

    def changes(self, treated: DataFrame, earlier: DataFrame | None) -> DataFrame:
        """Decisions and single-judge decisions that this batch adds to each reason, month and area, or takes from it."""
        signed = treated.select(*court.TREATED_COLUMNS, F.lit(1).alias("sign"))
        if earlier is not None:
            replaced = _of_ids(earlier, treated.select("id_documento"))
            signed = signed.union(replaced.select(*court.TREATED_COLUMNS, F.lit(-1)))
        single = F.col("sign") * (F.col("tipo_decisao") == "MONOCRATICA").cast("int")
        return (
            signed.groupBy("motivo_invalido", month_key(F.col("data_movimento")).alias("mes"), "area")
            .agg(F.sum("sign").alias("decisoes"), F.coalesce(F.sum(single), F.lit(0)).alias("monocraticas"))
            .where("decisoes <> 0 or monocraticas <> 0")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ids = batch.select(trim_spaces(F.col("_id")).alias("id_documento"))
        earlier = latest_rows(batch.sparkSession, self.root, before=batch_id, ids=ids).persist()
        met = None if earlier.isEmpty() else earlier  # a first batch, or new decisions only: nothing to compare with
        records = self.taking_over(batch, met).withColumn("registro", F.struct(*EXTRACT_COLUMNS))
        treated = court.resolved_decisions(records, self.chambers, dedup=False, carry=("registro",))
        treated = treated.select(*LOGGED_COLUMNS, F.lit(batch_id).cast("bigint").alias("lote")).persist()
        try:
            folder = logs.attempt_folder(batch_id)
            invalid = F.col("motivo_invalido").isNotNull()
            treated.where(~invalid).write.mode("errorifexists").parquet(f"{self.root}/valid/{folder}")
            treated.where(invalid).write.mode("errorifexists").parquet(f"{self.root}/quarantine/{folder}")
            logs.write_whole(self.changes(treated, met), f"{self.root}/changes/{folder}")
        finally:
            treated.unpersist()
            earlier.unpersist()


def run_stream(
    spark: SparkSession,
    folder: str,
    chambers: DataFrame,
    output: str,
    file_pattern: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Process every file available in ``folder`` and stop (``availableNow``).

    Progress lives in ``output/_checkpoint``: calling again with the same
    ``output`` resumes where the previous run stopped.
    """
    records = decision_stream(spark, folder, file_pattern, files_per_batch).select(*EXTRACT_COLUMNS)
    query = (
        records.writeStream.foreachBatch(SurvivorSink(output, chambers))
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- current results -----------------------------------------------------------------


TREATED = (
    "id_documento string, cod_doc bigint, processo_cnj string, classe string, "
    "grupo_classe string, tipo_decisao string, data_movimento date, orgao_original string, "
    "orgao_julgador string, area string, veio_de_nome_antigo boolean, cod_relator int, "
    "motivo_invalido string, lote bigint, "
    f"registro struct<{', '.join(f'`{name}`: string' for name in EXTRACT_COLUMNS)}>"
)
#: A treated decision and the raw record that it comes from.
LOGGED_COLUMNS = (*court.TREATED_COLUMNS, "registro")
CHANGES = "motivo_invalido string, mes string, area string, decisoes bigint, monocraticas bigint"


def _base(spark: SparkSession, output: str) -> tuple[DataFrame | None, int]:
    """The latest compacted base, if any, and the last batch it covers."""
    table = VersionedTable(spark, f"{output}/base", "stream.base")
    latest = table.latest()
    if latest is None:
        return None, -1
    return table.read().select(*LOGGED_COLUMNS, "lote"), int(latest.fingerprint)


def _of_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose decision is among ``ids``."""
    wanted = ids.select(F.col("id_documento").alias("__wanted")).distinct()
    return rows.join(wanted, rows["id_documento"].eqNullSafe(wanted["__wanted"]), "left_semi")


def latest_rows(
    spark: SparkSession,
    output: str,
    before: int | None = None,
    ids: DataFrame | None = None,
    columns: tuple[str, ...] = LOGGED_COLUMNS,
) -> DataFrame:
    """Each id's row from the latest batch that wrote it, in either sink.

    They come from the compacted base, if any, and the batches after it; ``before`` leaves
    out that batch and later ones, ``ids`` all other decisions.
    """
    base, covered = _base(spark, output)
    if before is not None and covered >= before:
        base, covered = None, -1
    log = None
    for name in ("valid", "quarantine"):
        part = logs.read_log(spark, f"{output}/{name}", TREATED).where(F.col("batch") > covered)
        part = part.select(*columns, "lote")
        log = part if log is None else log.union(part)
    if before is not None:
        log = log.where(F.col("lote") < before)
    if base is not None:
        log = base.select(*columns, "lote").union(log)
    if ids is not None:
        log = _of_ids(log, ids)
    row = F.struct(*columns)
    latest = log.groupBy("id_documento").agg(F.max_by(row, "lote").alias("__row"))
    return latest.select(*[F.col("__row")[c].alias(c) for c in columns])


def current_treated(spark: SparkSession, output: str) -> DataFrame:
    """Each decision as it stands after all batches so far."""
    return latest_rows(spark, output, columns=tuple(court.TREATED_COLUMNS))


def compact(spark: SparkSession, output: str) -> int | None:
    """Write the current rows as a new base (a versioned table under ``output``),
    so later reads skip every batch it covers. Returns the last covered batch.

    Old batch folders stay; they are pruned from reads, not deleted.
    """
    last = logs.read_log(spark, f"{output}/changes", CHANGES).agg(F.max("batch")).first()[0]
    if last is None:
        return None
    current = latest_rows(spark, output).withColumn("lote", F.lit(last).cast("bigint"))
    VersionedTable(spark, f"{output}/base", "stream.base").write(current, operation="COMPACT", fingerprint=str(last))
    return last


def current_valid(spark: SparkSession, output: str) -> DataFrame:
    valid, _ = court.quarantine_decisions(current_treated(spark, output))
    return valid


def current_quarantine(spark: SparkSession, output: str) -> DataFrame:
    _, rejected = court.quarantine_decisions(current_treated(spark, output))
    return rejected


# --- running counts ------------------------------------------------------------------


def _totals(spark: SparkSession, output: str, keys: tuple[str, ...], condition: str, until: int | None = None) -> DataFrame:
    """Running counts by ``keys`` after all batches, or after batch ``until``."""
    changes = logs.once_per_batch(logs.read_log(spark, f"{output}/changes", CHANGES)).where(condition)
    if until is not None:
        changes = changes.where(F.col("batch") <= until)
    counts = changes.groupBy(*keys).agg(
        F.sum("decisoes").alias("decisoes"), F.sum("monocraticas").cast("int").alias("monocraticas"),
        F.max("batch").alias("batch"),
    )
    return counts.withColumn("pct_monocratica", percent(F.col("monocraticas"), F.col("decisoes")))


def rate_by_area(spark: SparkSession, output: str) -> DataFrame:
    totals = _totals(spark, output, ("area",), "motivo_invalido is null").where("decisoes > 0")
    return totals.select("area", "decisoes", "monocraticas", "pct_monocratica").orderBy(F.desc("pct_monocratica"), "area")


def rate_by_month(spark: SparkSession, output: str) -> DataFrame:
    totals = _totals(spark, output, ("mes", "area"), "motivo_invalido is null").where("decisoes > 0")
    return totals.select("mes", "area", "decisoes", "pct_monocratica").orderBy("mes", F.desc("area"))


def month_updates(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """The months and areas whose figures batch ``batch_id`` moved, as they stood after it.

    This is what a dashboard re-emits: old months that late rows touched are among them,
    and so is a month that lost a decision, with 0 and a null share if it was the last one.
    """
    totals = _totals(spark, output, ("mes", "area"), "motivo_invalido is null", until=batch_id)
    return totals.where(F.col("batch") == batch_id).select("mes", "area", "decisoes", "pct_monocratica")


def quarantine_counts(spark: SparkSession, output: str) -> DataFrame:
    totals = _totals(spark, output, ("motivo_invalido", "mes"), "motivo_invalido is not null").where("decisoes > 0")
    return totals.select("motivo_invalido", "mes", "decisoes")
