"""Preparing the two decision deliveries from the upstream export.

The export is allow-listed, seeded defects are injected so that the
downstream checks have something to find (padded lower-case classes, blanked
dates, repeated rows), and two CSV files are written: the first load (the
oldest 80% of decisions by decision time) and everything.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.dates import EPOCH_MS
from acervo.operators.quantiles import approximate_cut, quantile_cut
from acervo.operators.sampling import Defect, inject_defects
from acervo.sources.text_files import write_text_csv

FIRST_BATCH_SHARE = 0.8
DEFECT_SEED = 42
LATEST_MS = 4 * 10**18


def _pad_lower_class(df: DataFrame, picked: Column) -> DataFrame:
    padded = F.concat(F.lit("  "), F.lower(F.col("Classe")), F.lit(" "))
    return df.withColumn("Classe", F.when(picked, padded).otherwise(F.col("Classe")))


def _blank_date(df: DataFrame, picked: Column) -> DataFrame:
    return df.withColumn("DtHrMov", F.when(picked, F.lit("")).otherwise(F.col("DtHrMov")))


# The three defect samples, in the order they are applied: 1% of classes padded
# and lower-cased, 0.5% of dates blanked, 0.5% of rows repeated (after the edits).
EXTRACT_DEFECTS = (
    Defect("classe", 0.01, _pad_lower_class),
    Defect("data", 0.005, _blank_date),
    Defect("repeticao", 0.005, None),
)


def batch_key() -> Column:
    """Decision time in epoch ms for ordering deliveries; 0 when there is none.

    Numbers past ``LATEST_MS`` on either side count as that, so that differences
    between keys fit a ``bigint``.
    """
    digits = F.regexp_extract("DtHrMov", EPOCH_MS, 0)
    limit = F.when(digits.startswith("-"), -LATEST_MS).otherwise(LATEST_MS)
    ms = F.coalesce(digits.try_cast("bigint"), F.when(digits != "", limit), F.lit(0))
    return F.greatest(F.lit(-LATEST_MS), F.least(F.lit(LATEST_MS), ms))


def inject_extract_defects(extract: DataFrame, seed: int = DEFECT_SEED) -> DataFrame:
    return inject_defects(extract, EXTRACT_DEFECTS, seed)


def cut_first_batch(rows: DataFrame) -> tuple[DataFrame, Fraction]:
    """The oldest 80% by decision time (exact interpolated quantile); ties and
    unparsable or blank dates (key 0 or negative) stay."""
    return quantile_cut(rows, batch_key(), FIRST_BATCH_SHARE)


def approx_first_batch_cut(rows: DataFrame) -> DataFrame:
    return approximate_cut(rows, batch_key(), FIRST_BATCH_SHARE)


def prepare_batches(extract: DataFrame, out_dir: str, seed: int = DEFECT_SEED) -> tuple[str, str]:
    """Write batch 1 (first load) and batch 2 (everything) as text CSV under
    ``out_dir``; the defected rows are materialised once and reused."""
    defected = inject_extract_defects(extract, seed)
    first, _ = cut_first_batch(defected)
    lote1, lote2 = f"{out_dir.rstrip('/')}/lote1.csv", f"{out_dir.rstrip('/')}/lote2.csv"
    write_text_csv(first, lote1)
    write_text_csv(defected, lote2)
    return lote1, lote2
