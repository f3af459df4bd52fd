"""The upstream decision export: allow-listed columns only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Columns the decision extract must carry, in file order. Judge names (NomeMagRel),
# full texts (Texto) and theses (tese) are deliberately absent: they never land.
EXTRACT_COLUMNS: tuple[str, ...] = (
    "_id",
    "CodDoc",
    "NumProcCnj",
    "NumAntigo",
    "Classe",
    "DescrTipDoc",
    "CodOrgJulg",
    "NomeOrgJulg",
    "CodMagRel",
    "DtHrMov",
    "DtHrPubl",
)

# Every column of the full export, in order (the extract plus personal data and texts).
EXPORT_COLUMNS: tuple[str, ...] = (
    "_id",
    "CodDoc",
    "NumProcCnj",
    "NumAntigo",
    "Classe",
    "DescrTipDoc",
    "CodOrgJulg",
    "NomeOrgJulg",
    "CodMagRel",
    "NomeMagRel",
    "DtHrMov",
    "DtHrPubl",
    "Texto",
    "tese",
)


class MissingColumnsError(ValueError):
    """Raised when a source lacks required columns; names every missing one."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail, naming every absent column, before anything is computed or written."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def allow_list(df: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """Keep exactly ``columns``, in that order, after checking they all exist."""
    require_columns(df, columns)
    return df.select(*columns)


def read_extract(
    spark: SparkSession, path: str, columns: Sequence[str] = EXTRACT_COLUMNS
) -> DataFrame:
    """Scan a Parquet export keeping only the allow-listed columns.

    The projection reaches the Parquet reader, so the large free-text columns
    are never read from storage.
    """
    return allow_list(spark.read.parquet(path), columns)
