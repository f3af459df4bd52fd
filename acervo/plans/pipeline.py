"""The layered build of the court tables, from raw rows to gold, with its checks.

raw (as delivered, all text) -> bronze (1:1 copies) -> silver (chamber
dimension, treated, valid and quarantined decisions) -> gold. Each table is
published (fully replaced) and the next step reads the published table, so a
lost executor recomputes from the last published layer and the treated table
is computed once even though three tables derive from it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.plans import checks, court
from acervo.sources.layers import publish, publish_together
from acervo.sources.snapshots import read_snapshot
from acervo.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

RAW_DECISIONS = "decisoes"
RAW_CHAMBERS = "camaras"

# Published table names of the silver and gold layers.
SILVER_CHAMBERS = "silver_camaras"
SILVER_TREATED = "silver_decisoes_tratadas"
SILVER_VALID = "silver_decisoes"
SILVER_QUARANTINE = "silver_decisoes_quarentena"
GOLD = "gold_decisoes"


@dataclass(frozen=True)
class Build:
    root: str
    gold: DataFrame
    suite: DataFrame


def chamber_rows(deliveries: DataFrame) -> DataFrame:
    """The crosswalk in force as the raw layer holds it: four text columns."""
    elements = court.crosswalk_in_force(deliveries)
    return elements.select([F.col(c).cast("string").alias(c) for c in court.CROSSWALK_FIELDS])


def build_layers(spark: SparkSession, root: str, raw_decisions: DataFrame, raw_chambers: DataFrame) -> Build:
    """Publish every layer under ``root`` and run the 18 checks on silver.

    The checks run before gold is published; every failing check is logged
    and the full suite is kept (``root/quality/quality_suite``), not hidden.
    """
    raw_d, raw_c = publish_together(
        [(raw_decisions, root, "raw", RAW_DECISIONS), (raw_chambers, root, "raw", RAW_CHAMBERS)]
    )
    bronze_d, bronze_c = publish_together(
        [(raw_d, root, "bronze", "bronze_decisoes"), (raw_c, root, "bronze", "bronze_camaras")]
    )

    chambers = publish(court.clean_chambers(bronze_c), root, "silver", SILVER_CHAMBERS)
    if repeats := court.crosswalk_key_repeats(chambers).count():
        log.warning("%s crosswalk names appear more than once; their decisions will repeat", repeats)
    treated = publish(court.treat_decisions(bronze_d, chambers), root, "silver", SILVER_TREATED)
    valid, rejected = court.quarantine_decisions(treated)
    valid, rejected = publish_together(
        [(valid, root, "silver", SILVER_VALID), (rejected, root, "silver", SILVER_QUARANTINE)]
    )

    tables = checks.CourtTables(chambers, valid, rejected, court.build_gold(valid))
    suite_table = VersionedTable(spark, f"{root.rstrip('/')}/quality/quality_suite", "quality.quality_suite")
    suite_table.write(checks.quality_suite(tables), operation="CHECK")
    suite = suite_table.read()
    for row in suite.where(~F.col("passou")).collect():
        log.warning("data check %s on %s failed: %s", row.check, row.tabela, row.falhas)

    gold = publish(court.build_gold(valid), root, "gold", GOLD)
    return Build(root, gold, suite)


def load_raw(
    spark: SparkSession, store_root: str, layers_root: str, version: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Replace the raw layer from preserved snapshots: each source reads snapshot
    min(version, its latest) (versions count per source). Returns the published
    (decisions, chambers)."""
    decisions = read_snapshot(spark, store_root, RAW_DECISIONS, version)
    chambers = read_snapshot(spark, store_root, RAW_CHAMBERS, version)
    raw_d, raw_c = publish_together(
        [(decisions, layers_root, "raw", RAW_DECISIONS), (chambers, layers_root, "raw", RAW_CHAMBERS)]
    )
    return raw_d, raw_c


def replay(spark: SparkSession, store_root: str, layers_root: str, version: int | None = None) -> Build:
    """Rebuild every layer from preserved snapshots alone, at ``version``.

    Each source reads snapshot min(version, its latest): versions count per
    source. No source file is needed, and the same version gives the same rows.
    """
    decisions = read_snapshot(spark, store_root, RAW_DECISIONS, version)
    chambers = read_snapshot(spark, store_root, RAW_CHAMBERS, version)
    return build_layers(spark, layers_root, decisions, chambers)
