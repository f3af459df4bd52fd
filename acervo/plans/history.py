"""Decisions as they stood after each lot of a feed, and the figures that each lot moved.

A feed sends records in numbered lots, corrections among them. After a lot, the treated
table is what all records up to that lot lead to. Only records that take over from an
earlier one of the same decision can change it, so only those are treated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acervo.functions import percent, trim_spaces
from acervo.operators.history import leaders
from acervo.plans import court
from acervo.plans.reports import FLAG
from acervo.sources.extract import EXTRACT_COLUMNS

SINCE, UNTIL = "desde_lote", "ate_lote"


def leading_records(records: DataFrame) -> DataFrame:
    """The records of a feed (``lote`` and the extract columns) that came to stand for their decision."""
    keyed = records.select(trim_spaces(F.col("_id")).alias("__id"), F.col("lote").alias(SINCE), *EXTRACT_COLUMNS)
    return leaders(keyed, "__id", SINCE, EXTRACT_COLUMNS, UNTIL).drop("__id")


def treated_states(leading: DataFrame, chambers: DataFrame) -> DataFrame:
    """The treated rows of each leading record, with the lots from and until which it led."""
    resolved = court.resolved_decisions(leading, chambers, dedup=False, carry=(SINCE, UNTIL))
    return resolved.select(*court.TREATED_COLUMNS, SINCE, UNTIL)


def decision_history(records: DataFrame, chambers: DataFrame) -> DataFrame:
    """One row per treated row and unbroken run of lots in which it stood.

    ``ate_lote`` is null while the row still stands. Records that change no treated value
    start no new row; a state that returns later does.
    """
    states = treated_states(leading_records(records), chambers).distinct()
    same = Window.partitionBy(*court.TREATED_COLUMNS).orderBy(SINCE)
    continued = F.coalesce(F.lag(UNTIL).over(same) == F.col(SINCE), F.lit(False))
    runs = states.withColumn("__run", F.sum((~continued).cast("int")).over(same.rowsBetween(Window.unboundedPreceding, 0)))
    ended = F.max(F.struct(SINCE, UNTIL)).alias("__last")
    return runs.groupBy(*court.TREATED_COLUMNS, "__run").agg(F.min(SINCE).alias(SINCE), ended).select(
        *court.TREATED_COLUMNS, SINCE, F.col("__last")[UNTIL].alias(UNTIL)
    )


def figure_moves(states: DataFrame) -> DataFrame:
    """``lote, mes, area, decisoes, monocraticas``: what each lot added to a month and area, or took from it.

    A state counts from its first lot and is taken back at its last. One without a first
    lot was counted earlier and is only taken back.
    """
    gold = court.build_gold(states.where("motivo_invalido is null"), carry=(SINCE, UNTIL))
    moves = F.array(
        F.struct(F.col(SINCE).alias("lote"), F.lit(1).alias("sign")), F.struct(F.col(UNTIL).alias("lote"), F.lit(-1).alias("sign"))
    )
    return (
        gold.select("mes", "area", FLAG, F.explode(moves).alias("move"))
        .where("move.lote is not null")
        .groupBy("move.lote", "mes", "area")
        .agg(F.sum("move.sign").alias("decisoes"), F.sum(F.col("move.sign") * F.col(FLAG)).alias("monocraticas"))
        .where("decisoes <> 0 or monocraticas <> 0")
    )


def figures_after_moves(moves: DataFrame) -> DataFrame:
    """The figures of each month and area after every lot that moved them; an emptied month has a null share.

    ``moves`` has at most a row per lot, month, area and batch, so few rows are ordered.
    """
    moved = moves.groupBy("lote", "mes", "area").agg(F.sum("decisoes").alias("decisoes"), F.sum("monocraticas").alias("monocraticas"))
    so_far = Window.partitionBy("mes", "area").orderBy("lote").rowsBetween(Window.unboundedPreceding, 0)
    return moved.where("decisoes <> 0 or monocraticas <> 0").select(
        "lote", "mes", "area", *[F.sum(name).over(so_far).alias(name) for name in ("decisoes", "monocraticas")]
    ).withColumn("pct_monocratica", percent(F.col("monocraticas"), F.col("decisoes")))
