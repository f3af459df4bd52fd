"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__acervo_rank"


def sort_key(columns: Sequence[str]) -> Column:
    """A struct of ``columns`` that compares like rows sorted by them, nulls last."""
    return F.struct(*[part for name in columns for part in (F.col(name).isNull().alias(f"{name}__null"), F.col(name))])


def dedup_first(
    df: DataFrame,
    key: Column | str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """One row per ``key``: the first when rows are sorted by ``order_by``.

    String names in ``order_by`` sort ascending with nulls last. The plan is a
    row number over a window filtered to 1, which Spark turns into a
    ``WindowGroupLimit`` on both sides of the shuffle: every map task keeps only
    its best row per key, so a key holding a third of the table costs one row
    per task in the shuffle, not a third of the table in one task.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    ordering = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(key_col).orderBy(*ordering)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
