"""Dimension lookups; Spark picks the join strategy by the size in bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[Column | str, str]],
    prefix: str,
) -> DataFrame:
    """Left equi-join of ``df`` to ``dim`` with every dimension column renamed
    ``prefix + name``, so the same dimension can be joined twice without
    ambiguity.

    ``on`` pairs a fact-side column or expression with a dimension column name.
    Plain ``=`` is used, so a null key matches nothing. A dimension key that
    repeats multiplies fact rows, as a left join does.
    """
    renamed = dim.select([F.col(c).alias(prefix + c) for c in dim.columns])
    cond = None
    for fact_side, dim_name in on:
        fact_col = F.col(fact_side) if isinstance(fact_side, str) else fact_side
        clause = fact_col == renamed[prefix + dim_name]
        cond = clause if cond is None else cond & clause
    return df.join(renamed, cond, "left")
