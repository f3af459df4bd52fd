"""Which row stood for its key at each step, as rows kept arriving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acervo.operators.dedup import sort_key


def leaders(rows: DataFrame, key: str, step: str, order_by: Sequence[str], until: str) -> DataFrame:
    """The rows that came to stand for their ``key``: ``key, step, until`` and the ``order_by`` columns.

    After each step, a key is represented by its first row by ``order_by`` (nulls last)
    among all rows up to that step. A row is kept if it takes over from what was there
    before, with the step at which the next one took over from it in ``until``. Equal rows
    never replace each other; a null step comes before all others.

    Each step's rows are reduced to one per key before the shuffle, so a key that holds a
    third of all rows has no more rows to order than there are steps.
    """
    best = rows.groupBy(key, step).agg(F.min(sort_key(order_by)).alias("__best"))
    by_step = Window.partitionBy(key).orderBy(F.col(step).asc_nulls_first())
    before = F.min("__best").over(by_step.rowsBetween(Window.unboundedPreceding, -1))
    led = best.withColumn("__before", before).where("__before is null or __best < __before")
    return led.withColumn(until, F.lead(step).over(by_step)).select(
        key, step, until, *[F.col("__best")[name].alias(name) for name in order_by]
    )
