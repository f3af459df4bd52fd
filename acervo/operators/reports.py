"""Share-of-total reports: counts and the rate of a 0/1 flag by any dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.functions.numbers import percent


def rate_by(
    df: DataFrame,
    keys: Sequence[str],
    flag: str,
    *,
    count_name: str = "decisoes",
    sum_name: str | None = None,
    pct_name: str = "pct_monocratica",
    digits: int = 1,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Rows, optional flag sum and rounded percentage of the flag per group.

    One ``groupBy`` with partial aggregation before the shuffle, so a hot
    group costs one partial row per task. ``order_by`` sorts the (small)
    result; the percentage it may refer to is the rounded one.
    """
    flag_sum = F.sum(F.col(flag).cast("bigint"))
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), flag_sum.alias("__flags"))
    cols = [F.col(k) for k in keys] + [F.col(count_name)]
    if sum_name:
        cols.append(F.col("__flags").cast("int").alias(sum_name))
    cols.append(percent(F.col("__flags"), F.col(count_name), digits).alias(pct_name))
    out = agg.select(*cols)
    if order_by:
        out = out.orderBy(*order_by)
    return out
