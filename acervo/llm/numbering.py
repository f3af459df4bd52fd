"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, row: str, name: str) -> DataFrame:
    """Add ``name``: a number from 0 without gaps inside each value of ``group``.

    ``row`` holds a different value in every row. Each group is dealt into as
    many chunks as the session has shuffle partitions; rows are numbered inside
    their chunk and moved on by the sizes of the chunks before it. So no task
    holds a whole group, even if one group has most rows. The chunk sizes are
    ``groups x chunks`` rows, dealt like the rows they are joined with. ``df`` is read twice and must give the same rows both times.
    """
    chunks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(row), F.lit(chunks)))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "_chunk").count()
    starts = sizes.select(group, "_chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(row))
    return (
        dealt.withColumn("_place", place)
        .join(starts, [group, "_chunk"])
        .withColumn(name, F.col("_start") + F.col("_place") - 1)
        .drop("_chunk", "_place", "_start")
    )
