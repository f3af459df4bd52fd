"""Exact token counts of a corpus for every context limit, from one histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acervo.llm.tokens import encode
from acervo.session import cut_lineage

#: Distinct lengths are summed in bands of this width, so no task needs them all.
BAND = 4096


def length_histogram(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``n_tokens, documents``: how many whole texts encode to each length.

    A null or empty text has length 0. Each batch is counted before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(encode(value.as_py(), vocabulary)) for value in batch.column(0)]
            found, times = np.unique(np.array(lengths, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["n_tokens", "documents"])

    counts = docs.select(F.col(text)).mapInArrow(count, "n_tokens long, documents long")
    # Written, because totals take several passes over it and texts should be encoded only once.
    return cut_lineage(counts.groupBy("n_tokens").agg(F.sum("documents").alias("documents")))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """Totals for every length that occurs, taken as a context limit.

    ``documents_from`` and ``tokens_from`` are suffix sums over texts of at least
    this length; ``tokens_truncated`` is the corpus total when longer texts are cut
    to the limit, ``tokens_dropped`` what that loses, and ``share_within`` the share
    of texts that fit whole. An empty corpus gives no rows.
    """
    rows = histogram.select(
        "n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("tokens"),
        F.floor(F.col("n_tokens") / BAND).alias("_band"),
    )
    later = Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = rows.groupBy("_band").agg(F.sum("documents").alias("_documents"), F.sum("tokens").alias("_tokens"))
    above = bands.select(
        "_band",
        *(F.coalesce(F.sum(name).over(later), F.lit(0)).alias(f"{name}_above") for name in ("_documents", "_tokens")),
    )
    totals = rows.agg(F.sum("documents").alias("_all_documents"), F.sum("tokens").alias("_all_tokens"))
    inside = Window.partitionBy("_band").orderBy(F.desc("n_tokens"))
    documents_from = F.sum("documents").over(inside) + F.col("_documents_above")
    tokens_from = F.sum("tokens").over(inside) + F.col("_tokens_above")
    return (
        rows.join(above, "_band")
        .withColumns({"documents_from": documents_from, "tokens_from": tokens_from})
        .join(F.broadcast(totals))  # one row
        .withColumn("tokens_dropped", F.col("tokens_from") - F.col("n_tokens") * F.col("documents_from"))
        .select(
            "n_tokens", "documents", "tokens", "documents_from", "tokens_from",
            (F.col("_all_tokens") - F.col("tokens_dropped")).alias("tokens_truncated"),
            "tokens_dropped",
            (1 - (F.col("documents_from") - F.col("documents")) / F.col("_all_documents")).alias("share_within"),
        )
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``context_limit, tokens``: the corpus total when texts are cut to each of any given limits."""
    wanted = F.explode(F.array(*(F.lit(int(limit)).cast("long") for limit in limits)))
    return (
        histogram.withColumn("context_limit", wanted)
        .groupBy("context_limit")
        .agg(F.sum(F.least("n_tokens", "context_limit") * F.col("documents")).alias("tokens"))
    )


def length_quantiles(totals: DataFrame, shares: Sequence[float]) -> DataFrame:
    """``share, n_tokens``: the smallest length within which at least each share of all texts fits."""
    wanted = F.explode(F.array(*(F.lit(float(share)) for share in shares)))
    return (
        totals.withColumn("share", wanted)
        .where("share_within >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
