"""Seeded, repeatable sampling that does not depend on partitioning.

Rows are ranked by a seeded 64-bit hash of their content (and, for identical
copies, of their copy number), so the same seed and input pick the same rows
however the data is split. ``rand(seed)`` and ``sample`` depend on the
partition layout and are not used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.operators.quantiles import search_ranks
from acervo.session import cut_lineage

# Copies of one row are numbered in chunks of this many, so that a row repeated
# a billion times is expanded by many tasks rather than one.
COPY_CHUNK = 100_000


def seeded_score(seed: int, salt: str, cols: Sequence[Column | str]) -> Column:
    """A 64-bit hash of (seed, salt, cols): a repeatable pseudo-random rank."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])


def number_copies(df: DataFrame, cols: Sequence[str], copy_col: str = "__copy") -> DataFrame:
    """The same multiset of rows, each copy of a repeated row numbered 0, 1, ...

    Identical rows are counted with a partial aggregate (a group of copies
    holding a third of the table costs one row per task), then expanded back:
    first into chunks, spread over the shuffle's partitions, then into copy numbers.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    chunks = counted.select(
        *cols, "__n", F.explode(F.sequence(F.lit(0), F.floor((F.col("__n") - 1) / COPY_CHUNK))).alias("__chunk")
    ).repartition(F.xxhash64(*cols), "__chunk")
    start = F.col("__chunk") * COPY_CHUNK
    end = F.least(F.col("__n"), start + COPY_CHUNK) - 1
    return chunks.select(*cols, F.explode(F.sequence(start, end)).alias(copy_col))


@dataclass(frozen=True)
class Defect:
    """A seeded sample of ``max(1, floor(n * share))`` rows and what to do to it."""

    salt: str
    share: float
    edit: Callable[[DataFrame, Column], DataFrame] | None  # None: repeat the row


def sample_size(n: int, share: float) -> int:
    return max(1, int(n * share))


def inject_defects(df: DataFrame, defects: Sequence[Defect], seed: int = 42) -> DataFrame:
    """Apply independent seeded samples of defects; repeat samples append copies.

    Edits apply in order to their sampled rows; rows repeated are appended
    after all edits. Which rows are sampled depends only on seed and content.
    """
    cols = list(df.columns)
    copies = number_copies(df, cols)
    scored = copies.select(
        "*", *[seeded_score(seed, d.salt, cols + ["__copy"]).alias(f"__s{i}") for i, d in enumerate(defects)]
    )
    scored = cut_lineage(scored)
    # Each sample is the rows with the lowest scores. All thresholds are found in the same passes;
    # they are exact unless two rows share the boundary hash, which 64 bits make negligible.
    wanted = {f"__s{i}": lambda n, share=d.share: [sample_size(n, share) - 1] for i, d in enumerate(defects)}
    thresholds = search_ranks(scored, wanted)
    picks = [(F.col(name) <= next(iter(found.values()), 0)).alias(name.replace("s", "p")) for name, found in thresholds.items()]
    flagged = scored.select("*", *picks)
    out = flagged
    for i, d in enumerate(defects):
        if d.edit is not None:
            out = d.edit(out, F.col(f"__p{i}"))
    edited = out.select(*cols, *[f"__p{i}" for i in range(len(defects))])
    repeats = [
        edited.where(F.col(f"__p{i}")).select(*cols) for i, d in enumerate(defects) if d.edit is None
    ]
    result = edited.select(*cols)
    for extra in repeats:
        result = result.unionByName(extra)
    return result


def stratified_sample(df: DataFrame, by: str, key: str, k: int, seed: int = 42) -> DataFrame:
    """Up to ``k`` rows per ``by`` group, the lowest seeded hashes of ``key``.

    A row number over each group, filtered to k: Spark keeps only the k best
    rows per group in every task before the shuffle (``WindowGroupLimit``), so
    a huge group costs k rows per task.
    """
    score = seeded_score(seed, "sample", [key])
    w = Window.partitionBy(by).orderBy(score, F.col(key))
    return df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r")
