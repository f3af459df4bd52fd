"""Draw documents that resemble a target collection, by importance resampling of hashed features.

Texts are cut into words with offsets; each run of words is the slice between its first
word's start and its last word's end, and counts in one of ``buckets`` histogram cells by
its checksum. A cell's gain says how much likelier it is in the target than in the
documents. A document's weight is the mean gain of its features, and seeded Gumbel noise
on top of the weights makes the highest scores a random draw in proportion to them.

Words are cut once. Only the two histograms, whose size doesn't depend on the texts, come
to the driver, and so do the counts of whole-numbered scores, whose range is bounded too.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acervo.session import cut_lineage

#: Letters and digits after lower-casing A-Z; all characters beyond ASCII count as letters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Checksums that one task remembers before it starts over.
REMEMBERED = 1 << 20


@lru_cache(maxsize=1)
def _word_cutter():
    from tokenizers import Regex, pre_tokenizers

    return pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)


class _Cells(dict):
    """The histogram cell of each feature seen so far."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        cell = self[feature] = zlib.crc32(feature.encode()) % self.buckets
        return cell


def word_runs(words: list[str], longest: int) -> list[str]:
    """All runs of 1 to ``longest`` consecutive words, joined by one space."""
    if longest == 1:
        return words
    line, ends = " ".join(words), [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [end - len(word) for word, end in zip(words, ends)]
    return words + [line[a:b] for size in range(2, longest + 1) for a, b in zip(starts, ends[size - 1 :])]


def count_features(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, n_words, n_features, cells, times``: how often each histogram cell occurs in each text.

    A null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, cell_of = _word_cutter(), _Cells(buckets)
        for batch in batches:
            n_words, n_features, cells, times = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for value in pc.ascii_lower(batch[text]).fill_null(""):
                words = [word for word, _ in cutter.pre_tokenize_str(value.as_py())]
                features = word_runs(words, longest)
                found, counts = np.unique(np.fromiter(map(cell_of.__getitem__, features), np.int64, len(features)), return_counts=True)
                n_words.append(len(words))
                n_features.append(len(features))
                cells.append(found)
                times.append(counts)
            offsets = pa.array(np.cumsum([len(found) for found in cells]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch[key], pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()),
                    *(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(each), pa.int64()).cast(kind)) for each, kind in ((cells, pa.int32()), (times, pa.int64()))),
                ],
                [key, "n_words", "n_features", "cells", "times"],
            )

    schema = docs.select(
        key, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_features"),
        F.lit(None).cast("array<int>").alias("cells"), F.lit(None).cast("array<long>").alias("times"),
    ).schema
    return docs.select(key, text).mapInArrow(count, schema)


def _histogram(features: DataFrame, buckets: int) -> list[int]:
    cells = features.select(F.explode(F.arrays_zip("cells", "times")).alias("cell"))
    counts = [0] * buckets
    for row in cells.groupBy("cell.cells").agg(F.sum("cell.times").alias("times")).collect():  # at most one row per bucket
        counts[row.cells] = row.times
    return counts


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each cell's share in the target to that in the source, one added to each count."""
    buckets, all_source, all_target = len(source), sum(source), sum(target)
    ratios = ((t + 1.0) * (all_source + buckets) / ((s + 1.0) * (all_target + buckets)) for s, t in zip(source, target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weigh(features: DataFrame, gains: np.ndarray, key: str) -> DataFrame:
    """Each document's mean gain, rounded down; without features, 0."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch["cells"].offsets.to_numpy()
            parts = gains[batch["cells"].flatten().to_numpy()] * batch["times"].flatten().to_numpy()
            sums = np.append(0, np.cumsum(parts))[offsets - offsets[0]]
            weights = np.diff(sums) // np.maximum(batch["n_features"].to_numpy(), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())], [*batch.schema.names[:3], "weight"])

    schema = features.select(key, "n_words", "n_features", F.lit(0).cast("long").alias("weight")).schema
    return features.select(key, "n_words", "n_features", "cells", "times").mapInArrow(weigh, schema)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
    least_words: int = 20, seed: int = 2024, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``<key>, n_features, weight, score, rank`` for every document; only drawn ones have a ``rank``, from 1.

    Of the documents with at least ``least_words`` words, the ``percent`` % with the
    highest scores are drawn, ties to the smaller key. The noise depends on seed and key
    alone. Null texts count as empty and a null key as an empty string that comes last;
    rows that repeat a key are ranked one by one. An empty target or table is no error.
    """
    spark = docs.sparkSession
    features = cut_lineage(count_features(docs, longest, buckets, key, text))
    wanted = count_features(target.select(F.lit(0).alias(key), text), longest, buckets, key, text)
    gains = bucket_gains(_histogram(features, buckets), _histogram(wanted, buckets))
    share = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((share.cast("double") + 0.5) / 4294967296)))
    scored = cut_lineage(_weigh(features, gains, key).withColumn("score", F.col("weight") + noise))

    eligible = F.col("n_words") >= least_words
    # Gains and noise are logarithms in thousandths, so there are at most some 100,000 different scores.
    counts = sorted(scored.where(eligible).groupBy("score").count().collect(), reverse=True)
    above = [0, *accumulate(row["count"] for row in counts)]
    drawn = percent * above[-1] // 100
    starts = spark.createDataFrame([(row["score"], before) for row, before in zip(counts, above) if before < drawn], "score long, _above long")
    # Noise spreads equal texts over many scores, so no score holds more than a small share of the documents.
    place = F.row_number().over(Window.partitionBy("score", "_eligible").orderBy(F.col(key).asc_nulls_last()))
    rank = F.col("_above") + place
    return (
        scored.withColumn("_eligible", eligible)
        .join(F.broadcast(starts), "score", "left")
        .withColumn("rank", F.when(F.col("_eligible") & (rank <= drawn), rank))
        .select(key, "n_features", "weight", "score", "rank")
    )
