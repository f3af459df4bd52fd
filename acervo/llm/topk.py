"""Exact top-k inner products with an impact-ordered index, processed score at a time.

Every vector has a value for every component, so postings are ordered by the
impact of their digits: the first segment holds the leading bits of all values,
the next one the bits below, and so on. Segments are added to the scores in
descending order of impact. After each one, bounds on what is still missing prove
which vectors can't be among the best k; the others go on, and in the end those
that are left are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.session import cut_lineage

#: Bits of the component values in one posting segment.
SEGMENT_BITS = 6
#: Queries that are sent to the tasks at once; more queries take more passes.
QUERIES_AT_ONCE = 20_000
#: Scores that are held in memory at once.
SCORES_AT_ONCE = 2_000_000


class ImpactIndex:
    """Posting segments of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0, initial=0)
        self.offsets = vectors - self.low
        top = int(self.offsets.max(initial=0)).bit_length()
        self.shifts = [*range(top - SEGMENT_BITS, 0, -SEGMENT_BITS), 0]
        self.leading = (self.offsets >> self.shifts[0] << self.shifts[0]).astype(np.float64).T

    def best(
        self, queries: np.ndarray, own: np.ndarray, k: int, floors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of all its ``k`` best that reach its floor, and perhaps of a few more."""
        leading = queries.astype(np.float64) @ self.leading  # whole numbers, exact below 2 ** 53
        for query, scores, mine, floor in zip(queries, leading, own, floors):
            members = np.flatnonzero(self.ids != mine)
            scores = scores[members] + float(query @ self.low)
            for shift in self.shifts:
                if shift != self.shifts[0]:
                    scores = (self.offsets[members] >> shift << shift) @ query + query @ self.low
                missing = query * ((1 << shift) - 1)  # what the bits below can add to each component
                least, most = scores + np.minimum(missing, 0).sum(), scores + np.maximum(missing, 0).sum()
                bound = np.partition(least, len(least) - k)[len(least) - k] if len(least) > k else -np.inf
                members = members[most >= max(bound, floor)]
                if len(members) <= 2 * k:
                    break
            yield self.ids[members], self.vectors[members] @ query


def _vectors(column: pa.Array) -> np.ndarray:
    """Component lists as rows of ``floor(1024 * x)``; shorter ones are filled with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    width = int(lengths.max(initial=0))
    found = np.zeros((len(column), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = np.floor(1024 * column.flatten().to_numpy(False).astype(np.float64))
    return found


def usable(vector: Column) -> Column:
    """Vectors that are not null and hold finite components only."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd


def search(
    vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
    at_once: int = QUERIES_AT_ONCE,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query row's ``k`` best other rows, ties to the smaller id.

    Scores are integer inner products of the components times 1024, rounded down.
    Rows with a null id, a null vector, or null or non-finite components take no part;
    rows that share the query's id count as the query itself. Queries travel to the
    vectors, at most about ``at_once`` in one pass, so nothing else moves but each
    task's best. Each of several passes is written before the next one starts.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    asking = rows.where("asks").select("id", "vector").dropDuplicates(["id"])
    passes = -(-asking.count() // at_once) or 1
    found = None
    for number in range(passes):
        part = asking.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow().combine_chunks()
        ids = part["id"].to_numpy()
        questions = _vectors(part["vector"].combine_chunks()) if len(ids) else np.zeros((0, 0), np.int64)

        def answer(batches: Iterator[pa.RecordBatch], ids=ids, questions=questions) -> Iterator[pa.RecordBatch]:
            best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2] * len(ids)
            for batch in batches:
                if not len(batch) or not len(ids):
                    continue
                block = _vectors(batch["vector"])
                width = max(block.shape[1], questions.shape[1])
                index = ImpactIndex(batch["id"].to_numpy(), np.pad(block, ((0, 0), (0, width - block.shape[1]))))
                asked = np.pad(questions, ((0, 0), (0, width - questions.shape[1])))
                some = max(1, SCORES_AT_ONCE // len(batch))
                for begin in range(0, len(ids), some):
                    part = slice(begin, begin + some)
                    floors = np.array([scores[-1] if len(scores) == k else -np.inf for _, scores in best[part]])
                    for i, new in enumerate(index.best(asked[part], ids[part], k, floors), begin):
                        found, scores = map(np.concatenate, zip(best[i], new))
                        kept = np.lexsort((found, -scores))[:k]
                        best[i] = found[kept], scores[kept]
            counts = [len(own) for own, _ in best]
            if sum(counts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, counts)), *(pa.array(np.concatenate(part)) for part in zip(*best))],
                    ["query_id", "vec_id", "score"],
                )

        answers = rows.select("id", "vector").mapInArrow(answer, "query_id long, vec_id long, score long")
        if passes > 1:
            answers = cut_lineage(answers)  # lets go of this pass's queries
        found = answers if found is None else found.unionAll(answers)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
