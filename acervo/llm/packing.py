"""Pack tokenised documents into as few fixed-length training sequences as possible.

Texts are encoded once, where they lie; only lengths decide how pieces are packed,
and there are at most ``capacity`` different lengths. So the search for good
fillings runs on a histogram whose size doesn't depend on the corpus, and the
fillings are then dealt out to the pieces by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.numbering import number_within
from acervo.llm.tokens import encode
from acervo.session import cut_lineage

CAPACITY = 1024
END_ID = 2
#: Fillings the search may try before it settles for the best packing found.
SEARCH_STEPS = 5_000


@dataclass(frozen=True)
class Filling:
    """One kind of sequence: how often each length occurs in it, and how many such sequences there are."""

    lengths: tuple[tuple[int, int], ...]
    times: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Largest lengths first, each piece into the sequence with the least room that takes it.

    Sequences with equal contents are kept as one entry, so the work depends on the number
    of lengths, not of pieces.
    """
    open_: Counter[tuple[int, tuple[tuple[int, int], ...]]] = Counter()  # room left and contents
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room, chosen = tightest = min((each for each in open_ if each[0] >= length), default=(capacity, ()))
            most = room // length
            # The sequence that a piece went into has the least room for the next one too, until it is full.
            sequences, copies = min(open_.get(tightest, left), left // most), most
            if not sequences:
                sequences, copies = 1, left
            if tightest in open_:
                open_[tightest] -= sequences
                open_ += Counter()  # drops entries that are used up
            open_[room - copies * length, (*chosen, (length, copies))] += sequences
            left -= sequences * copies
    return [Filling(chosen, times) for (_, chosen), times in open_.items()]


def _without(counts: dict[int, int], chosen: dict[int, int], times: int) -> dict[int, int]:
    rest = {length: count - times * chosen.get(length, 0) for length, count in counts.items()}
    return {length: count for length, count in rest.items() if count}


def _least_sequences(counts: dict[int, int], capacity: int) -> int:
    """No packing needs fewer: all tokens must fit, and no two lengths over half share a sequence."""
    tokens = sum(length * count for length, count in counts.items())
    return max(-(-tokens // capacity), sum(count for length, count in counts.items() if 2 * length > capacity))


def _completions(counts: dict[int, int], room: int, most_waste: int) -> Iterator[dict[int, int]]:
    """All ways to fill ``room``: least waste first, and largest lengths first within a total."""
    lengths = sorted(length for length in counts if length <= room)
    mask, sums = (1 << (room + 1)) - 1, [1]
    for length in lengths:  # bit n of sums[i]: the first i lengths can make up n tokens
        reached, copies, step = sums[-1], min(counts[length], room // length), 1
        while copies:
            step = min(step, copies)
            reached |= (reached << (step * length)) & mask
            copies, step = copies - step, 2 * step
        sums.append(reached)

    def fill(total: int, n: int) -> Iterator[dict[int, int]]:
        """Ways to make up ``total`` from the first ``n`` lengths."""
        if not total:
            yield {}
        while total and sums[n] >> total & 1:
            n -= 1
            for taken in range(min(counts[lengths[n]], total // lengths[n]), 0, -1):
                if sums[n] >> (total - taken * lengths[n]) & 1:
                    for others in fill(total - taken * lengths[n], n):
                        yield {lengths[n]: taken, **others}

    for total in range(room, max(-1, room - most_waste - 1), -1):
        yield from fill(total, len(lengths))


def _dominated(chosen: dict[int, int], counts: dict[int, int]) -> bool:
    """Whether some of the chosen pieces can be exchanged for a single free piece of their total length.

    What that leaves over packs at least as well, as the smaller pieces fit where the single one was.
    """
    single = several = 0  # bit n: one piece, or more than one, can make up n tokens
    for length, copies in chosen.items():
        for _ in range(copies):
            several |= (several | single) << length
            single |= 1 << length
    return any(several >> length & 1 and count > chosen.get(length, 0) for length, count in counts.items())


def complete_bins(counts: dict[int, int], capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> list[Filling]:
    """Branch and bound over the fillings around the largest length that is left.

    Starts from the best-fit packing. A branch ends when the tokens it has wasted
    rule out a packing with fewer sequences; the search ends when it meets the
    lower bound or has tried ``steps`` fillings. A filling is first used for as many
    sequences as the counts allow, and for fewer once all fillings have been tried so.
    """
    best = best_fit(counts, capacity)
    fewest, bound = sum(filling.times for filling in best), _least_sequences(counts, capacity)
    tokens = sum(length * count for length, count in counts.items())

    def branches(left: dict[int, int], wasted: int) -> Iterator[Filling | None]:
        """Fillings around the largest length; None stands for one that needn't be tried."""
        largest = max(left)
        rest = _without(left, {largest: 1}, 1)
        for used_often in (True, False):
            for chosen in _completions(rest, capacity - largest, (fewest - 1) * capacity - tokens - wasted):
                dominated = _dominated(chosen, rest)
                chosen[largest] = chosen.get(largest, 0) + 1
                most = min(left[length] // n for length, n in chosen.items())
                if dominated:
                    yield None
                else:
                    for times in (most,) if used_often else range(most - 1, 0, -1):
                        yield Filling(tuple(sorted(chosen.items())), times)

    path: list[Filling] = []
    open_nodes = [(counts, 0, branches(counts, 0))] if counts and fewest > bound else []
    while open_nodes and steps:
        left, wasted, choices = open_nodes[-1]
        del path[len(open_nodes) - 1 :]
        try:
            filling = next(choices)
        except StopIteration:
            open_nodes.pop()
            continue
        steps -= 1
        if filling is None:
            continue
        waste = capacity - sum(length * n for length, n in filling.lengths)
        wasted += filling.times * waste
        if wasted > (fewest - 1) * capacity - tokens:
            continue
        path.append(filling)
        left = _without(left, dict(filling.lengths), filling.times)
        if left:
            open_nodes.append((left, wasted, branches(left, wasted)))
        elif (used := sum(each.times for each in path)) < fewest:
            best, fewest = list(path), used
            if fewest == bound:
                break
    return best


def encode_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``<key>, piece, start, length, ids_crc32``: each text's ids and ``end_id``, cut only if over ``capacity``.

    All pieces but the first are full. A null text counts as empty and yields the
    end id alone.
    """
    kind = docs.schema[key].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owners = [], []
            for owner, value in enumerate(batch.column(1)):
                ids = np.append(encode(value.as_py(), vocabulary), end_id).astype("<u4")
                begin, end = 0, (len(ids) - 1) % capacity + 1
                while begin < len(ids):
                    rows.append((begin, end - begin, zlib.crc32(ids[begin:end].tobytes())))
                    owners.append(owner)
                    begin, end = end, end + capacity
            owners = np.array(owners, np.int64)
            first = np.searchsorted(owners, owners)
            start, length, crc = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners)), *map(pa.array, ((np.arange(len(owners)) - first).astype(np.int32), start, length, crc))],
                ["key", "piece", "start", "length", "ids_crc32"],
            )

    schema = f"key {kind.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select(key, text).mapInArrow(cut, schema).withColumnRenamed("key", key)


def pack(pieces: DataFrame, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens in a column ``length``.

    Every piece gets a place; an empty table gives no rows. Equal lengths are
    interchangeable, so which of them meets which neighbours is arbitrary.
    """
    spark = pieces.sparkSession
    pieces = cut_lineage(pieces.withColumn("_row", F.monotonically_increasing_id()))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # <= capacity rows
    places, taken, sequences = [], dict.fromkeys(counts, 0), 0
    for filling in complete_bins(counts, capacity, steps):
        offset = 0
        for length, copies in filling.lengths:
            until = taken[length] + copies * filling.times
            places.append((length, taken[length], until, copies, sequences, offset))
            taken[length], offset = until, offset + copies * length
        sequences += filling.times
    plan = spark.createDataFrame(
        places, "length long, _from long, _until long, _copies long, _sequence long, _offset long"
    )
    since = F.col("_rank") - F.col("_from")
    return (
        number_within(pieces, "length", "_row", "_rank")
        .join(F.broadcast(plan), "length")  # at most capacity kinds of sequence
        .where("_rank >= _from and _rank < _until")
        .withColumn("sequence_id", F.col("_sequence") + F.floor(since / F.col("_copies")))
        .withColumn("offset", F.col("_offset") + since % F.col("_copies") * F.col("length"))
        .select(*(name for name in pieces.columns if name != "_row"), "sequence_id", "offset")
    )
