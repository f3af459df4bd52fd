"""Remove passages that occur earlier in the corpus, by hashed windows of words.

Every word starts a suffix of its text. A passage of ``size`` words repeats where
several suffixes begin with the same window of that many words. Suffixes are compared
in parts, none larger than a task's memory:

1. Suffixes are counted by their first 1, 2, 4 and 8 words. A suffix goes to the part
   of its shortest prefix that few enough suffixes share, so frequent beginnings are
   split by longer prefixes and rare ones stay together.
2. Each part sorts the hashes of its suffixes' first ``size`` words. Of equal ones the
   earliest stays, and the others are repeats. Overlapping repeats join to
   maximal ones.

Each task first reduces its own equal suffixes to the earliest, so a passage that a
third of all texts hold sends one suffix from each task. Windows are compared by 64-bit
hashes. Texts move once, to meet the repeats found in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.words import Words, split_blocks, split_words, text_buffers
from acervo.session import cut_lineage

DEPTHS = (1, 2, 4, 8)
#: Suffixes that one part of the tree should hold at most.
PART_SUFFIXES = 4_000_000
#: Counters for each prefix length.
BINS = 1 << 12
BLOCK_BYTES = 1 << 23
#: Suffixes are hashed and looked up in pieces of so many, which keeps what a task holds near its input's size.
PIECE = 1 << 17
FIRST_ID = -(2**63)


def _with_ids(docs: DataFrame, key: str, text: str) -> DataFrame:
    """An id that is never null, and a checksum that tells texts under one id apart."""
    content = F.coalesce(text, F.lit(""))
    return docs.withColumns({"_id": F.coalesce(F.col(key).cast("long"), F.lit(FIRST_ID)), "_mark": F.crc32(content)})


def _count_prefixes(texts: DataFrame, size: int) -> np.ndarray:
    """How many suffixes fall to each counter, by prefix length; at most ``len(DEPTHS) * BINS`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(DEPTHS), BINS), np.int64)
        for batch in batches:
            for begin, end in split_blocks(batch.column(0)):
                words = split_words(batch.column(0)[begin:end])
                at = words.inside(size)
                for row, depth in enumerate(DEPTHS):
                    totals[row] += np.bincount((words.runs(min(depth, size))[at] % np.uint64(BINS)).astype(np.int64), minlength=BINS)
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()[places])], ["place", "suffixes"])

    counted = texts.mapInArrow(count, "place long, suffixes long").groupBy("place").agg(F.sum("suffixes").alias("suffixes"))
    totals = np.zeros(len(DEPTHS) * BINS, np.int64)
    for row in counted.collect():
        totals[row.place] = row.suffixes
    return totals.reshape(len(DEPTHS), BINS)


def _shrink(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs; negative ones take eight."""
    values = values.astype(np.int64).view(np.uint64)
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _restore(raw: bytes, count: int) -> np.ndarray:
    return np.frombuffer(raw, f"u{len(raw) // count}").astype(np.uint64).view(np.int64)


def _pieces(count: int) -> Iterator[slice]:
    return (slice(begin, min(begin + PIECE, count)) for begin in range(0, count, PIECE))


def _runs(words: Words, size: int, at: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``size`` words that start ``at`` ascending places."""
    return words.runs(size, at[0], at[-1] + 1)[at - at[0]]


def _parts(words: Words, size: int, at: np.ndarray, paths: np.ndarray, totals: np.ndarray, parts: int, limit: int) -> np.ndarray:
    """The part of the tree that each suffix belongs to."""
    chosen, open_ = paths.copy(), np.ones(len(at), bool)
    for row, depth in enumerate(DEPTHS):
        bins = _runs(words, min(depth, size), at) % np.uint64(BINS)
        fits = open_ & (totals[row][bins.astype(np.int64)] <= limit)
        chosen[fits] = bins[fits] + np.uint64(row * BINS)
        open_ &= ~fits
    return ((chosen * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _repeated(paths: np.ndarray) -> np.ndarray:
    """The values that occur more than once, ascending; ``paths`` is sorted in place."""
    paths.sort()
    again = paths[1:][paths[1:] == paths[:-1]]
    return again[np.append(True, again[1:] != again[:-1])] if len(again) else again


def _among(paths: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Where the ascending values ``repeated`` lie in ``paths``."""
    found = [np.zeros(0, np.int64)]
    for some in _pieces(len(paths) if len(repeated) else 0):
        nearest = np.minimum(np.searchsorted(repeated, paths[some]), len(repeated) - 1)
        found.append(some.start + np.flatnonzero(repeated[nearest] == paths[some]))
    return np.concatenate(found)


def _later(paths: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Where suffixes lie that agree with an earlier one (``order``: least significant first)."""
    ranked = np.lexsort((*order, paths))
    head = np.append(True, paths[ranked[1:]] != paths[ranked[:-1]])[: len(ranked)]
    first = ranked[np.maximum.accumulate(np.where(head, np.arange(len(ranked)), 0))]
    return ranked[np.any([each[ranked] != each[first] for each in order], axis=0)]


def find_repeats(
    docs: DataFrame, size: int = 20, key: str = "doc_id", text: str = "text", part_suffixes: int = PART_SUFFIXES
) -> DataFrame:
    """``_id, _mark, starts``: the words at which passages start that also start earlier."""
    texts = _with_ids(docs, key, text).select(text, "_id", "_mark")
    totals = _count_prefixes(texts.select(text), size)
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-int(totals[0].sum()) // part_suffixes))
    limit = part_suffixes // 8  # several prefixes share a part

    def pack(words: Words, ids: np.ndarray, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
        at = words.inside(size)
        if not len(at):
            return
        owners = np.repeat(np.arange(len(ids), dtype=np.int32), np.maximum(np.diff(words.first) - size + 1, 0))
        paths, starts, part = np.empty(len(at), np.uint64), np.empty(len(at), np.int32), np.empty(len(at), np.int32)
        for some in _pieces(len(at)):
            paths[some] = _runs(words, size, at[some])
            starts[some] = at[some] - words.first[owners[some]]
            part[some] = _parts(words, size, at[some], paths[some], totals, parts, limit)
        del words, at
        shared = _among(paths, _repeated(paths.copy()))
        part[shared[_later(paths[shared], starts[shared], ids[owners[shared]])]] = -1
        order = np.argsort(part, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            heads = np.flatnonzero(np.append(True, np.diff(owners[some]) != 0))
            found, counts = owners[some[heads]], np.diff(np.append(heads, len(some)))
            gaps = np.diff(starts[some], prepend=0)  # small numbers, which shuffles store in few bytes
            gaps[heads] = starts[some[heads]]
            known = part[some[0]] < 0  # repeats already, so they only pass through
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(part[some[0]]) if not known else int(paths[some].sum()) % parts]), pa.array([known]),
                    *(pa.array([each.tobytes()], pa.binary()) for each in (
                        marks[found].astype(np.uint32), paths[some] if not known else paths[:0],
                    )),
                    *(pa.array([_shrink(each)], pa.binary()) for each in (np.diff(ids[found], prepend=0), counts, gaps)),
                ],
                ["part", "known", "marks", "paths", "ids", "counts", "gaps"],
            )

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in split_blocks(batch.column(0), BLOCK_BYTES):
                ids, marks = batch["_id"].to_numpy()[begin:end], batch["_mark"].to_numpy()[begin:end]
                yield from pack(split_words(batch.column(0)[begin:end]), ids, marks)

    def resolve(group: pa.Table) -> pa.Table:
        """Only suffixes whose hash occurs again are unpacked, as most occur once."""
        rows = [[value.as_buffer() for value in row] for row in zip(*(group[name] for name in ("paths", "ids", "marks", "counts", "gaps")))]
        hashes = [np.frombuffer(row[0], np.uint64) for row in rows]
        repeated = _repeated(np.concatenate(hashes))
        new, known = [], []
        for paths, (_, ids, marks, counts, gaps) in zip(hashes, rows):
            at = _among(paths, repeated)
            if len(paths) and not len(at):
                continue
            marks = np.frombuffer(marks, np.uint32)
            ids, counts = np.cumsum(_restore(ids, len(marks))), _restore(counts, len(marks))
            ends = np.cumsum(counts)
            starts = np.cumsum(_restore(gaps, ends[-1]))
            before = np.append(0, starts[ends[:-1] - 1])  # gaps are summed over all documents
            if not len(paths):  # repeats already
                at = np.arange(ends[-1])
            owners = np.searchsorted(ends, at, "right")
            found = ids[owners], marks[owners], (starts[at] - before[owners]).astype(np.int32)
            (new if len(paths) else known).append((*found, paths[at] if len(paths) else paths))
        none = np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int32), np.zeros(0, np.uint64)
        ids, marks, starts, paths = map(np.concatenate, zip(none, *new))
        later = _later(paths, starts, ids)
        ids, marks, starts = (np.concatenate([each[later], *(row[i] for row in known)]) for i, each in enumerate((ids, marks, starts)))
        home = ids % parts
        order = np.argsort(home, kind="stable")
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(home[order]) != 0)), len(order)) if len(order) else [0]
        rows = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        return pa.table(
            {"home": pa.array([int(home[r[0]]) for r in rows], pa.int64())}
            | {name: pa.array([each[r].tobytes() for r in rows], pa.binary()) for name, each in (("ids", ids), ("marks", marks), ("starts", starts))}
        )

    def collect(group: pa.Table) -> pa.Table:
        ids, marks, starts = (
            np.frombuffer(b"".join(value.as_py() for value in group[name]), kind)
            for name, kind in (("ids", np.int64), ("marks", np.uint32), ("starts", np.int32))
        )
        order = np.lexsort((starts, marks, ids))
        ids, marks, starts = ids[order], marks[order].astype(np.int64), starts[order]
        heads = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1])))
        lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(ids)), pa.int32()), pa.array(starts))
        return pa.table({"_id": ids[heads], "_mark": marks[heads], "starts": lists})

    blocks = texts.mapInArrow(suffixes, "part long, known boolean, marks binary, paths binary, ids binary, counts binary, gaps binary")
    repeats = blocks.repartition(parts, "part").groupBy("part").applyInArrow(resolve, "home long, ids binary, marks binary, starts binary")
    return repeats.repartition(parts, "home").groupBy("home").applyInArrow(collect, "_id long, _mark long, starts array<int>")


def remove_repeats(
    docs: DataFrame, size: int = 20, key: str = "doc_id", text: str = "text", part_suffixes: int = PART_SUFFIXES
) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_words``, ``n_removed`` and ``removed``.

    A word goes if a passage of ``size`` words around it also starts earlier: in a text
    with a smaller id, or further ahead in the same text; a null id comes first.
    ``removed`` holds the maximal runs of such words as ``first, until``. A null text
    counts as empty; shorter texts stay whole. Rows that repeat an id and a text
    are one document and stay alike. White space before kept words stays as it was.
    """
    # Written first, so that the suffixes' shuffle files are gone before texts are shuffled.
    repeats = cut_lineage(find_repeats(docs, size, key, text, part_suffixes), release=True).withColumnRenamed("starts", "_starts")
    names = [name for name in docs.columns if name not in ("n_words", "n_removed", "removed")]
    joined = _with_ids(docs.select(names), key, text).join(repeats, ["_id", "_mark"], "left").select(*names, "_starts")
    spans = pa.list_(pa.struct([("first", pa.int64()), ("until", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin, end in split_blocks(whole[text]):
                batch = whole.slice(begin, end - begin)
                words = split_words(batch[text])
                buffer, offsets = text_buffers(batch[text])
                raw, offsets = buffer[offsets[0] : offsets[-1]].tobytes(), offsets - offsets[0]
                texts, removed, counts, gone = [], [], np.diff(words.first), np.zeros(len(batch), np.int64)
                for i in range(len(batch)):
                    starts = batch["_starts"][i].values
                    content, spans_here = raw[offsets[i] : offsets[i + 1]], []
                    if starts is not None:
                        edges = np.zeros(counts[i] + 1, np.int64)
                        np.add.at(edges, starts.to_numpy(), 1)
                        np.add.at(edges, starts.to_numpy() + size, -1)
                        turns = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges) > 0, [0]]).astype(np.int64)))
                        places = np.append(words.starts[words.first[i] : words.first[i + 1]], offsets[i + 1]) - offsets[i]
                        pieces, at = [], 0
                        for first, until in turns.reshape(-1, 2).tolist():
                            pieces.append(content[at : places[first]])
                            at = places[until]
                            spans_here.append({"first": first, "until": until})
                            gone[i] += until - first
                        content = b"".join([*pieces, content[at:]])
                    texts.append(content.decode())
                    removed.append(spans_here)
                columns = {name: batch[name] for name in names} | {text: pa.array(texts, pa.string())}
                columns |= {"n_words": pa.array(counts), "n_removed": pa.array(gone), "removed": pa.array(removed, spans)}
                yield pa.RecordBatch.from_pydict(columns)

    extra = {"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "removed": F.lit(None).cast("array<struct<first:long,until:long>>")}
    return joined.mapInArrow(cut, docs.select(names).withColumns(extra).schema)
