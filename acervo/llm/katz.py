"""Score texts with a Katz backoff model of word pairs.

Good-Turing discounts take a little from each count up to ``DISCOUNTED``; what that frees
in a context goes to the words never seen there, in proportion to their own probability.
A word's probability backs off in the same way to one event for all unknown words, so the
probabilities in every context sum to 1.

Counts grow with the corpus, so they are never collected. Texts are kept in blocks that
number their own words. A block sends the sorted hashes of its distinct words and pairs to
the parts that add them up, and gets the totals back in the same order. So a pair takes
about 6 bytes of a shuffle, however many texts hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.llm.words import mix, split_blocks, split_words
from acervo.session import cut_lineage

DISCOUNTED = 5
#: Counts up to which counts of counts are smoothed.
SMOOTHED = 100
#: Stands for the hash of a text's end, which is also what its first word follows.
END = 2
BLOCK_BYTES = 1 << 23
#: Words or pairs that one part should add up at most.
PART_KEYS = 2_000_000


def count_pairs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``<keep>, before, word, times`` for each text: how often each word follows each other one.

    A-Z count as a-z. The end follows the last word, and the first word follows an end.
    Words are 64-bit hashes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in split_blocks(batch[text]):
                words = split_words(batch[text][begin:end], lower=True)
                ends = words.first[1:]
                following = np.insert(words.hashes.view(np.int64), ends, END)
                before = np.insert(words.hashes.view(np.int64), words.first[:-1], END)
                owners = np.insert(words.owners(), ends, np.arange(end - begin))
                order = np.lexsort((following, before, owners))
                keys = np.stack([owners, before, following])[:, order]
                heads = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
                rows = pa.array(keys[0, heads] + begin)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name].take(rows) for name in keep), pa.array(keys[1, heads]), pa.array(keys[2, heads]), pa.array(np.diff(np.append(heads, len(order))))],
                    [*keep, "before", "word", "times"],
                )

    schema = docs.select(*keep, *(F.lit(0).cast("long").alias(name) for name in ("before", "word", "times"))).schema
    return docs.select(*keep, text).mapInArrow(count, schema)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, the lowest bytes of all first, in as many bytes as the largest needs."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(raw: bytes, count: int) -> np.ndarray:
    values = np.zeros((count, 8), np.uint8)
    if count:
        values[:, : len(raw) // count] = np.frombuffer(raw, np.uint8).reshape(-1, count).T
    return values.view(np.int64).ravel()


def encode(docs: DataFrame, learned: Column, key: Column, text: str = "text") -> DataFrame:
    """All texts in blocks: their keys, the words of the block and each text as numbers of these words."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin, end in split_blocks(batch["text"], BLOCK_BYTES):
                words = split_words(batch["text"][begin:end], lower=True)
                vocabulary, codes = np.unique(np.insert(words.hashes.view(np.int64), words.first[1:], END), return_inverse=True)
                keys = batch["key"][begin:end]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number]), pa.array([len(codes)]), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                        *(pa.array([each], pa.binary()) for each in (
                            batch["learned"][begin:end].to_numpy(zero_copy_only=False).tobytes(), _pack(np.diff(words.first) + 1), vocabulary.tobytes(), _pack(codes),
                        )),
                    ],
                    ["block", "tokens", "keys", "learned", "lengths", "vocabulary", "codes"],
                )
                number += 1

    rows = docs.select(key.alias("key"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(blocks, f"block long, tokens long, keys array<{kind}>, learned binary, lengths binary, vocabulary binary, codes binary")


class Block:
    """The texts of one block as numbers of its words, and its distinct pairs."""

    def __init__(self, row: dict):
        self.vocabulary = np.frombuffer(row["vocabulary"], np.int64)
        self.codes = _unpack(row["codes"], row["tokens"])
        self.lengths = _unpack(row["lengths"], len(row["learned"]))
        before = np.append(np.searchsorted(self.vocabulary, END), self.codes[:-1])
        pairs, self.pair = np.unique(before * len(self.vocabulary) + self.codes, return_inverse=True)
        self.before, self.word = np.divmod(pairs, len(self.vocabulary))

    def hashes(self) -> list[np.ndarray]:
        """Those of all words and of all pairs."""
        words = mix(self.vocabulary.view(np.uint64))
        return [words, mix(words[self.before] * np.uint64(0x9E3779B97F4A7C15) + words[self.word])]

    def totals(self, rows: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        """For words and for pairs, how often each occurs in all learned texts and whether it is told of here."""
        rows = sorted((row for row in rows.select(["slot", "size", "totals"]).to_pylist() if row["totals"] is not None), key=lambda row: row["slot"])
        found, at = np.concatenate([_unpack(row["totals"], row["size"]) for row in rows]), 0
        result = []
        for hashes in self.hashes():
            values = np.empty(len(hashes), np.int64)
            values[np.argsort(hashes)] = found[at : at + len(hashes)]
            at += len(hashes)
            result.append((values >> 1, (values & 1).astype(bool)))
        return result


def add_up(blocks: DataFrame) -> DataFrame:
    """``slot, block, size, totals``: how often the words and pairs of each block occur in all learned texts.

    Words have the first half of the slots. The lowest bit of a total is set in one of the blocks that hold the word or pair.
    """
    tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    parts = max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-tokens // PART_KEYS))
    edges = np.array([(i << 64) // parts for i in range(parts)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = batch.slice(row, 1).to_pylist()[0]
                block, rows = Block(own), []
                learned = np.repeat(np.frombuffer(own["learned"], bool), block.lengths)
                members = block.codes[learned], block.pair[learned]
                for kind, (hashes, member) in enumerate(zip(block.hashes(), members)):
                    order = np.argsort(hashes)
                    hashes, times = hashes[order], np.bincount(member, minlength=len(order))[order]
                    cuts = np.append(np.searchsorted(hashes, edges), len(hashes))
                    for part in np.flatnonzero(np.diff(cuts)).tolist():
                        some = slice(cuts[part], cuts[part + 1])
                        gaps = np.diff(hashes[some], prepend=hashes[some][:1])
                        rows.append((kind * parts + part, own["block"], len(gaps), int(hashes[some].view(np.int64)[0]), _pack(gaps), _pack(times[some])))
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["slot", "block", "size", "lowest", "gaps", "times"])

    def add(group: pa.Table) -> pa.Table:
        sizes = group["size"].to_numpy()
        hashes = np.concatenate([
            np.cumsum(_unpack(gaps.as_py(), size).view(np.uint64)) + np.int64(lowest).view(np.uint64)
            for gaps, size, lowest in zip(group["gaps"], sizes, group["lowest"].to_numpy())
        ])
        times = np.concatenate([_unpack(each.as_py(), size) for each, size in zip(group["times"], sizes)])
        order = np.argsort(hashes, kind="stable")
        heads = np.append(True, np.diff(hashes[order]) != 0)
        same = np.cumsum(heads) - 1
        found = np.add.reduceat(times[order], np.flatnonzero(heads))[same] << 1
        learned = np.flatnonzero(times[order])
        found[learned[np.diff(same[learned], prepend=-1) != 0]] += 1
        totals = np.empty_like(found)
        totals[order] = found
        packed = pa.array([_pack(each) for each in np.split(totals, np.cumsum(sizes)[:-1])], pa.binary())
        return group.select(["slot", "block", "size"]).append_column("totals", packed)

    sent = blocks.mapInArrow(send, "slot long, block long, size long, lowest long, gaps binary, times binary")
    return sent.repartition(2 * parts, "slot").groupBy("slot").applyInArrow(add, "slot long, block long, size long, totals binary").withColumn("pairs", F.col("slot") >= parts)


def count_counts(totals: DataFrame) -> list[dict[int, tuple[int, int]]]:
    """For words and for pairs: how many occur how often, and their occurrences. Counts over ``SMOOTHED`` are one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, size, raw in zip(*(batch[name].to_pylist() for name in ("pairs", "size", "totals"))):
                values = _unpack(raw, size)
                values = values[values & 1 == 1] >> 1
                capped = np.minimum(values, SMOOTHED + 1)
                events, times = np.bincount(capped, minlength=1), np.bincount(capped, values, minlength=1)
                seen = np.flatnonzero(events)
                yield pa.RecordBatch.from_arrays([pa.array([pairs] * len(seen), pa.bool_()), pa.array(seen), pa.array(events[seen]), pa.array(times[seen].astype(np.int64))], ["pairs", "n", "events", "times"])

    rows = totals.mapInArrow(count, "pairs boolean, n long, events long, times long").groupBy("pairs", "n").agg(F.sum("events").alias("events"), F.sum("times").alias("times"))
    found = rows.collect()  # at most 2 * (SMOOTHED + 1) rows
    return [{row.n: (row.events, row.times) for row in found if row.pairs == pairs} for pairs in (False, True)]


def good_turing(counts: dict[int, tuple[int, int]]) -> np.ndarray:
    """Katz's Good-Turing factors for counts of 1 to ``DISCOUNTED``.

    Counts of counts are smoothed by a straight line through their logarithms, weighted by
    how many events stand behind each, as single ones fall too unevenly. Without two
    different counts there is no line, and half a count is taken off.
    """
    seen, events = np.array([(n, found[0]) for n, found in counts.items() if n <= SMOOTHED], np.float64).reshape(-1, 2).T
    r = np.arange(1, DISCOUNTED + 2)
    if len(seen) > 1:
        slope, height = np.polyfit(np.log(seen), np.log(events), 1, w=np.sqrt(events))
        n = np.exp(height + slope * np.log(r))
        spill = r[-1] * n[-1] / n[0]
        factors = (r[1:] * n[1:] / (r[:-1] * n[:-1]) - spill) / (1 - spill) if spill < 1 else np.zeros(1)
        if ((0 < factors) & (factors < 1)).all():
            return factors
    return (r[:-1] - 0.5) / r[:-1]


def _discount(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.append(factors, 1.0)[np.clip(counts - 1, 0, DISCOUNTED)]


def _discounted(count: Column, factors: np.ndarray) -> Column:
    return count * F.coalesce(F.get(F.array(*map(F.lit, factors.tolist())), (count - 1).cast("int")), F.lit(1.0))


@dataclass
class KatzModel:
    pairs: DataFrame  #: before, word, pair_log
    words: DataFrame  #: word, seen, word_log
    contexts: DataFrame  #: before, backoff_log
    tokens: int  #: tokens learned from
    types: int  #: distinct ones
    unknown_log: float  #: log10 probability of an unknown word
    docs: DataFrame  #: the texts given, also those not learned from
    columns: tuple[str | None, str]  #: their key and text
    score_docs: Callable[[], DataFrame]  #: scores all of them


def learn(docs: DataFrame, text: str = "text", where: Column | None = None, key: str | None = None) -> KatzModel:
    """Count the texts of ``docs``, or those that fulfil ``where``, and write the model's tables.

    The other texts are only looked up, so that all of ``docs`` can be scored by ``key``
    without being counted again. Without any text, everything is unknown.
    """
    blocks = cut_lineage(encode(docs, F.lit(True) if where is None else where, F.lit(None).cast("long") if key is None else F.col(key), text))
    totals = cut_lineage(add_up(blocks), release=True)
    of_words, of_pairs = count_counts(totals)
    word_factors, factors = good_turing(of_words), good_turing(of_pairs)
    tokens, types = (sum(found[i] for found in of_words.values()) for i in (1, 0))
    freed = sum(found[1] * (1 - word_factors[n - 1]) for n, found in of_words.items() if n <= DISCOUNTED)
    # When every word is frequent, one token's worth is kept for unknown words.
    scale, unknown = (tokens, freed / tokens) if freed else (tokens + 1, 1 / (tokens + 1))
    unknown_log = float(np.log10(unknown))

    def followers(own: pa.Table, rows: pa.Table) -> pa.Table:
        block = Block(own.to_pylist()[0])
        (seen, _), (n, told) = block.totals(rows)
        before, word, n = block.before[told], block.word[told], n[told]
        sums = [np.bincount(before, each, len(seen)).astype(np.float64) for each in (n - _discount(n, factors), _discount(seen, word_factors)[word] / scale)]
        some = np.unique(before)
        return pa.table({"word": block.vocabulary[some], "seen": seen[some], "freed": sums[0][some], "covered": sums[1][some]})

    def list_pairs(own: pa.Table, rows: pa.Table) -> pa.Table:
        block = Block(own.to_pylist()[0])
        n, told = block.totals(rows)[1]
        return pa.table({"before": block.vocabulary[block.before[told]], "word": block.vocabulary[block.word[told]], "n": n[told]})

    def list_asked(own: pa.Table, rows: pa.Table) -> pa.Table:
        """Contexts with words that never follow there, and those that might have frequent followers only."""
        block = Block(own.to_pylist()[0])
        n = block.totals(rows)[1][0]
        asked = np.ones(len(block.vocabulary), bool)
        asked[block.before[(0 < n) & (n <= DISCOUNTED)]] = False
        asked[block.before[n == 0]] = True
        codes = np.flatnonzero(asked)
        return pa.table({"block": np.repeat(own["block"].to_numpy(), len(codes)), "code": codes, "before": block.vocabulary[codes]})

    def score(own: pa.Table, rows: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        block = Block(row)
        (seen, _), (n, _) = block.totals(rows)
        answers = rows.filter(rows["code"].is_valid())
        size, backoff = seen.astype(np.float64), np.zeros(len(seen))
        size[answers["code"].to_numpy()], backoff[answers["code"].to_numpy()] = answers["all"].to_numpy(), answers["backoff_log"].to_numpy()
        word_log = np.where(seen > 0, np.log10(np.maximum(_discount(seen, word_factors), 1e-9) / scale), unknown_log if tokens else 0.0)
        known = np.log10(np.maximum(_discount(n, factors), 1e-9) / np.maximum(size[block.before], 1))
        logs = np.where(n > 0, known, backoff[block.before] + word_log[block.word])
        base = np.log10((seen + 0.1) / (tokens + 0.1 * (types + 1)))
        heads = np.cumsum(block.lengths) - block.lengths
        sums = [np.add.reduceat(each, heads) for each in ((seen > 0).astype(np.int64)[block.codes], base[block.codes], logs[block.pair])]
        return pa.table([own["keys"].combine_chunks().flatten(), block.lengths, *sums], ["key", "n_tokens", "n_known", "base_score", "score"])

    def meet(others: DataFrame, work, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(others.groupBy("block")).applyInArrow(work, schema)

    found = meet(totals, followers, "word long, seen long, freed double, covered double").groupBy("word").agg(F.max("seen").alias("seen"), F.sum("freed").alias("freed"), F.sum("covered").alias("covered"))
    # A context with frequent followers only also keeps one token's worth for others.
    size = F.when(F.col("freed") > 0, F.col("seen")).otherwise(F.col("seen") + 1)
    rest = F.when(F.col("freed") > 0, F.col("freed")).otherwise(1.0)
    known = cut_lineage(found.select("word", "seen", size.alias("all"), F.log10(rest / size / (1 - F.col("covered"))).alias("backoff_log")), release=True)
    contexts = known.select(F.col("word").alias("before"), "all", "backoff_log")

    def score_docs() -> DataFrame:
        asked = meet(totals, list_asked, "block long, code long, before long").join(contexts, "before").drop("before")
        answers = totals.unionByName(cut_lineage(asked, release=True), allowMissingColumns=True)
        kind = blocks.schema["keys"].dataType.elementType.simpleString()
        return meet(answers, score, f"key {kind}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("key", key)

    return KatzModel(
        meet(totals, list_pairs, "before long, word long, n long").join(contexts, "before").select("before", "word", F.log10(_discounted(F.col("n"), factors) / F.col("all")).alias("pair_log")),
        known.select("word", "seen", F.log10(_discounted(F.col("seen"), word_factors) / scale).alias("word_log")),
        contexts.drop("all"), tokens, types, unknown_log if tokens else 0.0, docs, (key, text), score_docs,
    )


def score_texts(docs: DataFrame, model: KatzModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, n_tokens, n_known, base_score, score`` for every row.

    ``score`` is the text's log10 probability. ``base_score`` is that under single words
    with 0.1 added to each count. Rows that repeat an id and a text score alike.
    The texts that ``learn`` was given with this key are scored from what it counted.
    """
    if docs is model.docs and (key, text) == model.columns:
        return model.score_docs()
    rows = docs.select(F.col(key), F.crc32(F.coalesce(text, F.lit(""))).alias("_mark"), F.col(text))
    base = F.log10((F.coalesce("seen", F.lit(0)) + 0.1) / F.lit(model.tokens + 0.1 * (model.types + 1)))
    backed_off = F.coalesce("backoff_log", F.lit(0.0)) + F.coalesce("word_log", F.lit(model.unknown_log))
    tokens = count_pairs(rows.dropDuplicates([key, "_mark"]), text, (key, "_mark"))
    scores = (
        tokens.join(model.pairs, ["before", "word"], "left").join(model.words, "word", "left").join(model.contexts, "before", "left")
        .groupBy(F.col(key).alias("_key"), F.col("_mark").alias("_own"))
        .agg(
            F.sum("times").alias("n_tokens"),
            F.sum(F.when(F.col("seen") > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("times") * base).alias("base_score"),
            F.sum(F.col("times") * F.coalesce("pair_log", backed_off)).alias("score"),
        )
    )
    same = rows[key].eqNullSafe(scores["_key"]) & (rows["_mark"] == scores["_own"])
    return rows.drop(text).join(scores, same).select(key, "n_tokens", "n_known", "base_score", "score")
