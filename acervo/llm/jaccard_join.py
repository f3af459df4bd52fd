"""Link texts whose sets of word n-grams have a high Jaccard similarity.

1. Equal sets become one node, so copies cost nothing further.
2. Similar sets meet in a group. For the sizes at hand, linked sets differ in at most
   ``d`` n-grams. If the n-grams are dealt to ``d + 1`` segments by hash, at least one
   segment is the same in both. So each node offers a hash of every segment, and nodes
   that share one are in the same group. Empty segments don't count; sets that have
   some are dealt again, which leaves a chance below 10^-9 to miss a link. Texts that
   share only a passage may also have a segment in common, which would chain most of a
   corpus into one group. So each node also has a print of 128 bits, one from each of
   128 minima of its hashed n-grams, and nodes whose prints agree too little stay
   apart. Linked sets do so with a chance below 10^-9.
3. Each group has a token-group matrix: its sets lie in small blocks, and a matrix
   says which n-grams occur in each block. One row sum bounds what a set can share
   with any member of a block. Only blocks whose bound suffices are opened, and only
   for members that aren't connected with the set yet.

N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.components import connected_components
from acervo.llm.words import Words, mix, split_blocks, split_words
from acervo.session import cut_lineage

#: N-grams that one task compares at once; larger groups are split into pairs of parts.
GROUP_TOKENS = 2_000_000
#: Offers that meet in one task at most, unless more sets make the same one.
PART_OFFERS = 1_000_000
#: Sets with the same segment whose prints are compared; more of them form a group without that.
COMPARED = 128
#: Multipliers that hash n-grams anew for each bit of a print.
_PRINTS = np.random.default_rng(128).integers(1, 2**63, 128, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Offers written in one row.
ROW_OFFERS = 250_000
#: Linked sets that differ in each of so many filled segments have a chance below 10^-9.
SURE_SEGMENTS = 50
#: Sets in one block of the token-group matrix, and cells (one byte each) that it has at most.
BLOCK_SETS, MATRIX_CELLS = 16, 64_000_000


def ngram_set(words: Words, runs: dict[int, np.ndarray], i: int, size: int) -> np.ndarray:
    """The sorted distinct n-grams of text ``i``; a shorter text is one n-gram, an empty one has none."""
    begin, end = words.first[i], words.first[i + 1]
    size = min(size, end - begin)
    if not size:
        return np.zeros(0, np.uint64)
    if size not in runs:
        runs[size] = words.runs(size)
    return np.unique(runs[size][begin : end - size + 1])


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for begin, end in split_blocks(texts):
        words, runs = split_words(texts[begin:end], lower=True), {}
        for i in range(end - begin):
            yield ngram_set(words, runs, i, size)


def _node(tokens: np.ndarray) -> int:
    return int(mix(mix(tokens).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def _print(tokens: np.ndarray) -> np.ndarray:
    """128 bits, of which two sets share about half plus half their Jaccard similarity."""
    least = np.full(len(_PRINTS), np.iinfo(np.uint64).max)
    for at in range(0, len(tokens), 2048):
        np.minimum(least, np.multiply.outer(tokens[at : at + 2048], _PRINTS).min(axis=0), out=least)
    return np.packbits((mix(least) & np.uint64(1)).astype(bool)).view(np.uint64)


def least_agreement(percent: int, chance: float = 1e-9) -> int:
    """Bits that the prints of linked sets share, but for a smaller ``chance``."""
    same, bits, below = (100 + percent) / 200, len(_PRINTS), 0.0
    for agreeing in range(bits):
        below += math.comb(bits, agreeing) * same**agreeing * (1 - same) ** (bits - agreeing)
        if below > chance:
            return agreeing
    return bits


def _meetings(offers: np.ndarray, nodes: np.ndarray, prints: np.ndarray, least: int) -> np.ndarray:
    """Pairs of nodes that connect those with the same offer and similar prints."""
    order = np.lexsort((nodes, offers))
    offers, nodes, prints = offers[order], nodes[order], prints[order]
    heads = np.flatnonzero(np.append(True, offers[1:] != offers[:-1])[: len(offers)])
    sizes = np.diff(np.append(heads, len(offers)))
    last, crowded = np.repeat(heads + sizes, sizes), np.repeat(sizes > COMPARED, sizes)
    pairs = [np.stack([nodes, nodes[np.repeat(heads, sizes)]], 1)[crowded]]
    group, open_ = np.arange(len(offers)), np.flatnonzero(~crowded)
    for step in range(1, COMPARED):
        open_ = open_[open_ + step < last[open_]]
        if not len(open_):
            break
        some = open_[group[open_] != group[open_ + step]]
        agreeing = len(_PRINTS) - np.bitwise_count(prints[some] ^ prints[some + step]).sum(axis=1, dtype=np.int64)
        some = some[agreeing >= least]
        pairs.append(np.stack([nodes[some], nodes[some + step]], 1))
        while len(some := some[group[some] != group[some + step]]):
            a, b = group[some], group[some + step]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group[group] != group).any():
                group = group[group]
    pairs = np.concatenate(pairs)
    return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)


class Segments:
    """Segment hashes of sets for links at ``percent`` or more."""

    def __init__(self, percent: int):
        self.percent, self.bounds = percent, [1]

    def _class(self, size: int) -> int:
        """Linked sets lie in the same size class or in two adjacent ones."""
        while self.bounds[-1] <= size:
            self.bounds.append(self.bounds[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.bounds, size, "right")) - 1

    def offers(self, tokens: np.ndarray) -> np.ndarray:
        """A hash for each filled segment, once with smaller partners in mind and once with larger ones.

        Two sets may agree in empty segments only, so a set with any is dealt again.
        """
        found, own = [], self._class(len(tokens))
        for smaller in (own - 1, own) if own else (own,):
            segments = (self.bounds[smaller + 1] - 1) * (100 - self.percent) // self.percent + 1
            edges = (np.arange(segments + 1, dtype=np.float64) * (2.0**64 / segments))[1:-1].astype(np.uint64)
            for deal in range(1 + SURE_SEGMENTS // segments):
                dealt = np.sort(mix(tokens + np.uint64(deal))) if deal else tokens
                sums = np.append(np.uint64(0), np.cumsum(mix(dealt ^ np.uint64(0x5DEECE66D)), dtype=np.uint64))
                cuts = np.concatenate([[0], np.searchsorted(dealt, edges), [len(dealt)]])
                filled = cuts[1:] > cuts[:-1]
                salt = np.arange(segments, dtype=np.uint64) + np.uint64((smaller << 40) + (deal << 32))
                found.append(mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(salt))[filled])
                if filled.all():
                    break
        return np.concatenate(found)


def _links_in_group(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets of a group, found through its token-group matrix."""
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))  # similar sets side by side
    nodes, sets = nodes[order], [sets[i] for i in order]
    sizes = np.array([len(tokens) for tokens in sets])
    vocabulary, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    columns = max(1, MATRIX_CELLS // len(vocabulary))  # larger groups have larger blocks, not a larger matrix
    blocks = np.arange(len(sets)) // max(BLOCK_SETS, -(-len(sets) // columns))
    matrix = np.zeros((len(vocabulary), blocks[-1] + 1), bool)
    matrix[tokens, np.repeat(blocks, sizes)] = True
    component, links, marked = np.arange(len(sets)), [], np.zeros(len(vocabulary), bool)
    for i in range(1, len(sets)):
        own = tokens[starts[i] : starts[i + 1]]
        least = -(-percent * sizes[i] // 100)  # a linked set shares at least this many
        may_hold = matrix[own].sum(axis=0) >= least
        others = np.flatnonzero(may_hold[blocks[:i]] & (component[:i] != component[i]))
        others = others[(100 * sizes[others] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[others])]
        marked[own] = True
        for j in others:
            if component[j] != component[i]:
                shared = int(marked[tokens[starts[j] : starts[j + 1]]].sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((int(nodes[i]), int(nodes[j])))
                    component[component == component[i]] = component[j]
        marked[own] = False
    return links


def link_texts(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, n_shingles, component_id``: for each row, the smallest id it can reach by links.

    Two texts link when they share at least ``percent`` % of the distinct n-grams that
    either holds; A-Z count as a-z. Texts without words, such as null ones, have no
    n-grams and link with nothing. Rows that repeat an id are texts of their own; a
    null id is never the smallest. An empty table gives no rows.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def pack(nodes: list[int], prints: list[np.ndarray], offers: list[np.ndarray]) -> pa.RecordBatch:
        counts = np.array([len(own) for own in offers], np.int64)
        blobs = [pa.array([each.tobytes()]) for each in (np.array(nodes, np.int64), np.concatenate(prints), counts, np.concatenate(offers))]
        return pa.RecordBatch.from_arrays([*(pa.nulls(1, pa.int64()),) * 3, pa.array([int(counts.sum())]), *blobs], names)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = Segments(percent)
        for batch in batches:
            sizes, nodes, seen = [], [], set()
            makers, prints, offers, waiting = [], [], [], 0
            for tokens in _sets(batch["text"], size):
                sizes.append(len(tokens))
                nodes.append(_node(tokens) if len(tokens) else None)
                if len(tokens) and nodes[-1] not in seen:
                    seen.add(nodes[-1])
                    makers.append(nodes[-1])
                    prints.append(_print(tokens))
                    offers.append(segments.offers(tokens))
                    waiting += len(offers[-1])
                    if waiting >= ROW_OFFERS:
                        yield pack(makers, prints, offers)
                        makers, prints, offers, waiting = [], [], [], 0
            if offers:
                yield pack(makers, prints, offers)
            none = pa.nulls(len(sizes), pa.binary())
            described = [batch["id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.nulls(len(sizes), pa.int64())]
            yield pa.RecordBatch.from_arrays([*described, none, none, none, none], names)

    names = ["id", "n", "node", "made", "nodes", "prints", "counts", "offers"]
    described = cut_lineage(texts.mapInArrow(describe, "id long, n long, node long, made long, nodes binary, prints binary, counts binary, offers binary"))
    members = described.where("made is null").select("id", "n", "node")
    made = described.agg(F.coalesce(F.sum("made"), F.lit(0))).first()[0]
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-made // PART_OFFERS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                nodes, prints, counts, hashes = (np.frombuffer(batch[name][row].as_py(), kind) for name, kind in kinds.items())
                owners, part = np.repeat(np.arange(len(nodes)), counts), (hashes >> np.uint64(32)).astype(np.int64) % parts
                order = np.lexsort((owners, part))
                for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                    makers, times = np.unique(owners[own], return_counts=True)
                    # Inside a part, half of a hash tells offers apart well enough; prints decide.
                    found = (nodes[makers], prints.reshape(-1, 2)[makers], times, hashes[own].astype(np.uint32))
                    yield pa.RecordBatch.from_arrays([pa.array([int(part[own[0]])]), *(pa.array([each.tobytes()]) for each in found)], ["part", *kinds])

    kinds = {"nodes": np.int64, "prints": np.uint64, "counts": np.int64, "offers": np.uint64}
    least = least_agreement(percent)

    def meet(group: pa.Table) -> pa.Table:
        nodes, prints, counts, offers = (np.frombuffer(b"".join(v.as_py() for v in group[name]), kind) for name, kind in (kinds | {"offers": np.uint32}).items())
        pairs = _meetings(offers, np.repeat(nodes, counts), np.repeat(prints.reshape(-1, 2), counts, axis=0), least)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    meetings = described.where("made is not null").select(*kinds).mapInArrow(deal, "part long, nodes binary, prints binary, counts binary, offers binary")
    met = connected_components(meetings.repartition(parts, "part").groupBy("part").applyInArrow(meet, "a long, b long"))
    groups = met.union(met.select("root", "root").distinct()).toDF("node", "hub")
    chosen = members.groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n")).join(groups, "node")
    shares = chosen.groupBy("hub").agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("shares"))
    chosen = chosen.join(shares, "hub").select("id", "node", "hub", "shares")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, hashes = batch["node"].to_numpy(), []
            for node, tokens in zip(nodes, _sets(batch["text"], size)):
                hashes.append(tokens.tobytes() if len(tokens) and _node(tokens) == node else None)
            yield pa.RecordBatch.from_arrays([batch["node"], batch["hub"], batch["shares"], pa.array(hashes, pa.binary())], ["node", "hub", "shares", "tokens"])

    sets = (
        texts.join(chosen, texts["id"].eqNullSafe(chosen["id"]))
        .select("text", "node", "hub", "shares")
        .mapInArrow(fetch, "node long, hub long, shares long, tokens binary")
        .where("tokens is not null")
        .withColumn("own", F.pmod(F.xxhash64("node"), "shares"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
        .select("hub", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "tokens")
    )

    def compare(group: pa.Table) -> pa.Table:
        nodes, first = np.unique(group["node"].to_numpy(), return_index=True)
        found = _links_in_group(nodes, [np.frombuffer(group["tokens"][int(i)].as_py(), np.uint64) for i in first], percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    linked = connected_components(sets.groupBy("hub", "i", "j").applyInArrow(compare, "a long, b long"))
    placed = members.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    return placed.join(smallest, "root", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")
    )
