"""Score texts for toxicity by their nearest labelled examples.

Texts are compared by the exact cosine of TF-IDF vectors over the words that go
with a label: a chi-square test over the labelled texts picks them, so that the
many words that say nothing about toxicity don't drown those that do. Examples lie
in blocks; a block-max inverted index holds, for each word, its largest weight in
every block, which bounds what any example of the block can score. Blocks that
can't hold one of the nearest examples are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.words import split_blocks, split_words
from acervo.session import cut_lineage

#: Labelled texts that a model learns from at most.
EXAMPLES = 20_000
#: Words kept at most, and the evidence that each needs (chi-square; 0.1 % by chance is 10.8).
VOCABULARY, EVIDENCE = 4_000, 16.0
NEIGHBOURS = 15
#: Weight of the share of toxic texts without a telling word, against neighbours of cosine 1.
PRIOR_WEIGHT = 0.5
BLOCK = 128


def _distinct_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: its first text, and owner, hash and count of each distinct word per text."""
    for begin, end in split_blocks(texts):
        words = split_words(texts[begin:end], lower=True, punctuation=False)
        order = np.lexsort((words.hashes, owners := words.owners()))
        owners, hashes = owners[order], words.hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
        at = np.flatnonzero(new)
        yield begin, owners[at] + begin, hashes[at].view(np.int64), np.diff(np.append(at, len(hashes)))


@dataclass
class ToxicityModel:
    words: np.ndarray  #: sorted hashes of the vocabulary
    weights: np.ndarray  #: inverse document frequency of each word
    examples: np.ndarray  #: ids of the examples
    toxic: np.ndarray
    holders: np.ndarray  #: the examples that hold each word, word after word
    shares: np.ndarray  #: and its weight in their unit vectors
    starts: np.ndarray  #: where the holders of each word in each block begin, and the end
    peaks: np.ndarray  #: largest weight by word and block
    prior: float  #: share of toxic texts among those without a word of the vocabulary

    @property
    def postings(self) -> list[np.ndarray]:
        """Per word, the examples that hold it."""
        return np.split(self.holders, self.starts[self.peaks.shape[1] : -1 : self.peaks.shape[1]])

    @property
    def impacts(self) -> list[np.ndarray]:
        """Per word, its weight in the unit vectors of ``postings``."""
        return np.split(self.shares, self.starts[self.peaks.shape[1] : -1 : self.peaks.shape[1]])

    def vectors(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each text's place, words and unit-length TF-IDF weights; texts without known words are left out."""
        for _, owners, hashes, counts in _distinct_words(texts):
            place = np.searchsorted(self.words, hashes)
            known = self.words[np.minimum(place, len(self.words) - 1)] == hashes if len(self.words) else np.zeros(len(hashes), bool)
            owners, place, counts = owners[known], place[known], counts[known]
            weights = (1 + np.log(counts)) * self.weights[place]
            cuts = np.flatnonzero(np.diff(owners)) + 1
            for first, part, weight in zip(owners[np.append(0, cuts)] if len(owners) else (), np.split(place, cuts), np.split(weights, cuts)):
                yield int(first), part, weight / np.sqrt(weight @ weight)

    def nearest(self, words: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a word, ties to the earlier example."""
        bounds = weights @ self.peaks[words] + 1e-9
        order = np.argsort(-bounds, kind="stable")
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        kth, step, at = 1e-9, 16, 0
        while at < len(order) and bounds[order[at]] > kth:
            batch = order[at : at + step]
            batch = batch[bounds[batch] > kth]
            # Only the postings inside the opened blocks are read: one run of them per word and block.
            runs = np.add.outer(words * len(bounds), batch).ravel()
            firsts, ends = self.starts[runs], self.starts[runs + 1]
            shifts = np.tile((np.arange(len(batch)) - batch) * BLOCK, len(words))
            run = np.repeat(np.arange(len(runs)), ends - firsts)
            entries = np.arange(len(run)) + (ends - np.cumsum(ends - firsts))[run]
            parts = np.repeat(weights, len(batch))[run] * self.shares[entries]
            sums = np.bincount(self.holders[entries] + shifts[run], parts, len(batch) * BLOCK)
            near = np.flatnonzero(sums >= kth)
            found = np.append(found, batch[near // BLOCK] * BLOCK + near % BLOCK)
            cosines = np.append(cosines, sums[near])
            if len(cosines) > k:
                kth = max(kth, np.partition(cosines, len(cosines) - k)[len(cosines) - k])
                found, cosines = found[cosines >= kth], cosines[cosines >= kth]
            at, step = at + len(batch), 2 * step
        best = np.lexsort((found, -cosines))[:k]
        return found[best], cosines[best]

    def score(self, cosines: np.ndarray, toxic: np.ndarray) -> float:
        """The neighbours' votes, weighted by cosine and drawn towards the prior when they are far."""
        return float((cosines @ toxic + PRIOR_WEIGHT * self.prior) / (cosines.sum() + PRIOR_WEIGHT))


def pick_examples(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts of at most ``EXAMPLES`` labelled rows, chosen by a hash of their key.

    Rows without a label don't count. The bound makes it safe to send the chosen
    keys to the documents, so that no other text is moved.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(key, label).orderBy(F.xxhash64(key), key).limit(EXAMPLES)
    return docs.select(key, text).join(F.broadcast(chosen), key)


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id") -> ToxicityModel:
    """Learn from labelled texts. Equal texts count once, toxic if any of them is; rows without a label don't count.

    Only the vocabulary (at most ``VOCABULARY`` words) and the telling words of at
    most ``EXAMPLES`` texts come to the driver.
    """
    known = cut_lineage(
        labelled.where(F.col(label).isNotNull())
        .groupBy(F.coalesce(text, F.lit("")).alias("text"))
        .agg(F.max(F.col(label).cast("int")).alias("toxic"), F.min(key).cast("string").alias("key"))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for _, owners, hashes, _ in _distinct_words(batch["text"]):
                words, place = np.unique(hashes, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words), pa.array(np.bincount(place, toxic[owners], len(words)).astype(np.int64)), pa.array(np.bincount(place, minlength=len(words)))],
                    ["word", "toxic", "texts"],
                )

    total = known.agg(F.count("*").alias("texts"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    everywhere = max(total.texts, 1)
    share = min(max(total.toxic / everywhere, 1e-6), 1 - 1e-6)
    surplus = F.greatest(F.abs(F.col("toxic") - share * F.col("texts")) - 0.5, F.lit(0.0))  # corrected for continuity: many words are rare
    chance = F.col("texts") * share * (1 - share) * (1 - F.col("texts") / (everywhere + 1))
    telling = (
        known.mapInArrow(count, "word long, toxic long, texts long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .withColumn("evidence", surplus * surplus / chance)
        .where(F.col("evidence") >= EVIDENCE)
        .orderBy(F.desc("evidence"), "word").limit(VOCABULARY).toPandas().sort_values("word")
    )
    model = ToxicityModel(
        telling["word"].to_numpy(np.int64), np.log(1 + everywhere / telling["texts"].to_numpy(np.float64)),
        np.zeros(0, object), np.zeros(0), np.zeros(0, np.int64), np.zeros(0), np.zeros(1, np.int64), np.zeros((len(telling), 0)), share,
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, weights = [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
            for place, own, weight in model.vectors(batch["text"]):
                words[place], weights[place] = own, weight
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["toxic"], pa.array(words, pa.list_(pa.int64())), pa.array(weights, pa.list_(pa.float64()))],
                ["key", "toxic", "words", "weights"],
            )

    described = known.mapInArrow(describe, "key string, toxic int, words array<long>, weights array<double>")
    examples = described.orderBy(F.xxhash64("key"), "key").limit(EXAMPLES).toPandas()
    silent = examples["words"].map(len) == 0
    model.prior = float((examples["toxic"][silent].sum() + share) / (silent.sum() + 1))
    examples = examples[~silent]
    # Examples with the same strongest words share a block, which keeps the blocks' bounds low.
    strongest = [[words[i] for i in np.argsort(-np.array(weights), kind="stable")] for words, weights in zip(examples["words"], examples["weights"])]
    examples = examples.iloc[sorted(range(len(examples)), key=strongest.__getitem__)]
    model.examples, model.toxic = examples["key"].to_numpy(), examples["toxic"].to_numpy(np.float64)
    sizes = examples["words"].map(len).to_numpy(np.int64)
    words = np.concatenate([*examples["words"], np.zeros(0)]).astype(np.int64)
    weights, owners = np.concatenate([*examples["weights"], np.zeros(0)]), np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((owners, words))
    model.holders, model.shares = owners[order], weights[order]
    model.peaks = np.zeros((len(telling), -(-len(sizes) // BLOCK)))
    blocks = model.peaks.shape[1]
    model.starts = np.searchsorted(words[order] * blocks + owners[order] // BLOCK, np.arange(len(telling) * blocks + 1))
    np.maximum.at(model.peaks, (words, owners // BLOCK), weights)
    return model


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence``, the nearest examples as ``key, cosine, toxic``.

    A text without any telling word, such as a null or empty one, gets the share
    of toxic texts among such examples, and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by VOCABULARY and EXAMPLES
    evidence = pa.list_(pa.struct([("key", pa.string()), ("cosine", pa.float64()), ("toxic", pa.int32())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, reasons = np.full(len(batch), model.prior), [[] for _ in range(len(batch))]
            for place, words, weights in model.vectors(batch[text]) if len(model.examples) else ():
                near, cosines = model.nearest(words, weights)
                scores[place] = model.score(cosines, model.toxic[near])
                reasons[place] = [
                    {"key": model.examples[i], "cosine": float(cosine), "toxic": int(model.toxic[i])}
                    for i, cosine in zip(near[:3], cosines)
                ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(reasons, evidence)], [*batch.schema.names, "score", "evidence"]
            )

    kept = docs.drop("score", "evidence")
    schema = kept.select("*", F.lit(0.0).alias("score"), F.lit(None).cast("array<struct<key:string,cosine:double,toxic:int>>").alias("evidence")).schema
    return kept.mapInArrow(judge, schema)
