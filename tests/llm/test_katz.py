import math
import random
from collections import Counter

import numpy as np
import pytest

from acervo.llm import katz

# Made-up texts.
LEARNED = ["the cat sat", "The cat ran away", "a dog sat on the cat", "the dog ran", None, "", "x y z " * 9, "cat " * 12]


def test_every_context_sums_to_one_and_base_scores_are_exact(spark):
    learned = spark.createDataFrame([(i, text, 1) for i, text in enumerate(LEARNED)], "doc_id long, text string, word int")
    model = katz.learn(learned)
    tokens = [word for text in LEARNED for word in [*(text or "").lower().split(), None]]
    counts = Counter(tokens)
    assert (model.tokens, model.types) == (len(tokens), len(counts))
    words = {r.word: 10**r.word_log for r in model.words.collect()} | {"unknown": 10**model.unknown_log}
    assert sum(words.values()) == pytest.approx(1)
    pairs = {(r.before, r.word): 10**r.pair_log for r in model.pairs.collect()}
    for r in model.contexts.collect():
        total = sum(pairs.get((r.before, word), 10**r.backoff_log * p) for word, p in words.items())
        assert total == pytest.approx(1)
    texts = [(1, "the cat sat"), (2, "never the"), (None, None), (3, "a"), (3, "a"), (3, "b")]
    got = katz.score_texts(spark.createDataFrame([(*row, 0.5) for row in texts], "doc_id long, text string, score double"), model).collect()
    assert len(got) == len(texts)
    for i, text in texts[:2]:
        own, r = [*text.split(), None], next(r for r in got if r.doc_id == i)
        want = sum(math.log10((counts[w] + 0.1) / (len(tokens) + 0.1 * (len(counts) + 1))) for w in own)
        assert r.base_score == pytest.approx(want) and r.n_tokens == len(own) and r.n_known == sum(w in counts for w in own)
    assert katz.score_texts(learned, katz.learn(learned.limit(0))).count() == len(LEARNED)


def brute_force(learned, scored):
    """Katz backoff worked out with dictionaries; ``None`` stands for a text's start and end."""
    words_of = lambda text: [*(text or "").lower().split(), None]
    pairs = Counter((before, word) for text in learned for before, word in zip(["<s>", *words_of(text)], words_of(text)))
    words = Counter(word for text in learned for word in words_of(text))

    def factors(counts):
        seen = Counter(count for count in counts.values() if count <= 100)
        x, y, w = np.log(list(seen)), np.log(list(seen.values())), np.array(list(seen.values()), float)
        slope = (w @ (x * y) * w.sum() - (w @ x) * (w @ y)) / (w @ (x * x) * w.sum() - (w @ x) ** 2)
        n = {r: math.exp((w @ y - slope * (w @ x)) / w.sum() + slope * math.log(r)) for r in range(1, 7)}
        spill = 6 * n[6] / n[1]
        found = {r: ((r + 1) * n[r + 1] / (r * n[r]) - spill) / (1 - spill) for r in range(1, 6)}
        assert all(0 < factor < 1 for factor in found.values())
        return found

    of_pairs, of_words, total = factors(pairs), factors(words), words.total()
    single = {word: n * of_words.get(n, 1) / total for word, n in words.items()}
    unknown = 1 - sum(single.values())
    contexts = {}
    for (before, word), n in pairs.items():
        contexts.setdefault(before, {})[word] = n

    def chance(before, word):
        own = contexts.get(before)
        if own is None:
            return single.get(word, unknown)
        kept, size = sum(n * of_pairs.get(n, 1) for n in own.values()), sum(own.values())
        size += kept == size
        if word in own:
            return own[word] * of_pairs.get(own[word], 1) / size
        return (1 - kept / size) / (1 - sum(single[w] for w in own)) * single.get(word, unknown)

    return {i: sum(math.log10(chance(before, word)) for before, word in zip(["<s>", *words_of(text)], words_of(text))) for i, text in scored}


def test_scores_equal_brute_force_with_good_turing_discounts(spark):
    # Made-up texts with few frequent and many rare words.
    draw = random.Random(8)
    texts = [" ".join(f"w{int(draw.paretovariate(0.8))}" for _ in range(draw.randint(0, 40))) for _ in range(400)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    got = katz.score_texts(frame(list(enumerate(texts))), katz.learn(frame(list(enumerate(texts[:300])))))
    want = brute_force(texts[:300], enumerate(texts))
    assert {r.doc_id: r.score for r in got.collect()} == pytest.approx(want)


def test_texts_given_to_learn_score_like_others(spark, monkeypatch):
    # Made-up texts in small blocks and parts, with null, empty and repeated rows, and with contexts that only frequent words follow.
    monkeypatch.setattr(katz, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(katz, "PART_KEYS", 500)
    draw = random.Random(9)
    texts = [" ".join(f"w{int(draw.paretovariate(0.8))}" for _ in range(draw.randint(0, 40))) for _ in range(400)] + ["often seen"] * 9 + ["often w1", None, ""]
    rows = [(i, text, i % 4 > 0) for i, text in enumerate(texts)] + [(None, "w1 w2", None), (5, texts[5], True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean").repartition(3).cache()
    model = katz.learn(docs, where=docs.learned, key="doc_id")
    got = katz.score_texts(docs, model)
    assert got.count() == len(rows)
    want = brute_force([text for _, text, learned in rows if learned], [(i, text) for i, text, _ in rows])
    assert {r.doc_id: r.score for r in got.collect()} == pytest.approx(want)
    plain = lambda scores: sorted(map(tuple, scores.collect()), key=lambda row: (row[0] is None, row))
    for one, other in zip(plain(got), plain(katz.score_texts(docs.select("*"), model)), strict=True):
        assert one == pytest.approx(other)
