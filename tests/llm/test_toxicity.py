import random

import numpy as np
import pyarrow as pa

from acervo.llm import toxicity


def make(draw, toxic, tell=("vile", "scum", "rotten", "filth")):
    words = [f"w{int(draw.paretovariate(0.6)) % 900}" for _ in range(draw.randint(20, 60))]
    return " ".join(words + (draw.sample(tell, 2) if toxic else []))


def test_held_out_accuracy_and_exact_neighbours(spark):
    # Made-up labelled texts: toxic ones hold two of four words.
    draw = random.Random(3)
    rows = [(i, make(draw, i % 5 == 0), int(i % 5 == 0), 0.5) for i in range(1500)]
    odd = [(2000, None, 0, 0.0), (2001, "", None, 0.0), (2002, "Scum, VILE! " * 3000, None, 0.0), (None, "plain", None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int, score double")
    model = toxicity.fit(docs.where("doc_id < 1000 or doc_id = 2000"))
    got = {r.doc_id: r for r in toxicity.score_texts(docs, model).collect()}
    assert len(got) == len(rows) + len(odd)
    right = sum((got[i].score >= 0.3) == bool(toxic) for i, _, toxic, _ in rows[1000:])
    assert right >= 490
    assert got[2002].score > 0.8 and got[2002].evidence[0].toxic == 1
    assert got[2000].score == got[2001].score == got[None].score < 0.3
    assert all(0 <= r.score <= 1 for r in got.values())

    dense = np.zeros((len(model.examples), len(model.words)))
    for word, (owners, weights) in enumerate(zip(model.postings, model.impacts)):
        dense[owners, word] = weights
    for _, words, weights in model.vectors(pa.array([text for _, text, *_ in rows[:300]])):
        query = np.zeros(len(model.words))
        query[words] = weights
        want = np.sort(dense @ query)[::-1][: toxicity.NEIGHBOURS]
        found, cosines = model.nearest(words, weights)
        assert np.allclose(cosines, want[want > 1e-12][: len(cosines)]) and len(cosines) == (want > 1e-12).sum()


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs)
    assert [r.predicted for r in toxicity.score_texts(docs, model).selectExpr("int(score >= 0.3) predicted").collect()] == [0]
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_telling_words_also_occur_in_clean_texts(spark):
    # Made-up labelled texts: of those with a telling word, two in five are clean.
    draw = random.Random(5)
    rows = []
    for i in range(1500):
        toxic = i % 5 == 0
        tell = ["vile", "scum", "filth"] if toxic else draw.sample(["vile", "scum", "filth"], 1) if i % 5 == 1 and i % 3 else []
        rows.append((i, " ".join([make(draw, False), *tell]), int(toxic)))
    copy = (3000, rows[0][1], None)  # of a labelled toxic text
    docs = spark.createDataFrame([*rows, copy], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 1000"))
    got = {r.doc_id: r.score for r in toxicity.score_texts(docs, model).collect()}
    assert got[3000] >= 0.3
    assert sum(got[i] >= 0.3 for i, _, toxic in rows[1000:] if toxic) >= 95
    assert sum(got[i] < 0.3 for i, _, toxic in rows[1000:] if not toxic) >= 380
