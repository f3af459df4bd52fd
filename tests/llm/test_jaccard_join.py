import random

import numpy as np
import pytest

from acervo.llm import jaccard_join
from acervo.llm.components import connected_components


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
        width = min(size, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    smallest = {r: min(row[0] for row, own in zip(rows, root) if own == r) for r in root}
    return sorted((row[0], len(s), smallest[r]) for row, s, r in zip(rows, sets, root))


@pytest.mark.parametrize(("size", "percent", "tokens"), [(3, 90, 4_000_000), (5, 80, 4_000_000), (3, 80, 600)])
def test_equals_brute_force(spark, monkeypatch, size, percent, tokens):
    monkeypatch.setattr(jaccard_join, "GROUP_TOKENS", tokens)
    draw = random.Random(size)
    rows = []
    for _ in range(60):
        base = [f"w{int(draw.paretovariate(0.5)) % 3000}" for _ in range(draw.choice([1, 2, 3, 6, 12, 30, 90, 250]))]
        for _ in range(draw.choice([1, 2, 3, 12])):
            own = list(base)
            for _ in range(draw.randint(0, len(own) // 25 + 1)):
                at = draw.randrange(len(own))
                own[at : at + draw.randint(0, 1)] = draw.choice([[], ["New"], ["x", "y"]])
            rows.append((len(rows), " ".join(own)))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, rows[0][1].upper()), (5003, rows[0][1])]
    docs = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, node string").repartition(3)
    got = sorted(tuple(r) for r in jaccard_join.link_texts(docs, size, percent).collect())
    assert got == brute_force(rows, size, percent)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "A b c d")], "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.link_texts(docs).collect()} == {4}
    assert jaccard_join.link_texts(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = list(range(200))
    random.Random(2).shuffle(chain)
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (900, 901), (901, 900), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 200)} | {901: 900}


def test_only_similar_prints_meet():
    draw = np.random.default_rng(1)
    tokens = draw.integers(1, 2**63, 3000, dtype=np.uint64)
    # Nodes 0 to 2 share 90 % with each other, 3 and 4 only a passage of a fifth.
    sets = [np.append(tokens[:950], tokens[1000 + 50 * i : 1050 + 50 * i]) for i in range(3)]
    sets += [np.append(tokens[:200], tokens[1200 + 800 * i : 2000 + 800 * i]) for i in range(2)]
    prints = np.stack([jaccard_join._print(tokens) for tokens in sets])
    offers = np.repeat(np.uint64([7, 9]), 5)
    least = jaccard_join.least_agreement(80)
    assert 80 < least < 100
    found = jaccard_join._meetings(offers, np.tile(np.arange(5), 2), np.tile(prints, (2, 1)), least)
    assert found.tolist() == [[0, 1], [1, 2]]
    assert jaccard_join._meetings(offers[:0], np.arange(0), prints[:0], least).shape == (0, 2)


def test_matrix_of_a_large_group_stays_small(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMPARED", 8)
    monkeypatch.setattr(jaccard_join, "MATRIX_CELLS", 400)
    monkeypatch.setattr(jaccard_join, "PART_OFFERS", 50)
    monkeypatch.setattr(jaccard_join, "ROW_OFFERS", 30)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words[:i], f"new{i}", *words[i + 1 :]])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in jaccard_join.link_texts(docs).collect()) == brute_force(rows, 5, 80)
