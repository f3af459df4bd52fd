import random

from acervo.llm import decontamination


def brute_force(text, item):
    """The best weighted similarity of any window of the item's size."""
    from collections import Counter

    def shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    words, wanted = text.lower().split(), item.lower().split()
    b, best = shingles(wanted), 0
    for i in range(max(1, len(words) - len(wanted) + 1)):
        a = shingles(words[i : i + len(wanted)])
        best = max(best, sum((a & b).values()) / sum((a | b).values()))
    return best


def test_finds_edited_passages_and_nothing_else(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice(["th", "er", "an", "re", "on", "in", "ed"]) for _ in range(draw.randint(1, 4)))
    items = [" ".join(word() for _ in range(draw.choice([4, 8, 14, 30, 70]))) for _ in range(30)]
    texts = []
    for i in range(300):
        words = [word() for _ in range(draw.randint(0, 80))]
        if i % 3 == 0:
            passage = draw.choice(items).split()
            for _ in range(draw.choice([0, 0, 1, 2])):
                passage[draw.randrange(len(passage))] = word()
            words[len(words) // 2 : len(words) // 2] = passage
        texts.append(" ".join(words).capitalize())
    rows = [(i, text, 5) for i, text in enumerate(texts)] + [(900, None, 5), (901, "", 5), (902, "a " * 4000, 5), (None, items[3], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, " "), (3, items[3])], "item_id long, text string")
    found = decontamination.find_leaks(docs, bench)
    got = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    want = {(i, j): best for i, text in enumerate(texts) for j, item in enumerate(items) if text and (best := brute_force(text, item)) >= 0.8}
    assert set(got) - {(None, 3)} <= set(want) and got[None, 3] == 1
    missed = [pair for pair in want if pair not in got]
    assert not [pair for pair in missed if want[pair] > 0.9] and len(missed) <= 0.05 * len(want)
    assert all(abs(got[pair] - want[pair]) < 1e-9 for pair in got if pair[0] is not None)
    assert decontamination.find_leaks(docs.limit(0), bench).count() == decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_finds_passages_whose_prints_differ_much(spark):
    # Made-up passages with four of 40 words changed; their prints differ in 20 to 23 bits.
    def text(n, places):
        return " ".join(f"{n * 100 + i:08d}" for i in places)

    numbers = [1259, 20940, 29264]
    docs = spark.createDataFrame([(n, text(n, [*range(36), *range(50, 54)])) for n in numbers], "doc_id long, text string")
    bench = spark.createDataFrame([(n, text(n, range(40))) for n in numbers], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_leaks(docs, bench).collect()) == numbers
