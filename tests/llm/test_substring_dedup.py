import random
import re
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from acervo.llm import substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    """Kept words of each text by comparing all passages."""
    first, texts = {}, [(-(2**63) if i is None else i, WORD.findall(text or "")) for i, text in rows]
    for i, words in texts:
        for at in range(len(words) - size + 1):
            passage = tuple(words[at : at + size])
            first[passage] = min(first.get(passage, (i, at)), (i, at))
    kept = []
    for i, words in texts:
        gone = {at + j for at in range(len(words) - size + 1) if first[tuple(words[at : at + size])] != (i, at) for j in range(size)}
        kept.append([word for j, word in enumerate(words) if j not in gone])
    return kept


@pytest.mark.parametrize("part", [4_000_000, 40])
def test_equals_brute_force(spark, part):
    draw = random.Random(5)
    shared = [[f"s{draw.randint(0, 50)}" for _ in range(draw.randint(4, 30))] for _ in range(6)]
    rows = []
    for i in range(250):
        words = []
        for _ in range(draw.randint(0, 5)):
            words += draw.choice(shared) if draw.random() < 0.5 else [f"é{draw.randint(0, 400)}" for _ in range(draw.randint(1, 15))]
        rows.append((i * 7 % 250, "".join(word + draw.choice([" ", "\n", " \t"]) for word in words)))
    rows += [(300, None), (301, ""), (302, "a " * 3000), (303, "short"), (None, " ".join(shared[0] * 2)), (304, rows[3][1]), (304, rows[3][1])]
    docs = spark.createDataFrame([(*row, 9) for row in rows], "doc_id long, text string, n_words int").repartition(3)
    got = substring_dedup.remove_repeats(docs, 6, part_suffixes=part).collect()
    assert len(got) == len(rows)
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    want = sorted(((i, " ".join(kept), len(WORD.findall(text or ""))) for (i, text), kept in zip(rows, brute_force(rows, 6))), key=key)
    assert sorted(((r.doc_id, " ".join(WORD.findall(r.text)), r.n_words) for r in got), key=key) == want
    assert all(r.n_removed == sum(span.until - span.first for span in r.removed) for r in got)
    assert substring_dedup.remove_repeats(docs.limit(0), 6).count() == 0


def test_suffixes_leave_no_shuffle_files(spark):
    # Made-up texts of one-letter words, which take far less disk than a hash for each word.
    draw, count = random.Random(6), 400_000
    docs = spark.createDataFrame([(i, " ".join(draw.choices("abcdefghij", k=count // 40))) for i in range(40)], "doc_id long, text string").repartition(3)
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {path: path.stat().st_size for folder in folders for path in Path(folder).rglob("shuffle_*.data")}
    earlier = files()
    assert substring_dedup.remove_repeats(docs).agg({"n_words": "sum"}).first()[0] == count
    for _ in range(20):  # files are removed in the background
        left = sum(size for path, size in files().items() if path not in earlier)
        if left < 4 * count:
            break
        time.sleep(0.5)
    assert 0 < left < 4 * count


def test_tasks_hold_little_more_than_their_input(spark, monkeypatch):
    # Made-up texts of numbers, few of which repeat a passage.
    draw = np.random.default_rng(7)
    texts = [" ".join(map(str, draw.integers(10_000, 99_999, 1000))) for _ in range(1200)]
    texts[-1] = texts[0]
    docs = spark.createDataFrame([(1, texts[0])], "doc_id long, text string")
    tasks = {}

    def remember(owner, name):
        own = getattr(owner, name)
        monkeypatch.setattr(owner, name, lambda self, task, schema: tasks.update({task.__name__: task}) or own(self, task, schema))

    remember(type(docs), "mapInArrow")
    remember(GroupedData, "applyInArrow")
    substring_dedup.find_repeats(docs, part_suffixes=8)

    def run(task, given):
        tracemalloc.start()
        done = task(given)
        done = done if isinstance(done, pa.Table) else list(done)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return done, peak / 1_200_000

    batch = pa.RecordBatch.from_pydict({"text": texts, "_id": np.arange(1200), "_mark": np.arange(1200)})
    blocks, packing = run(tasks["suffixes"], [batch])
    repeats, resolving = run(tasks["resolve"], pa.Table.from_batches(blocks))
    assert sum(len(value.as_py()) for value in repeats["starts"]) == 4 * 981
    assert packing < 80 and resolving < 30
