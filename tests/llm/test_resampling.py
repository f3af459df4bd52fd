import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from acervo.llm import resampling


def brute_force(docs, target, longest, percent=10, buckets=10_000):
    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    all_source, all_wanted = source.total(), wanted.total()
    rows = []
    for i, (key, text) in enumerate(docs):
        n, cells = features(text)
        gains = [math.floor(1000 * math.log((wanted[c] + 1) * (all_source + buckets) / ((source[c] + 1) * (all_wanted + buckets)))) for c in cells]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(cells), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n, None])
    able = sorted((row for row in rows if row[4] >= 20), key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    return sorted(((*row[:4], row[5]) for row in rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_brute_force(spark, longest):
    # Made-up texts, some of them odd.
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["The", "cat", "sé", "x1", "10%", "dog's"]) + str(draw.randint(0, 30)) for _ in range(draw.randint(5, 60))) for _ in range(300)]
    docs = [*enumerate(texts), (400, None), (401, ""), (402, " \x00\t" * 1000), (None, texts[0]), (403, "long " * 100_000), (404, texts[0])]
    target = [texts[3].upper(), "cat10 cat11 dog", None]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "weight").selectExpr("doc_id", "weight text", "1 weight")
    got = resampling.resample(frame.repartition(5), spark.createDataFrame([(text,) for text in target], "text string"), longest=longest)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, target, longest)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    text = " ".join(map(str, range(30)))
    twice = spark.createDataFrame([(1, text)] * 20, "doc_id long, text string")
    assert sorted(r["rank"] for r in resampling.resample(twice, none).collect() if r["rank"]) == [1, 2]
