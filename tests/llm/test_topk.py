import math
import random

import pytest
from pyspark.sql import functions as F

from acervo.llm import topk


@pytest.mark.parametrize("at_once", [20_000, 7])
def test_equals_brute_force(spark, at_once):
    draw = random.Random(1)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(12)]) for i in range(700)]
    rows += [(700 + i, rows[40][1]) for i in range(40)]  # ties
    odd = [(900, None), (910, [0.1, None]), (920, [float("nan")] * 12), (None, [1.0] * 12), (930, []), (940, [9.0]), (950, [math.inf] * 12)]
    frame = spark.createDataFrame([(*row, 1) for row in rows + odd], "vec_id long, embedding array<float>, id int").repartition(3)
    got = topk.search(frame, F.col("vec_id") % 10 == 0, at_once=at_once).collect()
    import numpy as np

    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] + [0] * (12 - len(v)) for i, v in rows + [(930, []), (940, [9.0])]}
    for query in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:10]
        assert [(r.vec_id, r.score) for r in sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)] == [(i, -s) for s, i in scores]
    assert len(got) == 10 * sum(i % 10 == 0 for i in whole)
    assert topk.search(frame.limit(0), F.lit(True)).count() == 0
    assert topk.search(frame.where("vec_id < 3"), F.lit(True)).count() == 6
