"""Exact quantiles, seeded defects and samples, approximate jobs: against brute force."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from acervo.operators.quantiles import quantile_cut, values_at_ranks
from acervo.operators.sampling import Defect, inject_defects, stratified_sample


def _interpolated(values, q):
    values = sorted(values)
    p = Fraction(q).limit_denominator(10**9) * (len(values) - 1)
    lo = p.numerator // p.denominator
    hi = -(-p.numerator // p.denominator)
    return values[lo] + (p - lo) * (values[hi] - values[lo])


@pytest.mark.parametrize("seed", [1, 2])
def test_values_at_ranks_match_sorting(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([0, 0, 0, rng.randint(-10**6, 10**6), rng.randint(-2**63, 2**63 - 1)]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "k bigint").repartition(5)
    ranks = [0, 1, 1499, 2399, 2999]
    got = values_at_ranks(df, F.col("k"), ranks, buckets=64)
    ordered = sorted(values)
    assert got == {r: ordered[r] for r in ranks}


def test_quantile_cut_keeps_ties(spark):
    values = [5] * 50 + list(range(100, 150)) + [None] * 3
    df = spark.createDataFrame([(v,) for v in values], "k bigint")
    rows, cut = quantile_cut(df.where(F.col("k").isNotNull()), F.col("k"), 0.8)
    plain = [v for v in values if v is not None]
    assert cut == _interpolated(plain, 0.8)
    assert rows.count() == sum(1 for v in plain if v <= cut)


def test_cut_first_batch_matches_brute_force(spark, small_tables):
    from acervo.plans import jobs

    raw = jobs.read_decisions(spark, small_tables)
    keys = [r.k for r in raw.select(jobs.extract_plan.batch_key().alias("k")).collect()]
    cut = _interpolated(keys, 0.8)
    assert jobs.cut_first_batch(spark, small_tables).count() == sum(1 for k in keys if k <= cut)


def test_approximate_cut_rank_error(spark, tables):
    from acervo.plans import jobs

    raw = jobs.read_decisions(spark, tables)
    keys = sorted(r.k for r in raw.select(jobs.extract_plan.batch_key().alias("k")).collect())
    n = len(keys)
    row = jobs.approx_first_batch_cut(spark, tables).collect()[0]
    low, high = keys[int(0.79 * n)], keys[min(n - 1, int(0.81 * n))]
    assert low <= row.corte <= high
    assert row.linhas == sum(1 for k in keys if k <= row.corte)


def _defects():
    return (
        Defect("a", 0.1, lambda df, p: df.withColumn("v", F.when(p, F.upper("v")).otherwise(F.col("v")))),
        Defect("b", 0.05, lambda df, p: df.withColumn("w", F.when(p, F.lit("")).otherwise(F.col("w")))),
        Defect("c", 0.05, None),
    )


def test_defects_are_exact_and_independent_of_partitioning(spark):
    # Made-up rows with repeated copies, one of them hot.
    rows = [(f"id{i}", f"v{i % 7}", f"w{i}") for i in range(400)] + [("hot", "x", "y")] * 100
    base = spark.createDataFrame(rows, "id string, v string, w string")
    n = len(rows)
    one = inject_defects(base.coalesce(1), _defects(), seed=42)
    many = inject_defects(base.repartition(7), _defects(), seed=42)
    got_one = sorted(map(tuple, one.collect()))
    got_many = sorted(map(tuple, many.collect()))
    assert got_one == got_many
    assert len(got_one) == n + max(1, int(n * 0.05))
    k1, k2, k3 = int(n * 0.1), int(n * 0.05), int(n * 0.05)
    upper = sum(1 for r in got_one if r[1] != r[1].lower())
    blank = sum(1 for r in got_one if r[2] == "")
    assert k1 <= upper <= k1 + k3
    assert k2 <= blank <= k2 + k3


def test_inject_extract_defects_counts(spark, small_tables):
    from acervo.plans import jobs

    n = jobs.read_decisions(spark, small_tables).count()
    out = jobs.inject_extract_defects(spark, small_tables)
    assert out.count() == n + max(1, int(n * 0.005))
    padded = out.where(F.col("Classe").startswith("  ") & F.col("Classe").endswith(" ")).count()
    assert padded >= max(1, int(n * 0.01))


def test_stratified_sample_is_repeatable(spark):
    rows = [(f"id{i}", "big" if i % 10 else "small") for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, g string")
    a = stratified_sample(df.repartition(3), "g", "id", 50, seed=42)
    b = stratified_sample(df.repartition(11), "g", "id", 50, seed=42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {r.g: r["count"] for r in a.groupBy("g").count().collect()}
    assert counts == {"big": 50, "small": 50}
    assert a.select("id").distinct().count() == 100


def test_review_sample_per_area(spark, tables):
    from acervo.plans import jobs

    gold = jobs.gold(spark, tables)
    sizes = {r.area: r["count"] for r in gold.groupBy("area").count().collect()}
    sample = jobs.sample_decisions_for_review(spark, tables)
    got = {r.area: r["count"] for r in sample.groupBy("area").count().collect()}
    assert got == {a: min(50, n) for a, n in sizes.items()}


def test_approx_distinct_cases_within_tolerance(spark, tables):
    from acervo.plans import jobs

    gold = jobs.gold(spark, tables).where((F.col("processo_cnj") != "") & F.col("processo_cnj").isNotNull())
    exact = {r.area: r.n for r in gold.groupBy("area").agg(F.count_distinct("processo_cnj").alias("n")).collect()}
    approx = {r.area: r.processos for r in jobs.approx_distinct_cases_by_area(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for area, n in exact.items():
        allowed = 0.05 * n if n >= 1000 else 10
        assert abs(approx[area] - n) <= allowed
