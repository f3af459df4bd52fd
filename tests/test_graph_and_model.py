"""Rename chains against brute force; the propensity model against a no-skill baseline."""

from __future__ import annotations

from pyspark.sql import functions as F

from acervo.operators.graph import follow_edges


def _brute_force(nodes, edges):
    out = {}
    succ = {}
    for s, d in edges:
        succ.setdefault(s, set()).add(d)
    for start in nodes:
        finals, steps, cyclic = set(), {}, False
        stack = [(start, 0, (start,))]
        while stack:
            node, k, path = stack.pop()
            if node not in succ:
                finals.add(node)
                steps[node] = min(steps.get(node, k), k)
                continue
            for nxt in succ[node]:
                if nxt in path:
                    cyclic = True
                    continue
                stack.append((nxt, k + 1, path + (nxt,)))
        if cyclic or len(finals) != 1:
            out[start] = (None, None)
        else:
            f = finals.pop()
            out[start] = (f, steps[f])
    return out


def test_follow_edges_matches_brute_force(spark):
    # Made-up renames: a chain, a fork, a cycle, a self loop and a lone name.
    edges = [("A", "B"), ("B", "C"), ("X", "Y"), ("X", "Z"), ("P", "Q"), ("Q", "P"), ("S", "S"), ("D", "C")]
    names = sorted({n for e in edges for n in e} | {"L"})
    nodes = spark.createDataFrame([(n,) for n in names], "nome string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.nome: (r.final, r.passos) for r in follow_edges(nodes, edge_df).collect()}
    assert got == _brute_force(names, edges)


def test_rename_chains_of_the_tables(spark, tables):
    from acervo.plans import jobs

    got = {r.nome: (r.final, r.passos) for r in jobs.resolve_rename_chains(spark, tables).collect()}
    current = {r.camara for r in jobs.clean_chambers(spark, tables).collect()}
    for name in current:
        assert got[name] == (name, 0)
    former = [n for n in got if n.endswith("CAMARA CIVEL")]
    assert former and all(got[n][1] == 1 for n in former if got[n][0] is not None)


def test_propensity_model_beats_no_skill(spark, tables):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from acervo.plans import jobs

    scored = jobs.single_judge_propensity_model(spark, tables)
    gold = jobs.gold(spark, tables)
    assert scored.count() == gold.count()
    assert scored.select("id_documento").distinct().count() == gold.count()
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probabilidade", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored.select("probabilidade", F.col("flag_monocratica").cast("double").alias("label")))
    assert auc > 0.55
