"""Physical plan shape, invariants between tables, and failing inputs for each check kind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from acervo.plans import court, jobs, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_treatment_plan_is_native_and_broadcast(spark, tables):
    plan = _plan(jobs.treated(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == 2
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_the_allow_list(spark, tables):
    plan = _plan(jobs.report_rate_by_area(spark, tables))
    scan = [line for line in plan.splitlines() if "fonte_decisoes" in line]
    assert scan and all("Texto" not in line and "NomeMagRel" not in line for line in scan)


def test_valid_and_quarantine_partition_treated(spark, tables):
    treated = jobs.treated(spark, tables)
    valid, rejected = court.quarantine_decisions(treated)
    t, v, q = treated.count(), valid.count(), rejected.count()
    assert v + q == t
    assert treated.select("id_documento").distinct().count() == t
    raw_ids = jobs.read_decisions(spark, tables).select(court.trim_spaces(F.col("_id"))).distinct().count()
    assert t == raw_ids


def test_reports_sum_to_gold(spark, tables):
    gold = jobs.gold(spark, tables)
    n = gold.count()
    for report in (reports.rate_by_area, reports.rate_by_chamber, reports.rate_by_class, reports.rate_by_month):
        assert report(gold).agg(F.sum("decisoes")).first()[0] == n


def test_results_ignore_session_time_zone_and_partitioning(spark, tables):
    base = sorted(map(tuple, jobs.parse_decision_date(spark, tables).collect()), key=str)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        shifted = sorted(map(tuple, jobs.parse_decision_date(spark, tables).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert base == shifted
    raw = jobs.read_decisions(spark, tables)
    one = court.dedup_decisions(raw.coalesce(1))
    many = court.dedup_decisions(raw.repartition(9))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)


def test_crosswalk_key_repeats(spark):
    from acervo.plans import court

    # Made-up dimension with a repeated former name.
    dim = spark.createDataFrame(
        [("A", "PUBLICO", 1, "X CAMARA CIVEL"), ("B", "PUBLICO", 2, "X CAMARA CIVEL"), ("C", "PRIVADO", None, None)],
        "camara string, area string, antiga_numero int, nome_antigo string",
    )
    assert [tuple(r) for r in court.crosswalk_key_repeats(dim).collect()] == [("nome_antigo", "X CAMARA CIVEL", 2)]


def test_reports_aggregate_before_the_shuffle(spark, tables):
    plan = _plan(jobs.report_rate_by_chamber(spark, tables))
    partial = plan.find("partial_count")
    exchange = plan.find("Exchange hashpartitioning(orgao_julgador")
    assert partial != -1 and exchange != -1
    # The partial aggregate sits below (is printed after) the exchange on the group keys.
    assert partial > exchange
