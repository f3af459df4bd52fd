"""Tables that single jobs publish, revisions merged into them, and reports over gold."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pytest

from acervo.plans import court, jobs, pipeline, reports
from acervo.sources.layers import layer_table, read_layer


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_jobs_publish_their_tables_and_a_second_run_replaces_them(spark, small_tables):
    for _ in range(2):
        rejected = jobs.quarantine_decisions(spark, small_tables)
        gold = jobs.build_gold(spark, small_tables)
        dimension = jobs.clean_chambers(spark, small_tables)
    read = lambda layer, name: read_layer(spark, jobs.current_layers(spark), layer, name)
    treated = read("silver", pipeline.SILVER_TREATED)
    assert rows(treated) == rows(jobs.treated(spark, small_tables))
    assert rows(read("silver", pipeline.SILVER_QUARANTINE)) == rows(rejected) == rows(treated.where("motivo_invalido is not null"))
    valid = read("silver", pipeline.SILVER_VALID)
    assert rows(valid) == rows(treated.where("motivo_invalido is null").select(valid.columns))
    assert rows(read("gold", pipeline.GOLD)) == rows(gold) and gold.count() == valid.count()
    assert rows(read("silver", pipeline.SILVER_CHAMBERS)) == rows(dimension)


def test_merged_revisions_equal_a_rebuild(spark, small_tables):
    merged = jobs.upsert_revisions_into_silver(spark, small_tables)
    dimension = jobs.chambers(spark, small_tables)
    rebuilt = court.treat_decisions(jobs.merged_source(spark, small_tables), dimension)
    assert rows(merged) == rows(rebuilt)
    after = court.build_gold(court.quarantine_decisions(rebuilt)[0])
    assert rows(read_layer(spark, jobs.current_layers(spark), "gold", pipeline.GOLD)) == rows(after)
    sides = [{r.area: (r.decisoes, r.pct_monocratica) for r in reports.rate_by_area(g).collect()} for g in (jobs.gold(spark, small_tables), after)]
    impact = jobs.late_revision_impact(spark, small_tables).collect()
    assert {r.area for r in impact} == set(sides[0]) | set(sides[1])
    for r in impact:
        assert (r.decisoes_antes, r.pct_antes) == sides[0].get(r.area, (0, None))
        assert (r.decisoes_depois, r.pct_depois) == sides[1].get(r.area, (0, None))
        assert r.delta_decisoes == r.decisoes_depois - r.decisoes_antes


def test_tables_are_made_anew_only_when_sources_change(spark, small_tables, workdir):
    for name in (jobs.DECISIONS, jobs.REVISIONS, jobs.DELIVERIES):
        spark.read.parquet(jobs.table_path(small_tables, name)).write.parquet(jobs.table_path(workdir, name))
    table = layer_table(spark, jobs.current_layers(spark), "silver", pipeline.SILVER_TREATED)
    first = jobs.run_quality_suite(spark, workdir).collect()
    version = table.latest().number
    assert jobs.run_quality_suite(spark, workdir).collect() == first
    jobs.check_unique(spark, workdir).collect()
    assert table.latest().number == version
    merged = rows(jobs.upsert_revisions_into_silver(spark, workdir))
    assert table.latest().number == version + 1  # the merge alone; the export isn't treated again
    assert rows(jobs.upsert_revisions_into_silver(spark, workdir)) == merged
    jobs.read_export(spark, workdir).limit(3).write.mode("append").parquet(jobs.table_path(workdir, jobs.DECISIONS))
    assert rows(jobs.published_treated(spark, workdir)) == rows(jobs.treated(spark, workdir))


# Made-up decisions: chamber, area, appeal type, month, day, judge, case, single judge or not.
GOLD = [
    ("A", "PUBLICO", "APELACAO", "2025-01", "2025-01-10", 1, "x", 1),
    ("A", "PUBLICO", "APELACAO", "2025-01", "2025-01-10", 2, "x", 0),
    ("A", "PUBLICO", "AGRAVO", "2025-01", "2025-01-12", 2, "x", 1),
    ("B", "PUBLICO", "APELACAO", "2025-02", "2025-02-01", None, "x", 0),
    ("B", "PUBLICO", "APELACAO", "2025-02", "2025-02-09", None, "x", 0),
    ("B", "PUBLICO", "AGRAVO", "2025-02", "2025-02-03", 1, "y", 1),
    (None, "OUTROS", "OUTROS", "2025-02", "2025-02-03", 1, "", 1),
    (None, "OUTROS", "OUTROS", "2025-02", "2025-02-03", 1, None, 0),
]


@pytest.fixture
def gold(spark):
    names = "orgao_julgador string, area string, grupo_classe string, mes string, dia string, cod_relator int, processo_cnj string, flag_monocratica int"
    return spark.createDataFrame(GOLD, names).selectExpr("*", "cast(dia as date) as data_movimento")


def test_follow_ups(gold):
    waits = defaultdict(list)
    for chamber, area, _, _, day, _, case, single in GOLD:
        if single and case:
            later = [other[4] for other in GOLD if other[6] == case and not other[7] and other[4] > day]
            waits[chamber, area].append(min(later, default=None))
    got = {(r.orgao_julgador, r.area): r for r in reports.panel_follow_ups(gold).collect()}
    assert set(got) == set(waits)
    a, b = got["A", "PUBLICO"], got["B", "PUBLICO"]
    assert (a.monocraticas, a.com_colegiado, a.pct_com_colegiado, a.dias_mediana) == (2, 2, 100.0, statistics.median([22, 20]))
    assert (b.monocraticas, b.com_colegiado, b.pct_com_colegiado, b.dias_mediana) == (1, 0, 0.0, None)


def test_judges_beside_their_chamber(gold):
    got = {(r.orgao_julgador, r.mes, r.cod_relator): tuple(r)[4:] for r in reports.rate_by_judge_and_month(gold).collect()}
    assert got["A", "2025-01", 1] == (1, 1, 100.0, 66.7, 50.0)
    assert got["A", "2025-01", 2] == (2, 1, 50.0, 66.7, 100.0)
    assert got["B", "2025-02", None] == (2, 0, 0.0, 33.3, 100.0)
    assert got[None, "2025-02", 1] == (2, 1, 50.0, 50.0, None)


def test_expected_single_judge_decisions(gold):
    got = {r.orgao_julgador: r for r in reports.rate_adjusted_for_appeals(gold).collect()}
    assert got["A"].esperadas == pytest.approx(2 * 1 / 4 + 1) and got["A"].razao == pytest.approx(2 / 1.5)
    assert got["B"].esperadas == pytest.approx(1.5) and got[None].razao == 1


def test_decision_times_past_bigint_are_the_latest(spark):
    times = ["/Date(99999999999999999999)/", "/Date(-99999999999999999999)/", "/Date(5)/", "", None]
    df = spark.createDataFrame([(t,) for t in times], "DtHrMov string")
    keys = [r.k for r in df.select(jobs.extract_plan.batch_key().alias("k")).collect()]
    assert keys[0] > 10**18 and keys[1] < -(10**18) and keys[2:] == [5, 0, 0]
