"""Reports on chambers, against plain Python over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from acervo.plans import chamber_reports, court, jobs


@pytest.fixture(scope="module")
def valid(spark, tables):
    return jobs.valid_and_quarantine(spark, tables)[0].cache()


@pytest.fixture(scope="module")
def gold(valid):
    return court.build_gold(valid).cache()


def test_workload_counts_years_judges_and_areas(gold):
    rows, months, areas = gold.collect(), defaultdict(list), defaultdict(list)
    at = lambda mes: int(mes[:4]) * 12 + int(mes[5:])
    for r in rows:
        months[r.orgao_julgador, r.area].append((at(r.mes), r.cod_relator))
        areas[r.area].append(at(r.mes))
    got = chamber_reports.workload_by_month(gold).collect()
    assert sum(r.decisoes for r in got) == len(rows)
    assert {(r.orgao_julgador, r.area, r.mes) for r in got} == {(r.orgao_julgador, r.area, r.mes) for r in rows}
    for r in got[:: max(1, len(got) // 300)]:
        own, m = months[r.orgao_julgador, r.area], at(r.mes)
        year = [judge for month, judge in own if m - 11 <= month <= m]
        judges = [judge for judge in year if judge is not None]
        assert (r.decisoes_12m, r.relatores_12m) == (len(year), len(set(judges)))
        assert r.decisoes_12m_antes == sum(m - 23 <= month <= m - 12 for month, _ in own)
        assert r.por_relator_12m == (pytest.approx(len(judges) / len(set(judges))) if judges else None)
        assert r.pct_da_area_12m == pytest.approx(100 * len(year) / sum(m - 11 <= month <= m for month in areas[r.area]))


def test_case_age(gold):
    ages, counts = defaultdict(list), Counter()
    for r in gold.collect():
        form = re.fullmatch(r"[0-9]{7}-[0-9]{2}\.([0-9]{4})\.[0-9]\.[0-9]{2}\.[0-9]{4}", r.processo_cnj or "")
        age = r.data_movimento.year - int(form[1]) if form else -1
        counts[r.area, r.grupo_classe] += 1
        if age >= 0:
            ages[r.area, r.grupo_classe, r.flag_monocratica].append(age)
    got = chamber_reports.case_age_by_type(gold).collect()
    assert {(r.area, r.grupo_classe): r.decisoes for r in got} == counts
    for r in got:
        alone, panel = (ages[r.area, r.grupo_classe, flag] for flag in (1, 0))
        assert r.sem_idade == r.decisoes - len(alone) - len(panel)
        means = [pytest.approx(sum(own) / len(own)) if own else None for own in (alone, panel)]
        assert [r.idade_monocratica, r.idade_colegiado] == means
        assert (r.diferenca is None) == (None in means)


def test_cases_go_on_in_current_chambers(spark, tables, valid):
    dimension = jobs.chambers(spark, tables)
    before, after = defaultdict(list), defaultdict(list)
    for r in valid.collect():
        name = r.orgao_original or ""
        if r.processo_cnj and any(marker in name for marker in court.LAW_CHAMBER_MARKERS):
            after[r.processo_cnj].append((r.data_movimento, r.orgao_julgador, r.area))
        elif r.processo_cnj and name.endswith("CAMARA CIVEL"):
            before[r.processo_cnj].append((r.data_movimento, name))
    moved = {(case, name, body, area) for case in before for day, name in before[case] for later, body, area in after[case] if day < later}
    listed = {(r.nome_antigo, r.camara) for r in dimension.collect()}
    want = {
        (name, body, area, len({m[0] for m in moved if m[1:] == (name, body, area)}), len({m[0] for m in moved if (m[1], m[3]) == (name, area)}),
         len({m[0] for m in moved if m[1] == name}), (name, body) in listed)
        for _, name, body, area in moved
    }
    got = [tuple(r) for r in chamber_reports.cases_after_former_chambers(valid, dimension).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_crosswalk_from_names(spark):
    # Made-up names: a number, two of them, one cut off, none, and a body that is no law chamber.
    a, b, c, d = (f"{x} CAMARA DE DIREITO {area}" for x, area in (("A", "PUBLICO"), ("B", "PRIVADO"), ("C", "PUBLICO"), ("D", "PRIVADO")))
    names = [f"{a} (ANTIGA 12ª CAMARA CIVEL)"] * 2 + [a, f"{a} (ANTIGA 3ª CAMARA CIVEL)", f"{b} (ANTIGA 4", b, "QUINTA CAMARA CIVEL", None]
    frame = spark.createDataFrame([(name,) for name in names], "orgao_original string")
    frame = frame.withColumn("camara_nova", court.current_chamber_key(frame.orgao_original))
    listed = spark.createDataFrame([(a, 3), (c, None), (d, 20), (d, 20), (d, 120), (None, 7)], "camara string, antiga_numero int")
    assert set(map(tuple, chamber_reports.crosswalk_from_names(frame, listed).collect())) == {
        (a, 3, "PUBLICO", "TERCEIRA CAMARA CIVEL", 4, 1, True), (a, 12, "PUBLICO", "DECIMA SEGUNDA CAMARA CIVEL", 4, 2, False),
        (b, None, "PRIVADO", None, 2, 0, False), (c, None, "PUBLICO", None, 0, 0, True),
        (d, 20, "PRIVADO", "VIGESIMA CAMARA CIVEL", 0, 0, True), (d, 120, "PRIVADO", None, 0, 0, True),
    }


def test_shares_apart_from_judges_are_least_squares(gold):
    rows = [r for r in gold.collect() if r.cod_relator is not None]
    chambers = sorted({(r.orgao_julgador, r.area) for r in rows}, key=str)
    judges = sorted({r.cod_relator for r in rows})
    place, column = {c: i for i, c in enumerate(chambers)}, {j: len(chambers) + i for i, j in enumerate(judges)}
    normal, right = np.zeros((len(chambers) + len(judges),) * 2), np.zeros(len(chambers) + len(judges))
    for r in rows:
        own = [place[r.orgao_julgador, r.area], column[r.cod_relator]]
        normal[np.ix_(own, own)] += 1
        right[own] += r.flag_monocratica
    best = np.linalg.lstsq(normal, right, rcond=1e-10)[0]
    got = chamber_reports.rate_apart_from_judges(gold).collect()
    assert {(r.orgao_julgador, r.area) for r in got} == set(chambers) and sum(r.decisoes for r in got) == len(rows)
    groups = defaultdict(list)
    for r in got:
        groups[r.grupo].append(r)
    for members in groups.values():
        size = sum(r.decisoes for r in members)
        mean = sum(r.decisoes * r.pct_monocratica for r in members) / size
        plain = [100 * best[place[r.orgao_julgador, r.area]] for r in members]
        shift = mean - sum(r.decisoes * p for r, p in zip(members, plain)) / size
        assert all(math.isclose(r.pct_ajustada, p + shift, abs_tol=1e-4) for r, p in zip(members, plain))


def test_groups_without_common_judges_are_apart():
    # Chambers 0 and 1 share judge 0; chamber 2 has a judge of its own.
    share, group = chamber_reports.separate_shares(np.array([0, 1, 1, 2]), np.array([0, 0, 1, 2]), np.array([4.0, 4, 4, 2]), np.array([4.0, 2, 0, 1]))
    assert group.tolist() == [0, 0, 2]
    assert share == pytest.approx([5 / 6, 1 / 3, 1 / 2])
