"""What a new crosswalk changes, and what the export has to correct."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from acervo.plans import court, jobs
from acervo.sources.extract import EXTRACT_COLUMNS

DAY = "/Date(1735732800000)/"


def export(spark, rows):
    """Made-up export rows: id, class, type, body and date."""
    filled = [(i, "1", None, None, classe, kind, "1", body, "1", day, None) for i, classe, kind, body, day in rows]
    return spark.createDataFrame(filled, ", ".join(f"`{name}` string" for name in EXTRACT_COLUMNS))


def dimension(spark, rows):
    return court.clean_chambers(spark.createDataFrame(rows, "camara_atual string, area string, antiga_camara_civel int, nome_antigo string"))


def test_crosswalk_impact(spark):
    a, b, c, lost = "A CÂMARA DE DIREITO PÚBLICO", "B CAMARA DE DIREITO PRIVADO", "SEGUNDA CAMARA CIVEL", "Z CAMARA DE DIREITO PUBLICO"
    raw = export(spark, [
        ("1", "Apelação", "Acórdão", a, DAY), ("1 ", "Apelação", "Acórdão", a, DAY), ("2", "Apelação", "Acórdão", a + " (ANTIGA 9)", DAY),
        ("3", "Apelação", "Acórdão", b, DAY), ("4", "Apelação", "Acórdão", c, DAY), ("5", "Apelação", "Acórdão", lost, DAY),
        ("6", "Apelação", "Acórdão", lost, ""), ("7", None, "Acórdão", lost, DAY), ("8", "Apelação", "Acórdão", None, DAY),
    ])
    old = [(a, "PUBLICO", None, None), (b, "PRIVADO", 2, "SEGUNDA CÂMARA CÍVEL")]
    before = dimension(spark, old)
    assert court.crosswalk_impact(raw, before, dimension(spark, [(b.lower(), " privado ", 2, "segunda camara cível"), ("  " + a, "Publico", None, None)])).count() == 0

    name, key = "A CAMARA DE DIREITO PUBLICO", "CAMARA_FORA_DO_DEPARA"
    after = dimension(spark, [(a, "PRIVADO", None, None), (a, "PUBLICO", None, None), (b, "PRIVADO", None, None), (lost, "PUBLICO", None, None)])
    want = {
        (name, name, "PUBLICO", None, name, "PRIVADO", None, 1), (name, name, "PUBLICO", None, name, "PUBLICO", None, 1),
        (f"{name} (ANTIGA 9)", name, "PUBLICO", None, name, "PRIVADO", None, 1), (f"{name} (ANTIGA 9)", name, "PUBLICO", None, name, "PUBLICO", None, 1),
        (c, b, "PRIVADO", None, c, "OUTROS", None, 1), (lost, lost, "PUBLICO", key, lost, "PUBLICO", None, 1),
    }
    assert Counter(map(tuple, court.crosswalk_impact(raw, before, after).collect())) == Counter(want)


def test_crosswalk_impact_equals_two_treatments(spark, small_tables):
    deliveries, raw = jobs.read_deliveries(spark, small_tables), jobs.read_decisions(spark, small_tables)
    sides = []
    for crosswalk in (court.clean_chambers(court.earlier_crosswalk(deliveries)), jobs.chambers(spark, small_tables)):
        rows = defaultdict(set)
        for r in court.treat_decisions(raw, crosswalk).collect():
            rows[r.id_documento, r.orgao_original].add((r.orgao_julgador, r.area, r.motivo_invalido))
        sides.append(rows)
    want = Counter((at[1], *a, *b) for at in sides[0] if sides[0][at] != sides[1][at] for a in sides[0][at] for b in sides[1][at])
    got = jobs.crosswalk_delivery_impact(spark, small_tables).collect()
    assert {tuple(row)[:-1]: row.decisoes for row in got} == want and want


def test_no_earlier_crosswalk(spark, small_tables, workdir):
    jobs.read_decisions(spark, small_tables).limit(9).write.parquet(f"{workdir}/fonte_decisoes.parquet")
    jobs.read_deliveries(spark, small_tables).orderBy(F.desc("recebido_em")).limit(1).write.parquet(f"{workdir}/camaras_depara.parquet")
    assert jobs.crosswalk_delivery_impact(spark, workdir).count() == 0


def test_every_fault_is_listed_with_its_raw_text(spark):
    known = dimension(spark, [("A CAMARA DE DIREITO PUBLICO", "PUBLICO", None, None)] * 2)
    raw = export(spark, [
        (" 1", "  ", "Despacho ", "Z Câmara de Direito Público", "no day"), ("2", "Apelação", "Acórdão", "A CAMARA DE DIREITO PUBLICO", DAY),
        ("3", None, "Acórdão", "A CAMARA DE DIREITO PUBLICO", DAY), ("", "x", "", None, DAY), ("", "x", "", None, DAY),
    ])
    assert Counter(map(tuple, court.faults(raw, known).collect())) == Counter([
        ("1", "DATA_MOVIMENTO_INVALIDA", "DtHrMov", "no day"), ("1", "TIPO_DECISAO_DESCONHECIDO", "DescrTipDoc", "Despacho "),
        ("1", "CLASSE_VAZIA", "Classe", "  "), ("1", "CAMARA_FORA_DO_DEPARA", "NomeOrgJulg", "Z Câmara de Direito Público"),
        ("3", "CLASSE_VAZIA", "Classe", None), ("", "TIPO_DECISAO_DESCONHECIDO", "DescrTipDoc", ""),
    ])


def test_correction_list_names_the_quarantined_decisions(spark, small_tables):
    found = jobs.quarantine_correction_list(spark, small_tables).collect()
    merged = court.treat_decisions(jobs.merged_source(spark, small_tables), jobs.chambers(spark, small_tables))
    _, rejected = court.quarantine_decisions(merged)
    assert {row.id_documento for row in found} == {row.id_documento for row in rejected.collect()}
    assert len({(row.id_documento, row.motivo) for row in found}) == len(found)
    sent = {row.i for row in jobs.read_revisions(spark, small_tables).select(jobs.trim_spaces(F.col("_id")).alias("i")).collect()}
    assert all(row.reenviada == (row.id_documento in sent) for row in found) and any(row.reenviada for row in found)
