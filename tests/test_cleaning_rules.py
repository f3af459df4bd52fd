"""Exact values for edge rows, built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from acervo.functions import percent, safe_int, strip_accents
from acervo.plans import court
from acervo.sources.extract import EXTRACT_COLUMNS

BASE = {
    "_id": None,
    "CodDoc": "1000416",
    "NumProcCnj": "0000001-18.2021.8.19.0010",
    "NumAntigo": "",
    "Classe": "APELAÇÃO",
    "DescrTipDoc": "Acórdão",
    "CodOrgJulg": "12180",
    "NomeOrgJulg": "TERCEIRA CAMARA DE DIREITO PUBLICO",
    "CodMagRel": "10310",
    "DtHrMov": "/Date(1737428400000)/",
    "DtHrPubl": "/Date(-62135589600000)/",
}

# A made-up crosswalk delivery with four chambers.
CROSSWALK = [
    ("TERCEIRA CAMARA DE DIREITO PUBLICO", "PUBLICO", 6, "SEXTA CÂMARA CÍVEL"),
    ("SETIMA CAMARA DE DIREITO PRIVADO", "PRIVADO", 12, "DÉCIMA SEGUNDA CÂMARA CÍVEL"),
    ("DECIMA SEGUNDA CAMARA DE DIREITO PRIVADO", "PRIVADO", 14, "DÉCIMA QUARTA CÂMARA CÍVEL"),
    ("SÉTIMA CÂMARA DE DIREITO PÚBLICO", "PUBLICO", None, None),
]

# (id, overrides) for each edge case.
CASES = [
    ("base", {}),
    ("cod", {"CodDoc": "x"}),
    ("ai", {"Classe": "  agravo  de instrumento "}),
    ("agc", {"Classe": "Agravo - Cível"}),
    ("apr", {"Classe": "APELAÇÃO / REMESSA NECESSÁRIA"}),
    ("reex", {"Classe": "Reexame Necessário"}),
    ("recl", {"Classe": "RECLAMAÇÃO"}),
    ("tab", {"Classe": "\tAPELAÇÃO"}),
    ("blankcls", {"Classe": "   "}),
    ("mono", {"DescrTipDoc": "Decisão monocrática"}),
    ("desp", {"DescrTipDoc": "Despacho"}),
    ("twosp", {"DescrTipDoc": "Decisão  monocrática"}),
    ("d1", {"DtHrMov": "/Date(1738378799999)/"}),
    ("d2", {"DtHrMov": "/Date(1738378800000)/"}),
    ("dst", {"DtHrMov": "/Date(1516156200000)/"}),
    ("suffix", {"DtHrMov": "/Date(1737428400000-0300)/"}),
    ("iso", {"DtHrMov": "2025-01-21"}),
    ("dblank", {"DtHrMov": ""}),
    ("dzero", {"DtHrMov": "/Date(0)/"}),
    ("dsent", {"DtHrMov": "/Date(-62135589600000)/"}),
    ("allblank", {"DtHrMov": "", "DescrTipDoc": "", "Classe": ""}),
    ("cut", {"NomeOrgJulg": "TERCEIRA CÂMARA DE DIREITO PÚBLICO (ANTIGA 6ª CÂMA"}),
    ("former", {"NomeOrgJulg": "DÉCIMA SEGUNDA CÂMARA  CÍVEL"}),
    ("accent", {"NomeOrgJulg": "SETIMA CAMARA DE DIREITO PUBLICO"}),
    ("crim", {"NomeOrgJulg": "PRIMEIRA CÂMARA CRIMINAL"}),
    ("secao", {"NomeOrgJulg": "SEÇÃO DE DIREITO PRIVADO"}),
    ("orgesp", {"NomeOrgJulg": "ÓRGÃO ESPECIAL"}),
    ("noorg", {"NomeOrgJulg": ""}),
    ("unknown", {"NomeOrgJulg": "CENTESIMA CAMARA DE DIREITO PRIVADO"}),
    ("oldunknown", {"NomeOrgJulg": "CENTÉSIMA CÂMARA CÍVEL"}),
]


@pytest.fixture(scope="module")
def treated(spark):
    rows = []
    for case_id, over in CASES:
        row = dict(BASE, _id=case_id, **over)
        rows.append(tuple(row[c] for c in EXTRACT_COLUMNS))
    # Padded and repeated ids collapse to one decision each.
    rows.append(tuple(dict(BASE, _id=" a ")[c] for c in EXTRACT_COLUMNS))
    rows.append(tuple(dict(BASE, _id="a")[c] for c in EXTRACT_COLUMNS))
    rows.append(tuple(dict(BASE, _id="", CodDoc="1")[c] for c in EXTRACT_COLUMNS))
    rows.append(tuple(dict(BASE, _id="", CodDoc="2")[c] for c in EXTRACT_COLUMNS))
    raw = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in EXTRACT_COLUMNS))
    elements = spark.createDataFrame(
        CROSSWALK, "camara_atual string, area string, antiga_camara_civel bigint, nome_antigo string"
    )
    chambers = court.clean_chambers(elements)
    df = court.treat_decisions(raw, chambers)
    gold = court.build_gold(court.quarantine_decisions(df)[0])
    flags = {r.id_documento: r for r in gold.collect()}
    return {r.id_documento: r for r in df.collect()}, flags


def test_base_row(treated):
    rows, gold = treated
    r = rows["base"]
    assert (r.classe, r.grupo_classe, r.tipo_decisao) == ("APELACAO", "APELACAO", "ACORDAO")
    assert r.data_movimento == dt.date(2025, 1, 21)
    assert r.area == "PUBLICO" and r.motivo_invalido is None
    assert gold["base"].mes == "2025-01" and gold["base"].flag_monocratica == 0


def test_ids_collapse(treated):
    rows, _ = treated
    assert "a" in rows and " a " not in rows
    assert rows[""].cod_doc == 1  # first by code point order, CodDoc '1' < '2'


@pytest.mark.parametrize(
    "case, classe, group",
    [
        ("ai", "AGRAVO DE INSTRUMENTO", "AGRAVO DE INSTRUMENTO"),
        ("agc", "AGRAVO - CIVEL", "OUTROS AGRAVOS"),
        ("apr", "APELACAO / REMESSA NECESSARIA", "APELACAO"),
        ("reex", "REEXAME NECESSARIO", "REMESSA NECESSARIA"),
        ("recl", "RECLAMACAO", "OUTRAS CLASSES"),
        ("tab", " APELACAO", "OUTRAS CLASSES"),
        ("blankcls", None, "OUTRAS CLASSES"),
    ],
)
def test_class(treated, case, classe, group):
    rows, _ = treated
    assert (rows[case].classe, rows[case].grupo_classe) == (classe, group)


def test_types_and_reasons(treated):
    rows, gold = treated
    assert rows["mono"].tipo_decisao == "MONOCRATICA" and gold["mono"].flag_monocratica == 1
    assert rows["desp"].motivo_invalido == "TIPO_DECISAO_DESCONHECIDO"
    assert rows["twosp"].motivo_invalido == "TIPO_DECISAO_DESCONHECIDO"
    assert rows["blankcls"].motivo_invalido == "CLASSE_VAZIA"
    assert rows["cod"].cod_doc is None and rows["cod"].motivo_invalido is None
    for case in ("dblank", "dzero", "dsent", "allblank"):
        assert rows[case].motivo_invalido == "DATA_MOVIMENTO_INVALIDA"


@pytest.mark.parametrize(
    "case, day",
    [
        ("d1", dt.date(2025, 1, 31)),
        ("d2", dt.date(2025, 2, 1)),
        ("dst", dt.date(2018, 1, 16)),
        ("suffix", dt.date(2025, 1, 21)),
        ("iso", dt.date(1969, 12, 31)),
    ],
)
def test_dates(treated, case, day):
    rows, _ = treated
    assert rows[case].data_movimento == day


@pytest.mark.parametrize(
    "case, body, area, former, reason",
    [
        ("cut", "TERCEIRA CAMARA DE DIREITO PUBLICO", "PUBLICO", False, None),
        ("former", "SETIMA CAMARA DE DIREITO PRIVADO", "PRIVADO", True, None),
        ("accent", "SETIMA CAMARA DE DIREITO PUBLICO", "PUBLICO", False, None),
        ("crim", "PRIMEIRA CAMARA CRIMINAL", "CRIMINAL", False, None),
        ("secao", "SECAO DE DIREITO PRIVADO", "PRIVADO", False, None),
        ("orgesp", "ORGAO ESPECIAL", "OUTROS", False, None),
        ("noorg", "", "OUTROS", False, None),
        ("unknown", "CENTESIMA CAMARA DE DIREITO PRIVADO", "PRIVADO", False, "CAMARA_FORA_DO_DEPARA"),
        ("oldunknown", "CENTESIMA CAMARA CIVEL", "OUTROS", False, None),
    ],
)
def test_bodies(treated, case, body, area, former, reason):
    rows, _ = treated
    r = rows[case]
    assert (r.orgao_julgador, r.area, r.veio_de_nome_antigo, r.motivo_invalido) == (body, area, former, reason)


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [("ª º ° ÇÃÕ ß", "  12 ", 9, 2000), ("é", "1.000", 1, 3), (None, "0x1F", 0, 0)],
        "t string, code string, m long, d long",
    )
    out = df.select(
        strip_accents(F.col("t")).alias("t"),
        safe_int(F.col("code"), "bigint").alias("code"),
        percent(F.col("m"), F.col("d")).alias("pct"),
    ).collect()
    assert out[0].t == "ª º ° CAO ß" and out[0].code == 12 and out[0].pct == 0.5
    assert out[1].t == "e" and out[1].code is None and out[1].pct == 33.3
    assert out[2].t is None and out[2].code is None and out[2].pct is None


def test_cleaned_classes_can_be_written_and_named(spark, workdir):
    # Made-up rows; "Classe" and "classe" differ in case only.
    from acervo.plans import jobs

    rows = [dict(BASE, _id="a", Classe=" apelação"), dict(BASE, _id="b", Classe=None)]
    schema = ", ".join(f"`{name}` string" for name in EXTRACT_COLUMNS)
    spark.createDataFrame([[row[name] for name in EXTRACT_COLUMNS] for row in rows], schema).write.parquet(f"{workdir}/fonte_decisoes.parquet")
    found = jobs.normalize_class(spark, workdir)
    found.write.parquet(f"{workdir}/classes")
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    written = found.sparkSession.read.parquet(f"{workdir}/classes").select("_id", "Classe", "classe", "grupo_classe")
    assert sorted(map(tuple, written.collect())) == [("a", " apelação", "APELACAO", "APELACAO"), ("b", None, None, "OUTRAS CLASSES")]
