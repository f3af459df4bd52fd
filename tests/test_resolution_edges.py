"""Expected rows for cases worked out by hand."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from acervo.functions.numbers import safe_int
from acervo.plans import court, jobs
from acervo.sources import layers
from acervo.streaming import jobs as stream_jobs


def test_former_name_counts_even_if_its_chamber_has_no_current_name(spark):
    chambers = spark.createDataFrame([(None, "PRIVADO", "OLD CHAMBER"), ("NEW", "PUBLICO", None)], "camara string, area string, nome_antigo string")
    bodies = spark.createDataFrame([("OLD CHAMBER", None), ("NEW", "NEW"), ("OTHER", None)], "orgao_original string, camara_nova string")
    got = {r.orgao_original: (r.orgao_julgador, r.area, r.veio_de_nome_antigo) for r in court.resolve_chambers(bodies, chambers).collect()}
    assert got == {"OLD CHAMBER": ("OLD CHAMBER", "PRIVADO", True), "NEW": ("NEW", "PUBLICO", False), "OTHER": ("OTHER", "OUTROS", False)}


def test_a_code_with_a_newline_is_no_integer(spark):
    rows = spark.createDataFrame([("123\n",), (" 123 ",), ("-4",)], "code string").select(safe_int(F.col("code")).alias("n")).collect()
    assert [r.n for r in rows] == [None, 123, -4]


def test_free_sql_can_only_read(spark, workdir):
    layers.publish(spark.range(3), workdir, "gold", "made_up")
    assert layers.query(spark, workdir, "SELECT count(*) AS n FROM made_up").first().n == 3
    for statement in (
        f"INSERT OVERWRITE DIRECTORY '{workdir}/x' USING parquet SELECT 1", "INSERT INTO made_up VALUES (9)",
        "CREATE TABLE t AS SELECT 1 AS a", "DROP VIEW made_up",
    ):
        with pytest.raises(Exception):
            layers.query(spark, workdir, statement)
    assert layers.query(spark, workdir, "SELECT count(*) AS n FROM made_up").first().n == 3


def test_the_stream_reads_parts_of_any_name(spark, small_tables, workdir):
    source = os.path.join(small_tables, "fonte_decisoes.parquet")
    spark.read.parquet(source).repartition(2).write.parquet(f"{workdir}/fonte_decisoes.parquet")
    parts = sorted(name for name in os.listdir(f"{workdir}/fonte_decisoes.parquet") if name.startswith("part-"))
    shutil.copy(f"{workdir}/fonte_decisoes.parquet/{parts[0]}", f"{workdir}/first")
    os.replace(f"{workdir}/first", f"{workdir}/fonte_decisoes.parquet/000001_0")
    os.remove(f"{workdir}/fonte_decisoes.parquet/{parts[0]}")
    shutil.copy(os.path.join(small_tables, "camaras_depara.parquet"), workdir)
    assert stream_jobs.stream_treat_decisions(spark, workdir).count() == jobs.treat_decisions(spark, workdir).count() > 0
