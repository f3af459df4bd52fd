import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


def test_every_stage_decides_and_keeps_the_columns(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, small_tables))
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > kept[0] / 2
    packed = corpus_pipeline.pack_sequences(spark, docs, small_tables)
    assert packed.select("doc_id").distinct().count() == kept[-1]


def test_near_copies_are_dropped_by_row(spark):
    # Made-up texts: copies with a repeated or null id, and another text under the id of a copy.
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(5, one), (5, one), (None, one), (7, one), (7, two), (None, three), (None, three), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(5, one), (7, two), (None, three), (None, None), (8, "")], key=str)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_odd_rows_and_clashing_columns(spark, small_tables, stage):
    # Made up: columns that the stages use themselves, null and repeated ids, null, empty and very long texts.
    clash = {name: F.lit(f"own {name}") for name in ("score", "evidence", "n_words", "n_removed", "removed", "node", "words")}
    rows = [(None, None), (None, ""), (1, "some plain words"), (1, "other plain words"), (2, "word" + " " * 1_100_000 + "end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("x"), "n_chars": F.char_length("text").cast("long"), **clash})
    kept = stage(spark, docs, small_tables)
    assert kept.columns == docs.columns
    filled = lambda rows: sorted(map(tuple, rows.na.fill("", ["text"]).collect()), key=str)
    assert filled(kept) == filled(docs)
    assert stage(spark, docs.limit(0), small_tables).count() == 0


def test_leaks_go_by_their_text(spark, small_tables):
    item = corpus_pipeline.queries.table(spark, small_tables, "benchmark").where("length(text) > 100").first().text
    rows = [(None, f"Before. {item} After."), (7, item), (7, "a clean text under the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [tuple(row) for row in corpus_pipeline.drop_benchmark_leaks(spark, docs, small_tables).collect()] == [rows[2]]
