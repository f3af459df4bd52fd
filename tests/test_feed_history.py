"""The feed's history and monthly figures equal a rebuild from all records up to each lot."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from acervo.operators.dedup import sort_key
from acervo.plans import court, history, jobs, reports
from acervo.sources.extract import EXTRACT_COLUMNS
from acervo.streaming import feed
from acervo.streaming import jobs as streaming


@pytest.fixture(scope="module")
def records(spark, small_tables):
    """A tenth of the feed, which keeps repeated decisions whole, with blank and repeated ids."""
    rows = spark.read.parquet(jobs.table_path(small_tables, jobs.FEED))
    odd = rows.limit(5).withColumn("_id", F.lit(" "))
    some = rows.where(F.crc32(F.trim("_id")) % 10 == 3).unionByName(odd).unionByName(odd.limit(2))
    return spark.createDataFrame(some.collect(), some.schema)


@pytest.fixture(scope="module")
def rebuilt(spark, small_tables, records):
    """The treated rows and the monthly figures after each lot, each built anew."""
    chambers = jobs.chambers(spark, small_tables)
    lots = sorted(row.lote for row in records.select("lote").distinct().collect())
    upto = records.join(spark.createDataFrame([(lot,) for lot in lots], "k bigint"), F.col("lote") <= F.col("k"))
    best = upto.groupBy("k", jobs.trim_spaces(F.col("_id"))).agg(F.min(sort_key(EXTRACT_COLUMNS)).alias("b"))
    raw = best.select("k", *[F.col("b")[name].alias(name) for name in EXTRACT_COLUMNS])
    rows = court.resolved_decisions(raw, chambers, dedup=False, carry=("k",)).select("k", *court.TREATED_COLUMNS).collect()
    treated, figures = defaultdict(Counter), defaultdict(lambda: defaultdict(lambda: (0, 0)))
    for lot, *row in rows:
        treated[lot][tuple(row)] += 1
        if row[-1] is None:
            at = row[6].strftime("%Y-%m"), row[9]
            n, single = figures[lot][at]
            figures[lot][at] = n + 1, single + (row[5] == "MONOCRATICA")
    return lots, treated, figures


def test_history_gives_the_state_after_every_lot(spark, small_tables, records, rebuilt):
    lots, treated, _ = rebuilt
    found = [tuple(row) for row in history.decision_history(records, jobs.chambers(spark, small_tables)).collect()]
    for lot in lots:
        assert Counter(row[:-2] for row in found if row[-2] <= lot and (row[-1] is None or row[-1] > lot)) == treated[lot]
    assert all(a[:-2] != b[:-2] or a[-1] != b[-2] for a in found for b in found if a[0] == b[0])
    assert any(row[-1] for row in found)


def updates(rebuilt):
    lots, _, figures = rebuilt
    want, before = set(), defaultdict(lambda: (0, 0))
    for lot in lots:
        for at in set(before) | set(figures[lot]):
            if figures[lot][at] != before[at]:
                want.add((lot, *at, *figures[lot][at]))
        before = figures[lot]
    return want


def test_month_updates_over_many_batches_and_restarts(spark, small_tables, workdir, records, rebuilt):
    lots, _, _ = rebuilt
    chambers, landing, output = jobs.chambers(spark, small_tables), os.path.join(workdir, "lots"), os.path.join(workdir, "out")
    middle = lots[len(lots) // 2]
    first = (F.col("lote") < middle) | ((F.col("lote") == middle) & (F.crc32("_id") % 2 == 0))  # a lot that comes in two parts
    for name, part in (("a", records.where(first)), ("b", records.where(~first))):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part={name}"))
        feed.run_feed(spark, landing, chambers, output)
        feed.run_feed(spark, landing, chambers, output)  # nothing new: nothing changes
    got = feed.month_updates(spark, output)
    assert {tuple(row)[:-1] for row in got.collect()} == updates(rebuilt)
    assert got.groupBy("lote", "mes", "area").count().where("count > 1").count() == 0
    assert {row.pct_monocratica for row in got.where("decisoes = 0").collect()} <= {None}


def test_a_batch_that_runs_again_counts_once(spark, small_tables, workdir, records, rebuilt):
    sink = feed.FeedSink(workdir, jobs.chambers(spark, small_tables))
    sink(records, 0)
    sink(records, 0)
    assert {tuple(row)[:-1] for row in feed.month_updates(spark, workdir).collect()} == updates(rebuilt)


def test_last_updates_give_the_monthly_report(spark, small_tables):
    got = defaultdict(tuple)
    for row in streaming.stream_month_updates(spark, small_tables).orderBy("lote").collect():
        got[row.mes, row.area] = (row.decisoes, row.pct_monocratica)
    whole = spark.read.parquet(jobs.table_path(small_tables, jobs.FEED)).select(*EXTRACT_COLUMNS)
    want = reports.rate_by_month(court.gold_from_raw(whole, jobs.chambers(spark, small_tables)))
    assert {at: value for at, value in got.items() if value[0]} == {(r.mes, r.area): (r.decisoes, r.pct_monocratica) for r in want.collect()}


def test_no_records(spark, small_tables, workdir):
    none = spark.createDataFrame([], feed.FEED_SCHEMA)
    assert history.decision_history(none, jobs.chambers(spark, small_tables)).count() == 0
    assert feed.month_updates(spark, workdir).count() == 0
