"""The stream equals the batch treatment across batch boundaries and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from acervo.plans import court, jobs, reports
from acervo.streaming import decisions


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_stream_matches_batch_across_restart(spark, small_tables, workdir):
    table = pq.read_table(os.path.join(small_tables, "fonte_decisoes.parquet"))
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    n = table.num_rows
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    # A made-up late copy of the first record whose code sorts first: it must
    # displace the survivor chosen in an earlier batch.
    first = parts[0].slice(0, 1).to_pylist()[0]
    late = dict(first, CodDoc="0", DescrTipDoc="Despacho")
    parts.append(table.from_pylist([late], schema=table.schema))
    chambers = jobs.chambers(spark, small_tables)
    output = os.path.join(workdir, "out")

    for i, part in enumerate(parts[:2]):
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
    decisions.run_stream(spark, landing, chambers, output)
    before = _rows(decisions.current_treated(spark, output))
    assert decisions.compact(spark, output) is not None
    assert _rows(decisions.current_treated(spark, output)) == before
    for i, part in enumerate(parts[2:], start=2):
        pq.write_table(part, os.path.join(landing, f"part-{i}.parquet"))
    decisions.run_stream(spark, landing, chambers, output)  # resumes from its checkpoint

    everything = spark.read.parquet(landing)
    want = court.treat_decisions(everything.select(*court.EXTRACT_COLUMNS), chambers)
    got = decisions.current_treated(spark, output)
    assert got.count() == got.select("id_documento").distinct().count()
    assert _rows(got) == _rows(want)
    displaced = got.where(got.id_documento == first["_id"].strip()).collect()[0]
    assert displaced.motivo_invalido == "TIPO_DECISAO_DESCONHECIDO"

    valid, _ = court.quarantine_decisions(want)
    from acervo.plans import reports

    assert _rows(decisions.rate_by_area(spark, output)) == _rows(reports.rate_by_area(court.build_gold(valid)))
    late_month = displaced.data_movimento.strftime("%Y-%m") if displaced.data_movimento else None
    assert _rows(decisions.rate_by_month(spark, output)) == _rows(reports.rate_by_month(court.build_gold(valid)))
    counts = reports.quarantine_reason_counts(want).drop("share_pct")
    assert _rows(decisions.quarantine_counts(spark, output)) == _rows(counts)
    batches = sorted(int(name.split("=")[1]) for name in os.listdir(os.path.join(output, "changes")) if "=" in name)
    shown = {}
    for batch in batches:
        shown |= {(r.mes, r.area): (r.decisoes, r.pct_monocratica) for r in decisions.month_updates(spark, output, batch).collect()}
    # The displaced decision was valid before, so its month is emitted again with one less.
    assert late_month in {r.mes for r in decisions.month_updates(spark, output, batches[-1]).collect()}
    current = {(r.mes, r.area): (r.decisoes, r.pct_monocratica) for r in decisions.rate_by_month(spark, output).collect()}
    assert {month: value for month, value in shown.items() if value[0]} == current
    decisions.run_stream(spark, landing, chambers, output)  # nothing new: no change
    assert _rows(decisions.current_treated(spark, output)) == _rows(want)


def test_stream_job_reads_a_table_stored_as_parts(spark, small_tables, workdir):
    import shutil

    from acervo.plans import reports
    from acervo.streaming import jobs as stream_jobs

    tables = os.path.join(workdir, "tables")
    os.makedirs(tables)
    spark.read.parquet(os.path.join(small_tables, "fonte_decisoes.parquet")).repartition(3).write.parquet(
        os.path.join(tables, "fonte_decisoes.parquet")
    )
    shutil.copy(os.path.join(small_tables, "camaras_depara.parquet"), os.path.join(tables, "camaras_depara.parquet"))
    got = stream_jobs.stream_rate_by_area(spark, tables)
    want = reports.rate_by_area(jobs.gold(spark, small_tables))
    assert _rows(got) == _rows(want)


def _parts(spark, small_tables, workdir, count):
    """The decision table dealt to ``count`` small files; returns the tables folder."""
    import shutil

    tables = os.path.join(workdir, "tables")
    os.makedirs(tables)
    rows = spark.read.parquet(os.path.join(small_tables, "fonte_decisoes.parquet"))
    rows.repartition(count).write.parquet(os.path.join(tables, "fonte_decisoes.parquet"))
    shutil.copy(os.path.join(small_tables, "camaras_depara.parquet"), os.path.join(tables, "camaras_depara.parquet"))
    return tables


def _batches(output):
    return sum(name.startswith("batch=") for name in os.listdir(os.path.join(output.removeprefix("file:"), "valid")))


def test_small_files_share_a_batch_and_boundaries_change_nothing(spark, small_tables, workdir, monkeypatch):
    from acervo.streaming import jobs as stream_jobs

    tables = _parts(spark, small_tables, workdir, 3)
    want = _rows(jobs.treated(spark, tables))
    output = stream_jobs.stream_decisions(spark, tables)
    assert _batches(output) == 1
    assert _rows(decisions.current_treated(spark, output)) == want
    one_by_one = os.path.join(workdir, "one-by-one")
    landed = os.path.join(tables, "fonte_decisoes.parquet")
    decisions.run_stream(spark, landed, jobs.chambers(spark, tables), one_by_one, files_per_batch=1)
    assert _batches(one_by_one) == 3
    assert _rows(decisions.current_treated(spark, one_by_one)) == want
    monkeypatch.setattr(decisions, "BATCH_BYTES", 1)  # a larger file still comes, alone
    tight = stream_jobs.stream_decisions(spark, tables)
    assert _batches(tight) == 3
    assert _rows(decisions.current_treated(spark, tight)) == want


@pytest.fixture(scope="module")
def streamed(spark, small_tables):
    """A stream over three small files, and the treated table that it must equal."""
    from acervo.streaming import jobs as stream_jobs

    tables = _parts(spark, small_tables, tempfile.mkdtemp(prefix="acervo-test-"), 3)
    return stream_jobs.stream_decisions(spark, tables), jobs.treated(spark, tables)


def test_quarantine_counts_take_one_batch_for_small_files(spark, streamed):
    output, treated = streamed
    assert _batches(output) == 1
    want = reports.quarantine_reason_counts(treated).drop("share_pct")
    assert _rows(decisions.quarantine_counts(spark, output)) == _rows(want)


def test_rates_by_area_take_one_batch_for_small_files(spark, streamed):
    output, treated = streamed
    assert _batches(output) == 1
    want = reports.rate_by_area(court.build_gold(court.quarantine_decisions(treated)[0]))
    assert _rows(decisions.rate_by_area(spark, output)) == _rows(want)


def test_rates_by_month_take_one_batch_for_small_files(spark, streamed):
    output, treated = streamed
    assert _batches(output) == 1
    want = reports.rate_by_month(court.build_gold(court.quarantine_decisions(treated)[0]))
    assert _rows(decisions.rate_by_month(spark, output)) == _rows(want)


def test_only_batches_that_meet_known_decisions_are_compared(spark, small_tables, workdir, monkeypatch):
    landing, output = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    os.makedirs(landing)
    compared, changes = [], decisions.SurvivorSink.changes
    monkeypatch.setattr(
        decisions.SurvivorSink, "changes", lambda self, treated, earlier: compared.append(earlier is not None) or changes(self, treated, earlier)
    )
    rows = pq.read_table(os.path.join(small_tables, "fonte_decisoes.parquet"))
    for name in ("first", "again"):
        pq.write_table(rows, os.path.join(landing, f"{name}.parquet"))
        decisions.run_stream(spark, landing, jobs.chambers(spark, small_tables), output)
    assert compared == [False, True]
    assert _rows(decisions.current_treated(spark, output)) == _rows(jobs.treated(spark, small_tables))
