"""Incremental jobs end equal to the batch reports, across a restart."""

import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from carelens import jobs
from carelens.plans import audits, dashboard
from carelens.streaming import jobs as stream_jobs
from carelens.streaming.batches import BatchResults

from helpers import rows_of, sort_key


@pytest.fixture(scope="module")
def arrivals(spark, sf0001):
    """The smallest service table cut into four files of consecutive row_seq."""
    stage = tempfile.mkdtemp(prefix="run-arrivals-")
    (
        jobs.visits(spark, sf0001).repartitionByRange(4, "row_seq").sortWithinPartitions("row_seq")
        .write.parquet(f"{stage}/parts")
    )
    return sorted(os.path.join(stage, "parts", n) for n in os.listdir(f"{stage}/parts") if n.startswith("part-"))


def _land(paths, folder, start):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths):
        target = os.path.join(folder, f"f{start + i:04d}.parquet")
        shutil.copyfile(p, target)
        os.utime(target, (1_700_000_000 + start + i,) * 2)


def _same(a, b):
    return sorted(rows_of(a), key=sort_key) == sorted(rows_of(b), key=sort_key)


def test_running_indicators_survive_a_restart(spark, sf0001, arrivals):
    work = tempfile.mkdtemp(prefix="run-stream-")
    src = os.path.join(work, "in")
    _land(arrivals[:2], src, 0)
    first = stream_jobs.stream_dashboard_kpis(spark, src, work)
    assert first.first().services < jobs.visits(spark, sf0001).count()
    _land(arrivals[2:], src, 2)
    final = stream_jobs.stream_dashboard_kpis(spark, src, work)
    assert _same(final, jobs.dashboard_kpis(spark, sf0001))
    again = stream_jobs.stream_dashboard_kpis(spark, src, work)
    assert _same(again, final)


def test_audit_upserts_equal_the_batch_audit(spark, sf0001, arrivals):
    work = tempfile.mkdtemp(prefix="run-stream-")
    src = os.path.join(work, "in")
    cat = jobs.catalog(spark, sf0001, "latest")
    _land(arrivals[:1], src, 0)
    stream_jobs.stream_latest_audit(spark, src, cat, work)
    _land(arrivals[1:], src, 1)
    audit = stream_jobs.stream_latest_audit(spark, src, cat, work)
    expected = audits.latest_audit(jobs.visits(spark, sf0001), cat)
    assert _same(audit, expected)


def test_batch_results_count_a_repeated_batch_once(spark, tmp_path):
    results = BatchResults(spark, str(tmp_path / "results"), "id string, n long")
    assert results.read().count() == 0
    part = spark.createDataFrame([("a", 3)], "id string, n long")
    results.write(0, part)
    results.write(0, part)
    results.write(1, part)
    # What a stop in the middle of a write leaves: files, but no mark that the job has ended.
    shutil.copytree(next((tmp_path / "results").iterdir()), tmp_path / "results" / "000000000002-x", ignore=shutil.ignore_patterns("_SUCCESS"))
    assert results.read().count() == 2
    assert results.read(before=1).count() == 1


@pytest.mark.parametrize("job", ["stream_dashboard_kpis", "stream_audit_scores", "stream_new_patients", "stream_facility_day_counts"])
def test_a_stop_in_the_middle_of_a_batch_changes_nothing(spark, sf0001, arrivals, tmp_path, monkeypatch, job):
    catalog = [jobs.catalog(spark, sf0001, "latest")] if job == "stream_audit_scores" else []
    run = lambda work: getattr(stream_jobs, job)(spark, src, *catalog, str(tmp_path / work), files_per_batch=2)
    src, write = str(tmp_path / "in"), BatchResults.write
    _land(arrivals, src, 0)

    def write_then_stop(self, batch_id, rows):
        write(self, batch_id, rows)
        if batch_id == 1:
            raise RuntimeError("stopped before the batch was recorded")

    monkeypatch.setattr(BatchResults, "write", write_then_stop)
    with pytest.raises(StreamingQueryException):
        run("stopped")
    monkeypatch.setattr(BatchResults, "write", write)
    resumed = run("stopped")
    # Two batches, of which the second was written again; the scores are written after the second attempt only.
    written = {"stream_audit_scores": 5}.get(job, 3)
    assert len(list((tmp_path / "stopped").glob("*/*/_SUCCESS"))) == written
    if job == "stream_dashboard_kpis":
        assert _same(resumed, jobs.dashboard_kpis(spark, sf0001))
    elif job == "stream_audit_scores":
        assert _same(resumed, jobs.audit_latest_scores(spark, sf0001))
    else:
        assert _same(resumed, run("unbroken"))


def test_new_patients_emitted_once(spark, sf0001, arrivals):
    work = tempfile.mkdtemp(prefix="run-stream-")
    src = os.path.join(work, "in")
    _land(arrivals[:3], src, 0)
    stream_jobs.stream_new_patients(spark, src, work)
    _land(arrivals[3:], src, 3)
    got = stream_jobs.stream_new_patients(spark, src, work)
    ids = [r.id for r in got.collect()]
    assert len(ids) == len(set(ids)) == dashboard.registered_patient_count(jobs.visits(spark, sf0001)).first().patients


def test_daily_counts_with_lateness_match_a_sequential_scan(spark, sf0001, arrivals):
    import datetime as dt

    import pyarrow.parquet as pq

    ws = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"
    t = pq.read_table(f"{sf0001}/service_records.parquet", columns=["row_seq", "Nombre_Establecimiento", "Fecha_Atencion"])
    rows = sorted(zip(*[t.column(i).to_pylist() for i in range(3)]), key=lambda r: r[0])
    latest, days, late = None, {}, {}
    for _, fac, d in rows:
        fac = fac.strip(ws) if fac is not None else None
        is_late = d is None or (latest is not None and (latest - d) > dt.timedelta(days=31))
        late[fac] = late.get(fac, 0) + int(is_late)
        if not is_late:
            days[(fac, d)] = days.get((fac, d), 0) + 1
        if d is not None and (latest is None or d > latest):
            latest = d
    expected = {(f, d, n, None) for (f, d), n in days.items()} | {(f, None, None, n) for f, n in late.items()}

    work = tempfile.mkdtemp(prefix="run-stream-")
    src = os.path.join(work, "in")
    _land(arrivals[:2], src, 0)
    stream_jobs.stream_facility_day_counts(spark, src, work)
    _land(arrivals[2:], src, 2)
    got = {tuple(r) for r in stream_jobs.stream_facility_day_counts(spark, src, work).collect()}
    assert got == expected


def _sheet_cells(rec):
    from carelens.schema import RECORD_FIELDS

    cells = []
    for i, (name, dtype) in enumerate(RECORD_FIELDS):
        ref = (chr(65 + i) if i < 26 else "A" + chr(65 + i - 26)) + "{r}"
        v = rec[name]
        if v is None:
            continue
        if dtype.typeName() == "integer":
            cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        else:
            text = str(v).replace("&", "&amp;").replace("<", "&lt;")
            cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>')
    return cells


def test_first_audit_upserts_as_workbooks_land(spark, sf0001):
    from fixture_rows import edge_register
    from test_files import _workbook

    from carelens.schema import RECORD_COLUMNS
    from carelens.sources.workbooks import read_workbooks

    rows = [r.asDict() for r in edge_register(spark).collect()]
    work = tempfile.mkdtemp(prefix="run-stream-")
    folder = os.path.join(work, "exports", "2026-02")
    os.makedirs(folder)
    cat = jobs.catalog(spark, sf0001, "first")

    def land(name, part, t):
        path = os.path.join(folder, name)
        with open(path, "wb") as f:
            f.write(_workbook(list(RECORD_COLUMNS), [(r["sheet_row"], _sheet_cells(r)) for r in part]))
        os.utime(path, (t, t))

    land("E01_202602_a.xlsx", rows[:5], 1_700_000_000)
    stream_jobs.stream_first_audit(spark, os.path.join(work, "exports"), cat, work)
    land("E01_202602_b.xlsx", rows[5:], 1_700_000_100)
    got = stream_jobs.stream_first_audit(spark, os.path.join(work, "exports"), cat, work)
    expected = audits.first_audit(read_workbooks(spark, os.path.join(work, "exports")), cat)
    assert _same(got, expected)
    assert {r.Numero_Documento_Paciente: r.Realizados for r in got.collect()} == {"001": 2, "AB5": 1, None: 0}
