"""The command line lists the jobs and writes a job's result."""

import csv
import os
import tempfile

from carelens.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description():
    jobs = available_jobs()
    assert "audit_latest" in jobs and "dashboard_kpis" in jobs
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())


def test_run_writes_a_csv_report(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "payers.csv")
    assert main(["run", "top_payers", sf0001, out, "--format", "csv"]) == 0
    with open(out, encoding="utf-8", newline="") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["rank", "Descripcion_Financiador", "Cant"]
    assert len(rows) > 1
