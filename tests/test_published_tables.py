"""The published service table and the facility reports, against plain SQL and the audit itself."""

import csv
import glob
from uuid import uuid4

import pytest

from carelens import jobs
from carelens.functions.text import strip
from carelens.plans.publish import SERVICE_TABLE_SQL, publish_service_table
from helpers import duck, rows_of, sort_key, sql_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd_dir):
    return {"sf0.01": sf001, "odd": odd_dir}[request.param]


def test_service_table_is_replaced_not_doubled(spark, folder, tmp_path):
    register = jobs.register(spark, folder)
    publish_service_table(register, str(tmp_path / "out"))
    services, undated = publish_service_table(register, str(tmp_path / "out"))
    got = sorted(rows_of(services))
    names, expected = sql_rows(duck(folder), SERVICE_TABLE_SQL)
    assert services.columns == names
    assert sorted((r[1:] for r in got), key=sort_key) == sorted((r[1:] for r in expected), key=sort_key)
    # Numbers are unique and follow the files.
    assert len({r[0] for r in got}) == len(got) and [r[1:3] for r in got] == sorted(r[1:3] for r in got)
    places = {r[1:3] for r in got}, {(r.source_file, r.sheet_row) for r in undated.collect()}
    assert not places[0] & places[1]
    assert places[0] | places[1] == {tuple(r) for r in register.select("source_file", "sheet_row").distinct().collect()}


def read_reports(folder: str) -> dict[str, list[list[str]]]:
    found = {}
    for path in glob.glob(f"{folder}/report=*/part-*.csv"):
        with open(path, encoding="utf-8", newline="") as f:
            name = path.split("report=")[1].split("/")[0]
            assert name not in found
            found[name] = list(csv.reader(f))
    return found
