"""Upload jobs against a plain-Python reading of the same rules."""

import os

import pandas as pd
import pytest

from ledgerflow.plans import jobs
from ledgerflow.plans.defaults import AS_OF
from tests import plain_uploads as ref
from tests.helpers import assert_same_rows, folder


@pytest.fixture(params=["sf0.01", "odd"])
def where(request):
    path = folder(request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_encoding(spark, where):
    files, by_file = ref.read_lines(where)
    expected = pd.DataFrame([{"upload_id": f["upload_id"], "encoding": ref.encoding(by_file.get(f["upload_id"], [])),
                              "lines": len(by_file.get(f["upload_id"], [])),
                              "data_lines": max(len(by_file.get(f["upload_id"], [])) - 1, 0)} for f in files])
    assert_same_rows(jobs.detect_upload_encoding(spark, where), expected)


def test_headers(spark, where):
    files, by_file = ref.read_lines(where)
    rows = []
    for f in files:
        lines = sorted(by_file.get(f["upload_id"], []))
        if not lines or lines[0][0] != 0:
            continue
        cleaned, chosen, missing = ref.mapping(ref.split(ref.decode(lines[0][1], ref.encoding(lines))))
        owner = {pos: name for name, pos in chosen.items()}
        rows += [{"upload_id": f["upload_id"], "position": i, "header": h, "standard": owner.get(i),
                  "missing": missing} for i, h in enumerate(cleaned)]
    assert_same_rows(jobs.normalize_upload_headers(spark, where), pd.DataFrame(rows))


def test_parsed_fields(spark, where):
    files, by_file = ref.read_lines(where)
    dates, amounts = [], []
    for f in files:
        lines = sorted(by_file.get(f["upload_id"], []))
        if not lines or lines[0][0] != 0:
            continue
        enc = ref.encoding(lines)
        _, chosen, _ = ref.mapping(ref.split(ref.decode(lines[0][1], enc)))
        for line_no, raw in lines[1:]:
            fields = ref.split(ref.decode(raw, enc))
            if "date" in chosen:
                v = ref.field(fields, chosen["date"])
                dates.append({"upload_id": f["upload_id"], "line_no": line_no, "raw_date": v, "date": ref.parse_date(v)})
            if "amount" in chosen:
                v = ref.field(fields, chosen["amount"])
                amounts.append({"upload_id": f["upload_id"], "line_no": line_no, "raw_amount": v,
                                "amount": ref.parse_amount(v)})
    assert_same_rows(jobs.parse_dates(spark, where), pd.DataFrame(dates))
    assert_same_rows(jobs.parse_amounts(spark, where), pd.DataFrame(amounts))


def test_ingest(spark, where):
    expected = pd.DataFrame(ref.cleaned(where, AS_OF))
    assert_same_rows(jobs.ingest_uploads(spark, where), expected)


def test_ingest_report_lists_every_anomaly(spark, tmp_path):
    report = jobs.ingest_report(spark, folder("sf0.01"), out_path=str(tmp_path)).select("upload_id", "analysis.anomaly_count").collect()
    listed = spark.read.parquet(str(tmp_path / "anomalies")).groupBy("upload_id").count().collect()
    assert {r.upload_id: r["count"] for r in listed} == {r.upload_id: r.anomaly_count for r in report if r.anomaly_count}
    assert max(r["count"] for r in listed) > 10  # more than the report itself holds
