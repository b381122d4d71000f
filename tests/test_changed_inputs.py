"""Late files, tables stored as folders, tables that change within a session, odd headers and times."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import alerts
from ledgerflow.plans import jobs
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import entries
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_older_submissions_that_arrive_later_are_kept(spark, small, tmp_path):
    table, out = str(tmp_path / "new_entries.parquet"), str(tmp_path / "out")
    rows = read_table(spark, small, "new_entries")
    middle = rows.select(F.percentile(F.unix_micros(F.col("submitted_at").cast("timestamp")), 0.5)).first()[0]
    newer = F.unix_micros(F.col("submitted_at").cast("timestamp")) >= middle
    for part in (rows.where(newer), rows.where(~newer)):  # the newer half comes first
        part.write.mode("append").parquet(table)
        accepted = jobs.ingest_new_entries(spark, str(tmp_path), out)
    ok = entries.accepted(entries.validate(rows.dropDuplicates(["entry_id"])))
    assert_same_rows(accepted, ok.toPandas())


def test_accepted_entries_join_the_ledger(spark, small, tmp_path):
    out = str(tmp_path / "out")
    accepted = jobs.ingest_new_entries(spark, small, out)
    ledger = jobs.build_ledger(spark, small, entries_path=out)
    joined = ledger.where("row_id < 0").count()
    assert 0 < joined <= accepted.count()


def test_results_follow_a_changed_table(spark, small, tmp_path):
    expenses = read_table(spark, small, "expenses")
    path = str(tmp_path / "expenses.parquet")
    expenses.write.parquet(path)
    before = jobs.category_counts(spark, str(tmp_path)).agg(F.sum("n")).first()[0]
    expenses.where("id % 2 = 0").write.mode("overwrite").parquet(path)
    assert jobs.category_counts(spark, str(tmp_path)).agg(F.sum("n")).first()[0] < before


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_exported_times_and_nulls(spark, tmp_path, zone):
    kept = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = ("a", 1, "budget", "info", "t", "m", dt.datetime(2025, 3, 9, 2, 13, 0, 500), None, False, False)
        alerts.export_alerts(spark.createDataFrame([row], alerts.ALERT_SCHEMA), str(tmp_path / "out"))
        line = spark.read.text(str(tmp_path / "out")).first()[0]
        assert '"timestamp":"2025-03-09T02:13:00.000500"' in line and '"data":null' in line
    finally:
        spark.conf.set("spark.sql.session.timeZone", kept)
