"""Laws of the jobs that keep state: reruns, restarts, round trips and snapshots."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import alerts
from ledgerflow.plans import jobs
from ledgerflow.sources.tables import read_table
from tests.helpers import assert_same_rows, folder


@pytest.fixture(scope="module")
def small():
    path = folder("sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_generate_alerts_rerun_appends_nothing(spark, small, tmp_path):
    log = str(tmp_path / "log")
    read_table(spark, small, "alerts").select(*alerts.ALERT_COLUMNS).write.parquet(log)
    first = jobs.generate_alerts(spark, small, log_path=log).count()
    assert first > 0
    assert jobs.generate_alerts(spark, small, log_path=log).count() == 0
    stored = spark.read.parquet(log)
    assert stored.count() == read_table(spark, small, "alerts").count() + first


def _alert(i, user, ts, ack=False, arch=False, aid=None):
    # made-up alert rows for the test
    return (aid or f"a{i}", user, "budget", "warning", "t", f"m{i}", ts, None, ack, arch)


def test_acknowledge_rules(spark):
    t = dt.datetime
    rows = [_alert(1, 1, t(2024, 1, 1), aid="x"), _alert(2, 1, t(2024, 1, 2), aid="x"),
            _alert(3, 1, t(2024, 1, 5)), _alert(4, 2, t(2024, 1, 1)), _alert(5, 2, t(2024, 1, 9)),
            _alert(6, 3, t(2024, 1, 1), arch=True, aid="y"), _alert(6, 3, t(2024, 1, 1), arch=True, aid="y")]
    log = spark.createDataFrame(rows, alerts.ALERT_SCHEMA)
    acks = spark.createDataFrame([
        (1, 1, "x", t(2024, 1, 3)),        # the earliest live "x" only
        (2, 1, "x", t(2024, 1, 3)),        # repeated: no further effect
        (3, 2, None, t(2024, 1, 5)),       # all of user 2 up to Jan 5
        (4, 1, "missing", t(2024, 2, 1)),  # names nothing
        (5, 3, "y", t(2024, 2, 1)),        # archived: not reached
    ], "ack_id long, user_id long, alert_id string, acked_at timestamp_ntz")
    out = {(r["id"], r["message"]): r for r in alerts.acknowledge_alerts(log, acks).collect()}
    assert len(out) == 6
    assert out[("x", "m1")]["acknowledged"] and out[("x", "m1")]["archived"]
    assert not out[("x", "m2")]["acknowledged"]
    assert not out[("a3", "m3")]["acknowledged"]
    assert out[("a4", "m4")]["acknowledged"] and not out[("a5", "m5")]["acknowledged"]
    assert not out[("y", "m6")]["acknowledged"] and out[("y", "m6")]["archived"]


def test_expire_keeps_alert_exactly_at_cutoff(spark):
    as_of = dt.datetime(2024, 3, 1)
    rows = [_alert(1, 1, as_of - dt.timedelta(days=30)), _alert(2, 1, as_of - dt.timedelta(days=30, seconds=1))]
    out = {r["id"]: r["archived"] for r in alerts.expire_alerts(spark.createDataFrame(rows, alerts.ALERT_SCHEMA), as_of).collect()}
    assert out == {"a1": False, "a2": True}


def test_alert_export_import_round_trip(spark, small):
    imported = jobs.import_alerts(spark, small)
    expected = read_table(spark, small, "alerts").distinct() \
        .withColumn("archived", F.col("archived") | F.col("acknowledged")).toPandas()
    assert_same_rows(imported, expected, alerts.ALERT_COLUMNS)


def test_ledger_csv_round_trip(spark, small):
    back = jobs.export_ledger_csv(spark, small).toPandas()
    ledger = jobs.ledger_table(spark, small).toPandas().set_index("row_id")
    assert len(back) == len(ledger)
    for r in back.itertuples():
        orig = ledger.loc[int(r.row_id)]
        assert float(r.amount) == orig["amount"]
        assert r.description == orig["description"] and r.category == orig["category"]
        assert r.date == orig["date"].strftime("%Y-%m-%d")
        assert r.is_outlier == str(bool(orig["is_outlier"])).lower()


def test_entry_stream_restart_and_late_files(spark, small, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    entries = read_table(spark, small, "new_entries").toPandas()
    half = len(entries) // 2
    # the second file repeats some first-file rows (client retries) and carries the rest
    entries.iloc[:half].to_parquet(src / "part-0.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    pd.concat([entries.iloc[half - 50:half], entries.iloc[half:]]).to_parquet(
        src / "part-1.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    out = str(tmp_path / "out")
    from ledgerflow.streaming import entries as stream
    q = stream.run_ingest(spark, str(src), out, out + "/_ck")
    q.awaitTermination()
    first = spark.read.parquet(out + "/accepted").count()
    q = stream.run_ingest(spark, str(src), out, out + "/_ck")  # restart: nothing new
    q.awaitTermination()
    got = spark.read.parquet(out + "/accepted").drop("batch_id")
    assert got.count() == first == got.select("entry_id").distinct().count()
    assert_same_rows(got, jobs.ingest_new_entries(spark, small).toPandas())


def test_load_expenses_rerun_adds_nothing(spark, small, tmp_path):
    path = str(tmp_path / "expenses")
    read_table(spark, small, "expenses").write.parquet(path)
    before = spark.read.parquet(path).agg(F.max("id")).first()[0]
    added = jobs.load_expenses(spark, small, expenses_path=path)
    n = added.count()
    assert n > 0 and added.agg(F.min("id")).first()[0] > before
    assert added.select("id").distinct().count() == n
    assert jobs.load_expenses(spark, small, expenses_path=path).count() == 0


def test_cascade_removes_every_row_of_removed_users(spark, small):
    removed = jobs.inactive_users(spark, small)
    kept = jobs.cascade_user_removal(spark, small)
    assert kept.join(removed, "user_id").count() == 0
    assert removed.count() > 0


def test_layered_appends_leave_the_stored_tables_alone(spark, small, tmp_path):
    appended = str(tmp_path / "appended")
    first = jobs.load_expenses(spark, small, appended_path=appended).count()
    assert first > 0
    assert jobs.load_expenses(spark, small, appended_path=appended).count() == 0
    alerts_appended = str(tmp_path / "alerts")
    assert jobs.generate_alerts(spark, small, appended_path=alerts_appended).count() > 0
    assert jobs.generate_alerts(spark, small, appended_path=alerts_appended).count() == 0
