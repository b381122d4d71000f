"""A ledger refreshed for the users concerned equals one built anew, by Spark and by the reference SQL."""

import datetime as dt
import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import cleaning, ledger_store
from ledgerflow.plans import jobs, sql
from ledgerflow.plans.defaults import AS_OF
from ledgerflow.sources.tables import read_table
from tests.helpers import assert_same_rows, folder

SINCE = dt.datetime(2025, 10, 1, 12)


def plain_ledger(path, as_of):
    """The reference SQL over the expenses loaded by then."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW expenses AS SELECT * FROM read_parquet('{path}/expenses.parquet') WHERE created_at <= TIMESTAMP '{as_of}'")
    return con.execute(sql.load("build_ledger").replace("2025-12-31 23:59:59", str(as_of))).fetch_df()


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_refreshed_ledger_equals_a_new_one(spark, tmp_path, where):
    path, out = folder(where), str(tmp_path / "store")
    found = jobs.refresh_ledger(spark, path, since=SINCE, out_path=out)
    before, after = plain_ledger(path, SINCE), plain_ledger(path, AS_OF)
    assert_same_rows(ledger_store.read_ledger(spark, out), after)
    keys = ["user_id", "row_id", "date", "amount", "description"]
    both = before.merge(after, on=keys, how="outer", suffixes=("_old", ""), indicator=True)
    both["change"] = both["_merge"].map({"left_only": "removed", "right_only": "added", "both": None}).astype(object)
    both.loc[(both["_merge"] == "both") & (both["is_outlier_old"] != both["is_outlier"]), "change"] = "reflagged"
    changed = both[both["change"].notna()].copy()
    for c in ("category", "is_outlier"):
        changed[c] = changed[c].where(changed["change"] != "removed", changed[f"{c}_old"])
    assert {"added", "removed", "reflagged"} <= set(changed["change"]) or where == "odd"
    assert_same_rows(found, changed)


def test_only_users_with_new_expenses_are_written(spark, tmp_path):
    rows = [(k, user, dt.datetime(2024, 1, day), 10.0 + k, f"item {k}", "Food", dt.datetime(2024, 1, day))
            for k, (user, day) in enumerate([(1, 1), (1, 2), (2, 1), (3, 1), (2, 20), (3, 21)])]
    future = (9, 1, dt.datetime(2024, 1, 15), 5.0, "due later", "Food", dt.datetime(2024, 1, 3))
    expenses = spark.createDataFrame([*rows, future], "id long, user_id long, date timestamp_ntz, amount double, description string, category string, created_at timestamp_ntz")
    out, days = str(tmp_path / "store"), [dt.datetime(2024, 1, d) for d in (10, 16, 25, 26)]
    assert {r.change for r in ledger_store.refresh(expenses, out, days[0]).collect()} == {"added"}
    first = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{out}/rows/*/*.parquet")}
    touched = [{r.user_id for r in ledger_store.refresh(expenses, out, d).collect()} for d in days[1:]]
    assert touched == [{1}, {2, 3}, set()]
    assert {f: os.stat(f).st_mtime_ns for f in first} == first
    again = cleaning.build_ledger(expenses, days[-1])
    assert_same_rows(ledger_store.read_ledger(spark, out), again.toPandas())
    assert ledger_store.refresh(expenses, out, days[-1]).count() == 0
    with pytest.raises(ValueError):
        ledger_store.refresh(expenses, out, days[0])


def test_rerun_after_a_stop(spark, tmp_path, monkeypatch):
    """A refresh that ends before its index is written leaves the state before; the next one completes it."""
    path, out = folder("sf0.001"), str(tmp_path / "store")
    expenses = read_table(spark, path, "expenses")
    ledger_store.refresh(expenses, out, SINCE)
    before = ledger_store.read_ledger(spark, out).toPandas()
    with monkeypatch.context() as patch:
        patch.setattr(ledger_store, "differences", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledger_store.refresh(expenses, out, AS_OF)
    assert ledger_store.refreshed_to(spark, out) == SINCE
    assert_same_rows(ledger_store.read_ledger(spark, out), before)
    ledger_store.refresh(expenses, out, AS_OF)
    assert_same_rows(ledger_store.read_ledger(spark, out), cleaning.build_ledger(expenses.where(F.col("created_at") <= F.lit(str(AS_OF)).cast("timestamp_ntz")), AS_OF).toPandas())
