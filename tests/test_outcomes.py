"""Forecasts against the past, allocations from fitted models, current ledgers and batch requests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import registry
from ledgerflow.plans import jobs
from ledgerflow.plans.defaults import AS_OF
from ledgerflow.sources.tables import read_table
from tests.helpers import assert_same_rows, folder


@pytest.fixture(scope="module")
def small():
    return folder("sf0.001")


def test_backtest_predicts_from_earlier_expenses_only(spark, small, tmp_path):
    tested = jobs.backtest_category_spend(spark, small).toPandas().set_index(["user_id", "category"]).sort_index()
    cutoff = AS_OF - dt.timedelta(days=30)
    assert (tested.model == tested.trend)[tested.method == "trend"].all()
    ledger = jobs.ledger_table(spark, small).toPandas()
    later = ledger[ledger.date > cutoff].groupby(["user_id", "category"]).amount.sum()
    assert (tested.actual - later.reindex(tested.index).fillna(0)).abs().max() < 1e-6
    read_table(spark, small, "expenses").where(F.col("date") <= F.lit(str(cutoff)).cast("timestamp_ntz")) \
        .write.parquet(str(tmp_path / "expenses.parquet"))
    blind = jobs.backtest_category_spend(spark, str(tmp_path)).toPandas().set_index(["user_id", "category"]).sort_index()
    assert (blind.index == tested.index).all() and (blind.actual == 0).all()
    assert (blind[["model", "trend"]] - tested[["model", "trend"]]).abs().max().max() < 1e-6


def test_smart_allocation_covers_every_budget(spark, small):
    found = jobs.smart_allocation(spark, small).toPandas()
    in_force = jobs.active_budget(spark, small).where("amount > 0").toPandas().set_index("user_id").amount
    assert set(found.user_id) == set(in_force.index)
    total = jobs.ledger_table(spark, small).groupBy("user_id").agg(F.sum("amount").alias("t")).toPandas().set_index("user_id").t
    for user, rows in found.groupby("user_id"):
        left = in_force[user] - total.get(user, 0)
        if rows.status.iloc[0] == "exceeded":
            assert len(rows) == 1 and left <= 1e-6 and rows.budget.isna().all()
        else:
            assert rows.budget.sum() <= left + 0.01 * len(rows)


def test_current_ledger_holds_the_latest_upload_and_later_entries(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    files = spark.createDataFrame([(1, 7, day(1)), (2, 7, day(5)), (3, 7, day(6)), (4, 7, day(20)), (5, 8, day(2))],
                                  "upload_id long, user_id long, uploaded_at timestamp_ntz")
    rows = [(u, 1, 7, day(3), 1.0, "a", "Food", False) for u in (1, 2, 4)] + [(2, 2, 7, day(3), 2.0, "b", "Food", True)]
    cleaned = spark.createDataFrame(rows, "upload_id long, line_no int, user_id long, date timestamp_ntz, amount double, "
                                          "description string, category string, is_outlier boolean")
    sent = [(10, 7, day(3), 3.0, day(5)), (11, 7, day(3), 4.0, day(7)), (12, 7, day(1), 5.0, day(8)), (13, 7, day(1), 6.0, day(12)), (14, 8, day(3), 7.0, day(7))]
    entries = spark.createDataFrame([(e, u, d, a, "x", "Other", s) for e, u, d, a, s in sent],
                                    "entry_id long, user_id long, date timestamp_ntz, amount double, description string, "
                                    "category string, submitted_at timestamp_ntz")
    found = registry.current_ledger(files, cleaned, entries, day(10)).orderBy("position").collect()
    assert [(r.position, r.upload_id, r.line_no, r.entry_id) for r in found] == [(0, 2, None, 12), (1, 2, 1, None), (2, 2, 2, None), (3, 2, None, 11)]


def test_current_ledger_of_stored_tables(spark, small):
    found = jobs.current_ledger(spark, small)
    assert found.count() == found.select("user_id", "position").distinct().count() > 0
    latest = found.where("line_no is not null").select("upload_id").distinct()
    assert_same_rows(found.where("line_no is not null").groupBy("upload_id").count(),
                     jobs.uploads_table(spark, small).join(latest, "upload_id").groupBy("upload_id").count().toPandas())


def test_batch_predictions_equal_for_equal_texts(spark, small):
    found = jobs.batch_category_predictions(spark, small).toPandas()
    assert len(found) and found.confidence.between(0, 1).all() and not found.duplicated(["request_id", "position"]).any()
    found["text"] = found.description.str.lower().str.replace("[^a-z0-9]+", " ", regex=True).str.strip()
    assert (found.groupby("text")[["category", "confidence"]].nunique() == 1).all().all()
    assert ((found.category == "Other") & (found.confidence == 0))[found.text == ""].all()
    by_keyword = jobs.batch_category_predictions(spark, small, use_model=False)
    assert by_keyword.count() == len(found)
