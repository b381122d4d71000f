"""Exact quartiles, and those from merged daily summaries, against the amounts themselves."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import cleaning, quantiles
from ledgerflow.plans import jobs
from tests.helpers import folder


def rank_error(amounts, value, p):
    """How far the nearest rank of ``value`` is from p * (n - 1)."""
    first, last = np.searchsorted(amounts, value), np.searchsorted(amounts, value, side="right") - 1
    assert first <= last, "not one of the amounts"
    return max(0, first - p * (len(amounts) - 1), p * (len(amounts) - 1) - last)


def test_every_period(spark):
    ledger = jobs.ledger_table(spark, folder("sf0.01")).select("user_id", "date", "amount").toPandas()
    found = jobs.typical_amounts(spark, folder("sf0.01")).toPandas()
    want = {}
    for user, date, amount in ledger.itertuples(index=False):
        for key in (("month", date.date().replace(day=1)), ("year", dt.date(date.year, 1, 1)), ("all", None)):
            want.setdefault((user, *key), []).append(amount)
    assert len(found) == len(want)
    for r in found.itertuples(index=False):
        amounts = np.sort(want[r.user_id, r.period, r.start_date])
        assert r.n == len(amounts) and r.q1 <= r.median <= r.q3
        for name, p in quantiles.QUARTILES.items():
            assert rank_error(amounts, getattr(r, name), p) <= max(1, 0.01 * r.n)


def test_a_heavy_user_and_a_span_of_days(spark):
    """One user with far more amounts than a summary holds, made up for the test."""
    rows = spark.range(300_000).selectExpr("1L as user_id", "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(id % 90) as date",
                                           "pmod(xxhash64(id), 1000003) / 7 as amount")
    summaries = quantiles.daily_summaries(rows).where("day < '2024-03-01'")
    found = quantiles.merged(summaries, "user_id").first()
    amounts = np.sort([r.amount for r in rows.where("date < '2024-03-01'").collect()])
    assert found.n == len(amounts) > 50 * quantiles.K
    assert all(rank_error(amounts, found[name], p) <= 0.005 * len(amounts) for name, p in quantiles.QUARTILES.items())


def test_exact_quantiles_without_a_sort_of_all_rows(spark):
    """Heavy users with spread, tied and mostly equal amounts beside small ones, made up for the test."""
    rng = np.random.default_rng(3)
    amounts = {1: rng.lognormal(3, 2, 60_000), 2: rng.integers(1, 40, 30_001) / 4, 3: np.r_[np.full(25_000, 7.5), rng.random(9_000)],
               4: rng.random(10_000), 5: rng.random(10_001), 6: np.array([3.0]), 7: np.array([1.0, 2.0]), 8: np.array([5.0, 5.0, 9.0])}
    rows = spark.createDataFrame([(user, float(a)) for user, own in amounts.items() for a in own] + [(7, None), (9, None), (None, 1.0)], "user_id long, amount double")
    probs = {"low": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99, "top": 1.0}
    found = cleaning.exact_quantiles(rows.repartition(7), probs)
    assert "rangepartitioning" not in found._jdf.queryExecution().toString()
    found = {r.user_id: r for r in found.collect()}
    assert found.keys() == amounts.keys()
    for user, own in amounts.items():
        assert np.allclose([found[user][name] for name in probs], np.quantile(own, list(probs.values())), rtol=1e-12)


def test_the_cut_off_of_all_scores_leaves_them_where_they_are(spark, capsys):
    scores = spark.range(50000).select(F.lit(1).alias("_k"), F.rand(3).alias("_neg"))
    found = cleaning.exact_quantiles(scores, {"p": 0.05}, key="_k", value="_neg", few_keys=True)
    assert found.first()["p"] == pytest.approx(np.quantile(scores.toPandas()["_neg"], 0.05))
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert "BuildRight" in plan and "BuildLeft" not in plan and "CartesianProduct" not in plan
