"""What budgets are held against: each user's spending in one row."""

import datetime as dt

from ledgerflow.operators import budget


def test_summary_deals_the_ledger_once(spark):
    """Rows made up for the test: days shared by users, times within a day, a row twice, a null date and a null user."""
    day = dt.datetime(2025, 3, 1)
    rows = [(1, day, 10.0), (1, day + dt.timedelta(hours=9), 2.5), (1, day + dt.timedelta(hours=9), 2.5), (1, day + dt.timedelta(days=3), 1.0),
            (2, day, 4.0), (2, None, 5.0), (3, None, 6.0), (None, day, 7.0), (None, day + dt.timedelta(days=1), None)]
    ledger = spark.createDataFrame(rows, "user_id long, date timestamp_ntz, amount double").repartition(3)
    found = budget.ledger_summary(ledger)
    assert dict(found.dtypes)["active_days"] == "bigint"
    assert {r.user_id: (r.n, r.total, r.active_days, r.span_days) for r in found.collect()} == {
        1: (4, 16.0, 2, 3), 2: (2, 9.0, 1, 0), 3: (1, 6.0, 0, None), None: (2, 7.0, 2, 1)}
    plan = budget.ledger_summary(ledger)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") == 1
