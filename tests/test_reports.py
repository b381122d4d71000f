"""Composite reports take their parts from the jobs that give them alone."""

from ledgerflow.plans import jobs, reports
from tests.helpers import assert_same_rows, folder


def test_dashboard_has_the_models_depletion_days(spark):
    path = folder("sf0.001")
    found = jobs.dashboard_summary(spark, path)
    shown = found.where("budget_overview.budget is not null").select("user_id", "budget_overview.depletion_days")
    users = found.select("user_id")
    assert_same_rows(shown, jobs.model_depletion(spark, path).join(users, "user_id").select("user_id", "depletion_days").toPandas())
    assert found.count() == users.distinct().count()


def test_sections_are_gathered_without_joins(spark):
    """However many sections there are, no task holds the sorts of all of them."""
    base = spark.createDataFrame([(1,), (2,), (None,)], "user_id long")
    n = spark.createDataFrame([(1, 10), (3, 30), (None, 5)], "user_id long, n long")
    names = spark.createDataFrame([(2, None, "b"), (1, "a", None)], "user_id long, first string, last string")
    found = reports.join_sections(base, [n, reports.pack(names, "names")])
    assert found.columns == ["user_id", "n", "names"]
    assert {tuple(r) for r in found.collect()} == {(1, 10, ("a", None)), (2, None, (None, "b")), (None, None, None)}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
