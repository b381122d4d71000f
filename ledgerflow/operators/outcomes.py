"""Looking back: months and budget periods against their budgets, limits against spend, forecasts against the truth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import dates, rules
from ledgerflow.functions.numeric import exact_sum, is_finite, positive_amount
from ledgerflow.operators.alerts import latest_category_limits
from ledgerflow.operators.ordering import ordered_rank


def month_summary(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per user and calendar month of each year: spend, count and share of the budget set for exactly that month."""
    month = F.trunc("date", "month")
    spend = ledger.groupBy("user_id", month.alias("_month")).agg(exact_sum(F.col("amount")).alias("total"),
                                                                F.count(F.lit(1)).alias("n"))
    whole_month = (F.col("start_date") == F.trunc("start_date", "month")) & (F.col("end_date") == F.last_day("start_date"))
    monthly = budgets.filter(whole_month).groupBy("user_id", F.col("start_date").alias("_month")) \
        .agg(F.max_by("amount", "id").alias("budget"))
    return spend.join(monthly, ["user_id", "_month"], "left").select(
        "user_id", F.year("_month").alias("year"), F.month("_month").alias("month"), "total", "n", "budget",
        F.when(positive_amount(F.col("budget")), F.col("total") / F.col("budget")).alias("share"))


def days_in_periods(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Each of ``periods`` (user_id, start_date, end_date) with those of the user's ``days`` (day) that lie in it.

    Periods are cut at the borders of months, so that they meet only the days of their own months.
    """
    covered = days.groupBy("user_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    months = F.sequence(F.trunc(F.greatest("start_date", "_first"), "month"), F.least("end_date", "_last"), F.make_ym_interval(months=F.lit(1)))
    cut = periods.join(covered, "user_id").filter("start_date <= end_date and start_date <= _last and end_date >= _first") \
        .withColumn("_month", F.explode(months)).drop("_first", "_last")
    return cut.join(days.withColumn("_month", F.trunc("day", "month")), ["user_id", "_month"]) \
        .filter(F.col("day").between(F.col("start_date"), F.col("end_date"))).drop("_month")


def charge_budgets(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Every expense with the budget that covers its date (the newest of several), what was spent of it so far and what is left."""
    periods = budgets.select(F.struct(F.col("id").alias("budget_id"), F.col("amount").alias("budget")).alias("_budget"), "user_id", "start_date", "end_date")
    rows = ledger.select("row_id", "user_id", "date", "amount", "position", F.to_date("date").alias("day"))
    chosen = days_in_periods(periods, rows.select("user_id", "day").distinct()).groupBy("user_id", "day").agg(F.max("_budget").alias("_budget"))
    rows = rows.join(chosen, ["user_id", "day"], "left").select("row_id", "user_id", "date", "amount", "position", "_budget.*")
    charged = ordered_rank(rows.filter("budget_id is not null").withColumn("_exact", F.col("amount").cast("decimal(24,6)")),
                           ["user_id", "budget_id"], ["position"], "_place", {"spent": "_exact"}).withColumn("spent", F.col("spent").cast("double"))
    left = F.when(positive_amount(F.col("budget")), F.col("budget") - F.col("spent"))
    return charged.unionByName(rows.filter("budget_id is null"), allowMissingColumns=True).select(
        "row_id", "user_id", "date", "amount", "budget_id", "budget", "spent", left.alias("remaining"))


def budget_period_outcomes(daily: DataFrame, budgets: DataFrame, as_of: dt.date) -> DataFrame:
    """Every budget over its own period: spend, outcome and the day by whose end it was used up.

    ``daily`` holds each user's total and count per day, so a budget meets at most one row per day of its period.
    """
    periods = budgets.select(F.col("id").alias("budget_id"), "user_id", "start_date", "end_date", "amount")
    days = daily.select("user_id", "day", F.col("total").cast("decimal(24,6)").alias("_total"), F.col("n").alias("_n"))
    inside = days_in_periods(periods, days)
    so_far = F.sum("_total").over(Window.partitionBy("budget_id").orderBy("day")).cast("double")
    sums = inside.withColumn("_so_far", so_far).groupBy("budget_id").agg(
        F.sum("_total").cast("double").alias("_spent"), F.sum("_n").alias("_rows"),
        F.min(F.when(F.col("_so_far") >= F.col("amount"), F.col("day"))).alias("_day"))
    usable = positive_amount(F.col("amount"))
    spent = F.coalesce("_spent", F.lit(0.0))
    outcome = (F.when(spent >= F.col("amount"), "exceeded").when(F.col("end_date") >= dates.day_literal(as_of), "open")
               .otherwise("kept"))
    return periods.join(sums, "budget_id", "left").select(
        "budget_id", "user_id", "start_date", "end_date", "amount", spent.alias("spent"),
        F.coalesce("_rows", F.lit(0)).cast("long").alias("n"), F.when(usable, spent / F.col("amount")).alias("share"),
        F.when(usable, F.col("_day")).alias("exhausted_on"), F.when(usable, outcome).alias("outcome"))


def category_limit_status(ledger: DataFrame, limits: DataFrame, threshold: float = rules.CATEGORY_THRESHOLD) -> DataFrame:
    """Spend against every limit in force, also where nothing was spent."""
    in_force = latest_category_limits(limits).filter(is_finite(F.col("limit_amount")))
    spend = ledger.groupBy("user_id", "category").agg(exact_sum(F.col("amount")).alias("_spent"))
    spent = F.coalesce("_spent", F.lit(0.0))
    ratio = spent / F.col("limit_amount")
    return in_force.join(spend, ["user_id", "category"], "left").select(
        "user_id", "category", "limit_amount", spent.alias("spent"), (F.col("limit_amount") - spent).alias("remaining"),
        (F.lit(100.0) * ratio).alias("percentage"),
        F.when(ratio >= 1, "critical").when(ratio >= threshold, "warning").otherwise("ok").alias("level"))


def backtest(model: DataFrame, trend: DataFrame, ledger: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Predictions made at ``cutoff``, by fitted model and by trend, next to what was spent afterwards."""
    keys = ["user_id", "category"]
    later = ledger.filter(F.col("date") > dates.moment(cutoff)).groupBy(*keys).agg(exact_sum(F.col("amount")).alias("_actual"))
    return (model.withColumnRenamed("predicted", "model").join(trend.withColumnRenamed("predicted", "trend"), keys)
            .join(later, keys, "left")
            .select(*keys, "model", "method", "trend", F.coalesce("_actual", F.lit(0.0)).alias("actual")))
