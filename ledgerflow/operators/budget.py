"""Budgets in force, budget status, depletion forecasts and budget health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.functions.numeric import exact_sum, round1, round2
from ledgerflow.functions.scoring import threshold_flag


def active_budget(users: DataFrame, budgets: DataFrame, as_of: dt.date) -> DataFrame:
    """Each user's budget in force on ``as_of``: active, range holding the day, largest id wins."""
    day = dates.day_literal(as_of)
    candidates = budgets.filter(F.col("is_active") & (F.col("start_date") <= day) & (F.col("end_date") >= day))
    chosen = candidates.groupBy("user_id").agg(
        F.max_by(F.struct("id", "amount", "period", "start_date", "end_date"), F.col("id")).alias("_b"))
    return users.select(F.col("id").alias("user_id")).join(chosen, "user_id", "left").select(
        "user_id", F.col("_b.id").alias("budget_id"), F.col("_b.amount").alias("amount"),
        F.col("_b.period").alias("period"), F.col("_b.start_date").alias("start_date"),
        F.col("_b.end_date").alias("end_date"))


def budgets_in_force(budgets: DataFrame, as_of: dt.date) -> DataFrame:
    """(user_id, budget) for users with a budget in force on ``as_of``."""
    day = dates.day_literal(as_of)
    return (budgets.filter(F.col("is_active") & (F.col("start_date") <= day) & (F.col("end_date") >= day))
            .groupBy("user_id").agg(F.max_by("amount", "id").alias("budget")))


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Per user: n, total, first and last date, span_days, active_days.

    A user's days are few, so they are collected; a distinct count would deal all of them by user and day first, and then
    again by user.
    """
    agg = ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("total"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.size(F.collect_set(F.to_date("date"))).cast("long").alias("active_days"))
    return agg.withColumn("span_days", dates.elapsed_days(F.col("first_date"), F.col("last_date")))


def _depletion_days(remaining: F.Column, rate: F.Column) -> F.Column:
    return (F.when(remaining <= 0, F.lit(0))
            .when(rate > 0, F.floor(F.try_divide(remaining, rate)))).cast("long")


def linear_depletion(summary: DataFrame, budgets: DataFrame) -> DataFrame:
    s = summary.join(budgets, "user_id")
    rate = F.col("total") / F.col("active_days")
    remaining = F.col("budget") - F.col("total")
    return s.select("user_id", "total", rate.alias("rate"), remaining.alias("remaining"),
                    _depletion_days(remaining, rate).alias("depletion_days"), "budget")


def depletion_curve(linear: DataFrame, horizon: int = 14) -> DataFrame:
    live = linear.filter(F.col("remaining") > 0)
    days = live.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day"))
    cum = F.col("total") + F.col("rate") * F.col("day")
    return days.select("user_id", F.col("day").cast("int").alias("day"), cum.alias("predicted_cumulative"),
                       F.greatest(F.lit(0.0), F.col("budget") - cum).alias("remaining_budget"))


def budget_status(summary: DataFrame, budgets: DataFrame) -> DataFrame:
    s = summary.join(budgets, "user_id")
    remaining = F.col("budget") - F.col("total")
    rate = F.col("total") / F.col("active_days")
    status = (F.when(remaining > 0.3 * F.col("budget"), "healthy").when(remaining > 0, "warning")
              .otherwise("exceeded"))
    return s.select("user_id", "budget", F.col("total").alias("spent"), remaining.alias("remaining"),
                    (F.lit(100.0) * F.col("total") / F.col("budget")).alias("percent_used"),
                    (F.col("total") / F.greatest(F.col("span_days"), F.lit(1))).alias("daily_average"),
                    _depletion_days(remaining, rate).alias("depletion_days"), status.alias("status"))


def budget_health(summary: DataFrame, budgets: DataFrame, days_remaining: int = 30) -> DataFrame:
    s = summary.join(budgets, "user_id")
    ratio = F.col("total") / F.col("budget")
    pace = F.col("total") / F.col("active_days") * days_remaining
    return s.select("user_id", ratio.alias("ratio"), pace.alias("pace"),
                    health_label(ratio, pace, F.col("budget") - F.col("total")).alias("label"))


def health_label(ratio: F.Column, pace: F.Column, remaining: F.Column) -> F.Column:
    return (F.when(ratio > 0.9, "critical").when(ratio > 0.8, "warning").when(pace > remaining, "caution")
            .when(ratio < 0.3, "excellent").when(ratio < 0.6, "good").otherwise("fair"))


def quick_insights(ledger: DataFrame, summary: DataFrame, breakdown: DataFrame,
                   budgets: DataFrame) -> DataFrame:
    flag, _ = threshold_flag(F.col("amount"), F.col("category"), True)
    flagged = ledger.groupBy("user_id").agg(F.count_if(flag).alias("anomaly_count"))
    top = breakdown.filter(F.col("rank") == 1).select("user_id", F.col("category").alias("top_category"))
    s = summary.join(flagged, "user_id").join(top, "user_id").join(budgets, "user_id", "left")
    return s.select(
        "user_id", round2(F.col("total")).alias("total_spent"),
        round2(F.col("total") / F.col("n")).alias("average_expense"), F.col("n").alias("transactions"),
        "top_category", (F.col("span_days") + 1).alias("days_covered"),
        round1(F.lit(100.0) * F.col("total") / F.col("budget")).alias("budget_utilization"),
        round2(F.col("budget") - F.col("total")).alias("remaining_budget"), "anomaly_count",
        round1(F.lit(100.0) * F.col("anomaly_count") / F.col("n")).alias("anomaly_rate"))
