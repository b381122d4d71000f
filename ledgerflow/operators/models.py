"""Per-user forecasting models: depletion of the budget and category spend.

Training data are daily aggregates (a few hundred rows per user at most), so
every fit is one grouped aggregate plus a batched solve; see ``regression``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.functions.numeric import exact_sum
from ledgerflow.operators import allocation, cleaning
from ledgerflow.operators.regression import fit_linear
from ledgerflow.operators.stats import daily_totals

DEPLETION_FEATURES = ["days_since_start", "weekday", "day_of_month", "month", "recent_avg"]


def depletion_features(daily: DataFrame, window: int = 7) -> DataFrame:
    """Per user and active day: day index from the first day (1-based, gaps counted), calendar parts,
    mean of this and up to ``window - 1`` previous active days, the day's total and the running total."""
    w = Window.partitionBy("user_id").orderBy("day")
    first = F.min("day").over(Window.partitionBy("user_id"))
    exact = F.col("total").cast("decimal(24,6)")
    return daily.select(
        "user_id", "day", (F.datediff("day", first) + 1).cast("int").alias("days_since_start"),
        dates.weekday(F.col("day")).cast("int").alias("weekday"), F.dayofmonth("day").alias("day_of_month"),
        F.month("day").alias("month"),
        (F.sum(exact).over(w.rowsBetween(-(window - 1), 0)).cast("double")
         / F.count(F.lit(1)).over(w.rowsBetween(-(window - 1), 0))).alias("recent_avg"),
        F.col("total").alias("daily_total"),
        F.sum(exact).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("cumulative"))


def train_depletion_model(features: DataFrame, alpha: float = 1.0, min_days: int = 7) -> DataFrame:
    fit = fit_linear(features, ["user_id"], DEPLETION_FEATURES, "cumulative", alpha, min_rows=min_days)
    return fit.select("user_id", "intercept", "w_days_since_start", "w_weekday", "w_day_of_month", "w_month",
                      "w_recent_avg", "rmse", F.col("rows").alias("days")) \
        .withColumnRenamed("w_days_since_start", "w_days")


def model_depletion(ledger: DataFrame, budgets: DataFrame, coefficients: DataFrame, linear: DataFrame,
                    horizon: int = 30, curve_days: int = 14, recent_rows: int = 7) -> DataFrame:
    """Days until cumulative spend reaches the budget, by each user's model (or the linear rule)."""
    summary = ledger.groupBy("user_id").agg(exact_sum(F.col("amount")).alias("total"),
                                            F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    w = Window.partitionBy("user_id").orderBy(F.desc("date"), F.desc("row_id"))
    recent = ledger.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= recent_rows) \
        .groupBy("user_id").agg(F.avg("amount").alias("recent"))
    s = summary.join(budgets, "user_id").join(recent, "user_id").join(coefficients, "user_id", "left") \
        .join(linear.select("user_id", F.col("depletion_days").alias("_linear_days")), "user_id", "left")
    spent = F.col("total") >= F.col("budget")
    has_model = F.col("intercept").isNotNull()
    modelled = s.filter(~spent & has_model)
    c = dates.elapsed_days(F.col("first_date"), F.col("last_date")) + 1
    steps = modelled.select("*", c.alias("_c"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_i"))
    t = F.col("_c") + F.col("_i")
    day = F.date_add(F.to_date("first_date"), (t - 1).cast("int"))
    pred = (F.col("intercept") + F.col("w_days") * t + F.col("w_weekday") * dates.weekday(day)
            + F.col("w_day_of_month") * F.dayofmonth(day) + F.col("w_month") * F.month(day)
            + F.col("w_recent_avg") * F.col("recent"))
    steps = steps.withColumn("_p", pred)
    curves = steps.groupBy("user_id").agg(
        F.min(F.when(F.col("_p") >= F.col("budget"), F.col("_i"))).cast("long").alias("_model_days"),
        F.sort_array(F.collect_list(F.when(F.col("_i") <= curve_days, F.struct("_i", "_p")))).alias("_pts"))
    out = s.join(curves, "user_id", "left")
    empty = F.array().cast("array<double>")
    return out.select(
        "user_id",
        F.when(spent, "spent").when(has_model, "model").otherwise("linear").alias("method"),
        F.when(spent, F.lit(0).cast("long")).when(has_model, F.col("_model_days"))
        .otherwise(F.col("_linear_days")).alias("depletion_days"),
        F.when(spent | ~has_model, empty).otherwise(F.transform("_pts", lambda x: x["_p"])).alias("curve"))


def by_category(ledger: DataFrame) -> DataFrame:
    """A large ledger with each user's category brought together, in tasks of about ``cleaning.TASK_ROWS`` rows.

    All that is worked out per user and category then moves no rows again. Without it, Spark would size tasks by compressed
    bytes, and repetitive rows compress so well that one task would get far too many.
    """
    tasks = ledger.count() // cleaning.TASK_ROWS
    return ledger.repartition(tasks, "user_id", "category") if tasks > ledger.sparkSession.sparkContext.defaultParallelism else ledger


def category_points(ledger: DataFrame) -> DataFrame:
    """Per user and category: amounts summed by (whole days since the category's first date, weekday)."""
    ledger = by_category(ledger.select("user_id", "category", "date", "amount"))
    firsts = ledger.groupBy("user_id", "category").agg(F.min("date").alias("_first"))
    rows = ledger.join(firsts, ["user_id", "category"]).select(
                         "user_id", "category", "amount",
                         dates.elapsed_days(F.col("_first"), F.col("date")).cast("double").alias("day_num"),
                         dates.weekday(F.col("date")).cast("double").alias("weekday"))
    return rows.groupBy("user_id", "category", "day_num", "weekday").agg(
        exact_sum(F.col("amount")).alias("amount"), F.count(F.lit(1)).alias("_rows"))


def train_category_regressors(ledger: DataFrame, min_rows: int = 10, min_points: int = 5) -> DataFrame:
    fit = fit_linear(category_points(ledger), ["user_id", "category"], ["day_num", "weekday"], "amount", alpha=0.0,
                     min_rows=min_points, enough=F.sum("_rows") >= min_rows)
    return fit.select("user_id", "category", "intercept", F.col("w_day_num").alias("w_day"), "w_weekday", "rmse",
                      F.col("rows").alias("points"))


def model_category_spend(ledger: DataFrame, regressors: DataFrame, days_remaining: int = 30) -> DataFrame:
    ledger = by_category(ledger.select("user_id", "category", "date", "amount"))
    span = ledger.groupBy("user_id", "category").agg(
        (dates.elapsed_days(F.min("date"), F.max("date")) + 1).alias("_L"))
    trend = allocation.trend_category_spend(ledger, days_remaining)
    j = span.join(regressors, ["user_id", "category"], "left").join(trend, ["user_id", "category"])
    def step(acc, i):
        return acc + F.greatest(F.lit(0.0), F.col("intercept") + F.col("w_day") * (F.col("_L") + i)
                                + F.col("w_weekday") * F.pmod(F.col("_L") + i, F.lit(7)))
    summed = F.aggregate(F.sequence(F.lit(1), F.lit(days_remaining)), F.lit(0.0), step)
    has = F.col("intercept").isNotNull()
    return j.select("user_id", "category", F.when(has, summed).otherwise(F.col("predicted")).alias("predicted"),
                    F.when(has, "regressor").otherwise("trend").alias("method"))


ALLOCATION_FEATURES = ["mean", "stddev", "n", "mode_weekday"]


def train_allocation_model(features: DataFrame, alpha: float = 0.5, min_categories: int = 3) -> DataFrame:
    rows = features.filter(F.col("stddev").isNotNull()).select(
        "user_id", "share", *[F.col(f).cast("double").alias(f) for f in ALLOCATION_FEATURES])
    fit = fit_linear(rows, ["user_id"], ALLOCATION_FEATURES, "share", alpha, min_rows=min_categories)
    return fit.select("user_id", "intercept", "w_mean", "w_stddev", "w_n", F.col("w_mode_weekday").alias("w_mode"),
                      "rmse", F.col("rows").alias("categories"))
