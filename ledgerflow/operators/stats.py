"""Per-user spending statistics over the ledger.

Row-level work is reduced first to a (user, day) aggregate -- a few hundred
rows per user whatever the ledger size -- and coarser grains (week, month,
weekday, trend) are derived from it, so a heavy user costs no more than its
number of active days after the first map-side combine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import dates, rules
from ledgerflow.functions.numeric import exact_mean, exact_sum, round1, round2
from ledgerflow.operators.cleaning import exact_quantiles

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Spend and row count per user and calendar day with spending."""
    return (ledger.groupBy("user_id", F.to_date("date").alias("day"))
            .agg(exact_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("n")))


def _daily_exact(ledger: DataFrame) -> DataFrame:
    """Daily totals kept as exact decimals, for sign tests that must not see rounding noise."""
    return (ledger.groupBy("user_id", F.to_date("date").alias("day"))
            .agg(F.sum(F.col("amount").cast("decimal(24,6)")).alias("total_dec")))


def dataset_profile(ledger: DataFrame) -> DataFrame:
    per_user = ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        exact_sum(F.col("amount")).alias("total"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        F.count_distinct(F.to_date("date")).alias("active_days"),
    )
    medians = exact_quantiles(ledger, {"median": 0.5})
    span = dates.elapsed_days(F.col("first_date"), F.col("last_date"))
    return per_user.join(medians, "user_id").select(
        "user_id", "n", "first_date", "last_date", span.alias("span_days"), (span + 1).alias("days_covered"),
        "total", (F.col("total") / F.col("n")).alias("mean"), "median", "min_amount", "max_amount",
        "active_days", (F.col("total") / F.col("active_days")).alias("daily_average"))


def category_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n"))


def _category_aggregate(ledger: DataFrame) -> DataFrame:
    agg = ledger.groupBy("user_id", "category").agg(
        exact_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("n"),
        F.stddev_samp("amount").alias("_sd"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))
    user_total = F.sum(F.col("total").cast("decimal(24,6)")).over(Window.partitionBy("user_id")).cast("double")
    return agg.withColumn("mean", F.col("total") / F.col("n")) \
        .withColumn("percent", F.lit(100.0) * F.col("total") / user_total)


def category_stats(ledger: DataFrame) -> DataFrame:
    agg = _category_aggregate(ledger)
    return agg.select("user_id", "category", round2(F.col("total")).alias("total"),
                      round2(F.col("mean")).alias("mean"), "n",
                      round2(F.coalesce(F.col("_sd"), F.lit(0.0))).alias("stddev"),
                      round2(F.col("min_amount")).alias("min_amount"),
                      round2(F.col("max_amount")).alias("max_amount"),
                      round1(F.col("percent")).alias("percent"))


def category_breakdown(ledger: DataFrame) -> DataFrame:
    agg = _category_aggregate(ledger)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("total"), F.asc("category")))
    return agg.select("user_id", "category", "total", "n", "percent", rank.cast("int").alias("rank"))


def category_share_status(ledger: DataFrame, limits: dict | None = None,
                          default_limit: float = rules.DEFAULT_SHARE_LIMIT) -> DataFrame:
    limits = limits or rules.SHARE_LIMITS
    limit_map = F.create_map(*[x for k, v in limits.items() for x in (F.lit(k), F.lit(float(v)))])
    agg = _category_aggregate(ledger)
    limit = F.coalesce(F.try_element_at(limit_map, F.col("category")), F.lit(float(default_limit)))
    out = agg.withColumn("limit", limit)
    status = (F.when(F.col("percent") <= F.col("limit"), "good")
              .when(F.col("percent") <= 1.5 * F.col("limit"), "warning").otherwise("alert"))
    action = (F.when(F.col("percent") <= F.col("limit"), "maintain")
              .when(F.col("percent") <= 1.5 * F.col("limit"), "monitor").otherwise("reduce"))
    return out.select("user_id", "category", "total", "mean", "n",
                      F.coalesce(F.col("_sd"), F.lit(0.0)).alias("stddev"), "percent", "limit",
                      status.alias("status"), action.alias("action"))


def share_status_summary(ledger: DataFrame, shares: DataFrame | None = None) -> DataFrame:
    shares = shares if shares is not None else category_share_status(ledger)

    def names(status):
        return F.array_join(F.sort_array(F.collect_list(F.when(F.col("status") == status, F.col("category")))), ", ")

    per_status = shares.groupBy("user_id").agg(
        F.count_if(F.col("status") == "alert").alias("alert_count"),
        F.count_if(F.col("status") == "warning").alias("warning_count"),
        F.count_if(F.col("status") == "good").alias("good_count"),
        names("alert").alias("alert_categories"), names("warning").alias("warning_categories"),
        names("good").alias("good_categories"))
    per_user = ledger.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("total"),
        F.to_date(F.min("date")).alias("first_day"), F.to_date(F.max("date")).alias("last_day"))
    return per_status.join(per_user, "user_id")


def daily_stats(daily: DataFrame) -> DataFrame:
    """Statistics of daily totals; a user's days are bounded by the calendar, so exact medians are cheap."""
    return daily.groupBy("user_id").agg(
        exact_mean(F.col("total")).alias("mean"), F.median("total").alias("median"),
        F.coalesce(F.stddev_samp("total"), F.lit(0.0)).alias("stddev"),
        F.min_by("day", F.struct(-F.col("total"), F.col("day"))).alias("highest_day"),
        F.max("total").alias("highest_total"),
        F.min_by("day", F.struct(F.col("total"), F.col("day"))).alias("lowest_day"),
        F.min("total").alias("lowest_total"))


def weekly_average(ledger: DataFrame, by_year: bool = False) -> DataFrame:
    """Mean of the sums per ISO week number; weeks of different years share a group unless ``by_year``."""
    keys = [F.weekofyear("date").alias("_wk")] + ([F.year("date").alias("_yr")] if by_year else [])
    sums = ledger.groupBy("user_id", *keys).agg(exact_sum(F.col("amount")).alias("_s"))
    return sums.groupBy("user_id").agg(exact_mean(F.col("_s")).alias("weekly_average"), F.count(F.lit(1)).alias("weeks"))


def monthly_average(ledger: DataFrame, by_year: bool = False) -> DataFrame:
    keys = [F.month("date").alias("_m")] + ([F.year("date").alias("_yr")] if by_year else [])
    sums = ledger.groupBy("user_id", *keys).agg(exact_sum(F.col("amount")).alias("_s"))
    return sums.groupBy("user_id").agg(exact_mean(F.col("_s")).alias("monthly_average"),
                                       F.count(F.lit(1)).alias("months"))


def weekday_patterns(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("user_id", dates.weekday(F.col("date")).alias("weekday"))
            .agg(exact_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("n"))
            .select("user_id", F.col("weekday").cast("int").alias("weekday"),
                    F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.col("weekday") + 1).alias("day_name"),
                    "total", (F.col("total") / F.col("n")).alias("mean"), "n"))


def weekday_totals(ledger: DataFrame) -> DataFrame:
    """All seven weekdays per user, zero-filled; highest and lowest among observed weekdays."""
    observed = (ledger.groupBy("user_id", dates.day_name(F.col("date")).alias("day_name"))
                .agg(exact_sum(F.col("amount")).alias("_sum")))
    grid = ledger.select("user_id").distinct().select(
        "user_id", F.explode(F.array(*[F.lit(d) for d in DAY_NAMES])).alias("day_name"))
    full = grid.join(observed, ["user_id", "day_name"], "left") \
        .withColumn("total", round2(F.coalesce(F.col("_sum"), F.lit(0.0))))
    seen = F.col("_sum").isNotNull()
    w = Window.partitionBy("user_id")
    hi = F.min_by(F.when(seen, F.col("day_name")), F.when(seen, F.struct(-F.col("total"), F.col("day_name")))).over(w)
    lo = F.min_by(F.when(seen, F.col("day_name")), F.when(seen, F.struct(F.col("total"), F.col("day_name")))).over(w)
    return full.select("user_id", "day_name", "total",
                       (seen & (F.col("day_name") == hi)).alias("is_highest"),
                       (seen & (F.col("day_name") == lo)).alias("is_lowest"))


def weekend_vs_weekday(ledger: DataFrame, ratio: float = 1.2) -> DataFrame:
    weekend = dates.is_weekend(F.col("date"))
    agg = ledger.groupBy("user_id").agg(
        exact_mean(F.when(weekend, F.col("amount"))).alias("weekend_mean"),
        exact_mean(F.when(~weekend, F.col("amount"))).alias("weekday_mean"))
    label = (F.when(F.col("weekend_mean").isNull() | F.col("weekday_mean").isNull(), "insufficient_data")
             .when(F.col("weekend_mean") > ratio * F.col("weekday_mean"), "higher_on_weekends")
             .when(F.col("weekday_mean") > ratio * F.col("weekend_mean"), "higher_on_weekdays")
             .otherwise("similar"))
    return agg.withColumn("label", label)


def hourly_patterns(ledger: DataFrame) -> DataFrame:
    return (ledger.groupBy("user_id", F.hour("date").cast("int").alias("hour"))
            .agg(exact_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("n")))


def _indexed_days(daily: DataFrame) -> DataFrame:
    """Daily rows numbered 0, 1, 2... per user by day (gaps ignored)."""
    return daily.withColumn("_x", (F.row_number().over(Window.partitionBy("user_id").orderBy("day")) - 1)
                            .cast("double"))


def spending_trend(daily: DataFrame, tolerance: float = 0.05) -> DataFrame:
    agg = _indexed_days(daily).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days"), F.regr_slope("total", "_x").alias("_slope"),
        exact_mean(F.col("total")).alias("_m"))
    slope = F.when(F.col("days") >= 3, F.col("_slope"))
    label = (F.when(F.col("days") < 3, "insufficient_data")
             .when(F.col("_slope") > tolerance * F.col("_m"), "increasing")
             .when(F.col("_slope") < -tolerance * F.col("_m"), "decreasing").otherwise("stable"))
    return agg.select("user_id", "days", slope.alias("slope"), label.alias("label"))


def trend_direction(ledger: DataFrame) -> DataFrame:
    """Sign of the least-squares slope of daily totals, decided in exact decimal arithmetic.

    With x = 0..k-1 the slope has the sign of sum((2x - (k - 1)) * y), an
    integer-weighted sum of exact decimal totals.
    """
    daily = _daily_exact(ledger)
    w = Window.partitionBy("user_id")
    x = (F.row_number().over(w.orderBy("day")) - 1)
    k = F.count(F.lit(1)).over(w)
    terms = daily.withColumn("_t", (2 * x - (k - 1)).cast("decimal(20,0)") * F.col("total_dec"))
    agg = terms.groupBy("user_id").agg(F.count(F.lit(1)).alias("days"), F.sum("_t").alias("_num"))
    label = (F.when(F.col("days") < 2, "insufficient_data").when(F.col("_num") > 0, "increasing")
             .when(F.col("_num") < 0, "decreasing").otherwise("stable"))
    return agg.select("user_id", "days", label.alias("label"))


def spending_consistency(daily: DataFrame) -> DataFrame:
    agg = daily.groupBy("user_id").agg(F.count(F.lit(1)).alias("days"),
                                       F.try_divide(F.stddev_samp("total"), exact_mean(F.col("total"))).alias("_cv"))
    cv = F.when(F.col("days") >= 3, F.col("_cv"))
    label = (F.when(F.col("days") < 3, "insufficient_data").when(F.col("_cv") < 0.3, "very_consistent")
             .when(F.col("_cv") < 0.6, "moderately_consistent").when(F.col("_cv") < 1, "variable")
             .otherwise("highly_variable"))
    return agg.select("user_id", "days", cv.alias("cv"), label.alias("label"))


def recent_activity(ledger: DataFrame, days: int = 7) -> DataFrame:
    """Rows strictly after each user's latest date minus ``days`` days.

    The latest date is a per-user aggregate joined back, not a row window, so a
    heavy user is not gathered into one task.
    """
    latest = ledger.groupBy("user_id").agg(F.max("date").alias("_latest"))
    recent = ledger.join(latest, "user_id").filter(
        F.col("date") > F.col("_latest") - F.make_dt_interval(F.lit(days)))
    agg = recent.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("total"))
    return latest.select("user_id").join(agg, "user_id", "left").select(
        "user_id", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("total", F.lit(0.0)).alias("total"),
        (F.coalesce("total", F.lit(0.0)) / days).alias("daily_average"))


def calendar_features(ledger: DataFrame) -> DataFrame:
    d = F.col("date")
    return ledger.select(
        "row_id", dates.day_name(d).alias("day_name"), dates.weekday(d).cast("int").alias("weekday"),
        dates.is_weekend(d).alias("is_weekend"), F.dayofmonth(d).alias("day_of_month"),
        F.month(d).alias("month"), dates.month_name(d).alias("month_name"),
        F.weekofyear(d).alias("iso_week"), F.hour(d).alias("hour"))


def _filters(df: DataFrame, category=None, start_date=None, end_date=None, min_amount=None,
             max_amount=None) -> F.Column:
    cond = F.lit(True)
    if category is not None:
        cond &= F.col("category") == F.lit(category)
    if start_date is not None:
        cond &= F.col("date") >= dates.moment(start_date)
    if end_date is not None:
        cond &= F.col("date") <= dates.moment(end_date)
    if min_amount is not None:
        cond &= F.col("amount") >= F.lit(float(min_amount))
    if max_amount is not None:
        cond &= F.col("amount") <= F.lit(float(max_amount))
    return cond


def filtered_totals(ledger: DataFrame, users: DataFrame, **filters) -> DataFrame:
    """Count, total and mean of matching rows for every user, zeros when nothing matches."""
    agg = ledger.filter(_filters(ledger, **filters)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("total"))
    out = users.select(F.col("id").alias("user_id")).join(agg, "user_id", "left")
    return out.select("user_id", F.coalesce("n", F.lit(0)).alias("n"),
                      F.coalesce("total", F.lit(0.0)).alias("total"),
                      F.coalesce(F.col("total") / F.col("n"), F.lit(0.0)).alias("mean"))


def user_expense_stats(ledger: DataFrame, users: DataFrame, start_date: dt.date | None = None,
                       end_date: dt.date | None = None) -> DataFrame:
    """User totals (category null) and per-category figures in one grouping-sets aggregate."""
    cond = F.lit(True)
    if start_date is not None:
        cond &= F.col("date") >= dates.moment(start_date)
    if end_date is not None:
        cond &= F.col("date") < dates.moment(end_date + dt.timedelta(days=1))
    rows = ledger.filter(cond)
    grouped = rows.groupingSets([["user_id"], ["user_id", "category"]], "user_id", "category").agg(
        F.grouping("category").alias("_g"), F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("amount")).alias("total"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    overall = grouped.filter("_g = 1")
    per_cat = grouped.filter("_g = 0")
    base = users.select(F.col("id").alias("user_id")).join(overall.drop("category"), "user_id", "left")
    base = base.select("user_id", F.lit(None).cast("string").alias("category"),
                       F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("total", F.lit(0.0)).alias("total"),
                       F.coalesce(F.col("total") / F.col("n"), F.lit(0.0)).alias("mean"),
                       F.coalesce("min_amount", F.lit(0.0)).alias("min_amount"),
                       F.coalesce("max_amount", F.lit(0.0)).alias("max_amount"), "first_date", "last_date")
    cats = per_cat.select("user_id", "category", "n", "total", (F.col("total") / F.col("n")).alias("mean"),
                          "min_amount", "max_amount", "first_date", "last_date")
    return base.unionByName(cats)


def allocation_features(ledger: DataFrame) -> DataFrame:
    """Per user and category: mean, sample deviation, count, commonest weekday (lowest on ties), share of spend."""
    agg = ledger.groupBy("user_id", "category").agg(
        exact_mean(F.col("amount")).alias("mean"), F.stddev_samp("amount").alias("stddev"), F.count(F.lit(1)).alias("n"),
        F.mode(dates.weekday(F.col("date")), True).cast("int").alias("mode_weekday"),
        exact_sum(F.col("amount")).alias("_total"))
    share = F.col("_total") / F.sum(F.col("_total").cast("decimal(24,6)")).over(Window.partitionBy("user_id")).cast("double")
    return agg.select("user_id", "category", "mean", "stddev", "n", "mode_weekday", share.alias("share"))
