"""Composite reports: one row per ledger with each section as a struct or a bounded array.

Sections are computed by the same operators as the single-purpose jobs and
joined on the ledger key. Arrays hold bounded lists only (categories, weekdays,
hours, the top rows); full row lists stay available from their own jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators import anomaly, budget, insights, stats
from ledgerflow.operators.ordering import ordered_rank

KEY = "user_id"


def nest(df: DataFrame, name: str, order: list[str], key: str = KEY) -> DataFrame:
    """(key, name): the rows of ``df`` per key as an array of structs sorted by ``order``."""
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                                                         F.struct(*cols).alias("_row")))),
                    lambda x: x["_row"]).alias(name))


def pack(df: DataFrame, name: str, key: str = KEY) -> DataFrame:
    return df.select(key, F.struct(*[c for c in df.columns if c != key]).alias(name))


def join_sections(base: DataFrame, sections: list[DataFrame], key: str = KEY) -> DataFrame:
    """The rows of ``base``, one per key, with the columns of all sections, which have at most one row per key.

    The sections are stacked and gathered by key. Joining them would put the sorts and aggregates of all sections into
    the same tasks, which then need the memory for all of them at once.
    """
    columns = [c for s in sections for c in s.columns if c != key]
    rows = base.withColumn("_in_base", F.lit(True))
    for s in sections:
        rows = rows.unionByName(s.where(F.col(key).isNotNull()), allowMissingColumns=True)
    kept = [c for c in base.columns if c != key]
    return rows.groupBy(key).agg(*[F.first(c, ignorenulls=True).alias(c) for c in ["_in_base", *kept, *columns]]) \
        .where("_in_base").drop("_in_base")


def ledger_analysis(ledger: DataFrame, models_available: int = 0, top: int = 10) -> DataFrame:
    """Profile, category statistics, anomalies, daily/weekly/monthly statistics, weekday patterns,
    trend, burn rate and recommendations of each ledger (``ledger`` needs ``position``)."""
    daily = stats.daily_totals(ledger)
    listed = anomaly.list_anomalies(ledger)
    cat = stats.category_stats(ledger)
    trend = stats.spending_trend(daily)
    weekend = stats.weekend_vs_weekday(ledger)
    consistency = stats.spending_consistency(daily)
    summary = budget.ledger_summary(ledger)
    burn = summary.join(consistency.select(KEY, F.col("label").alias("consistency")), KEY) \
        .join(listed.groupBy(KEY).agg(F.count(F.lit(1)).alias("_a")), KEY, "left").select(
        KEY, (F.col("total") / F.col("active_days")).alias("daily_burn_rate"),
        (F.col("total") / F.col("active_days") * 7).alias("weekly_projection"),
        (F.col("total") / F.col("active_days") * 30).alias("monthly_projection"), "consistency",
        (F.lit(100.0) * F.coalesce(F.col("_a"), F.lit(0)) / F.col("n")).alias("anomaly_rate"))
    n_rows = summary.select(KEY, "n")
    recs = insights.spending_recommendations(n_rows, listed, cat, trend, weekend, models_available)
    w = Window.partitionBy(KEY).orderBy(F.desc("confidence"), F.asc("position"))
    top_anoms = listed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top).drop("_r")
    sections = [
        pack(stats.dataset_profile(ledger), "profile"),
        nest(cat, "categories", ["category"]),
        listed.groupBy(KEY).agg(F.count(F.lit(1)).alias("anomaly_count")),
        nest(top_anoms, "top_anomalies", ["position"]),
        pack(stats.daily_stats(daily), "daily"),
        stats.weekly_average(ledger).select(KEY, "weekly_average"),
        stats.monthly_average(ledger).select(KEY, "monthly_average"),
        nest(stats.weekday_totals(ledger), "weekdays", ["day_name"]),
        pack(weekend, "weekend_vs_weekday"),
        pack(trend, "trend"),
        pack(burn, "burn_rate"),
        nest(recs, "recommendations", ["rank"]),
    ]
    base = ledger.select(KEY).distinct()
    return join_sections(base, sections).withColumn("models_available", F.lit(models_available)) \
        .withColumn("anomaly_count", F.coalesce("anomaly_count", F.lit(0)))


def dashboard_summary(ledger: DataFrame, budgets: DataFrame, depletion: DataFrame) -> DataFrame:
    """Budget overview with depletion days, category breakdown, last week's activity, top anomalies,
    top category, mean and count per user."""
    summary = budget.ledger_summary(ledger)
    overview = summary.join(budgets, KEY, "left").join(depletion.select(KEY, "depletion_days"), KEY, "left") \
        .select(KEY, "budget", F.col("total").alias("spent"), (F.col("budget") - F.col("total")).alias("remaining"),
                (F.lit(100.0) * F.col("total") / F.col("budget")).alias("percent_used"), "depletion_days")
    breakdown = stats.category_breakdown(ledger)
    top = anomaly.top_anomalies(ledger)
    sections = [
        pack(overview, "budget_overview"),
        nest(breakdown, "categories", ["rank"]),
        pack(stats.recent_activity(ledger), "recent_activity"),
        nest(top.drop("flagged_count", "high_confidence_count"), "top_anomalies", ["rank"]).join(
            top.where("rank = 1").select(KEY, "flagged_count"), KEY),
        breakdown.filter(F.col("rank") == 1).select(KEY, F.col("category").alias("top_category")),
        summary.select(KEY, (F.col("total") / F.col("n")).alias("mean"), F.col("n").alias("count")),
    ]
    return join_sections(summary.select(KEY), sections) \
        .withColumn("flagged_count", F.coalesce("flagged_count", F.lit(0)))


def spending_patterns(records: DataFrame, key: str = "request_id") -> DataFrame:
    """Weekday and hourly patterns, category share statuses, trend, daily extremes and a status
    summary for each request's own records (kept records of ``drop_incomplete_rows``)."""
    ledger = records.withColumnRenamed(key, KEY)
    daily = stats.daily_totals(ledger)
    shares = stats.category_share_status(ledger)
    sections = [
        nest(stats.weekday_patterns(ledger), "weekday_patterns", ["weekday"]),
        nest(stats.hourly_patterns(ledger), "hourly_patterns", ["hour"]),
        nest(shares, "category_status", ["category"]),
        stats.trend_direction(ledger).select(KEY, F.col("label").alias("trend")),
        pack(stats.daily_stats(daily).select(KEY, "highest_day", "highest_total", "lowest_day", "lowest_total",
                                             F.col("stddev").alias("daily_deviation")), "daily_extremes"),
        pack(stats.share_status_summary(ledger, shares), "summary"),
    ]
    return join_sections(ledger.select(KEY).distinct(), sections).withColumnRenamed(KEY, key)


def upload_ledger(cleaned: DataFrame, key: str = "upload_id") -> DataFrame:
    """The cleaned rows of each upload as a ledger of its own, in order of date and line."""
    ledger = cleaned.select(F.col(key).alias(KEY), F.col("line_no").cast("long").alias("row_id"), "date", "amount",
                            "description", "category", "is_outlier")
    return ordered_rank(ledger, [KEY], ["date", "row_id"], rank_col="position")


def ingest_report(quality: DataFrame, cleaned: DataFrame, suggestions: DataFrame, key: str = "upload_id") -> DataFrame:
    """Per upload: shapes before and after cleaning, category counts, quality report, suggestions and the
    full analysis of its cleaned rows."""
    ledger = upload_ledger(cleaned, key)
    analysis = ledger_analysis(ledger)
    counts = nest(stats.category_counts(ledger), "category_counts", ["category"])
    out = quality.select(key, F.struct("rows_before", "columns_before").alias("shape_before"),
                         F.struct("rows_after", F.lit(7).alias("columns_after")).alias("shape_after"),
                         F.struct(*[c for c in quality.columns if c not in (key, "rows_before", "columns_before")])
                         .alias("quality"))
    sugg = nest(suggestions.withColumnRenamed(key, KEY), "suggestions", ["rule"]).withColumnRenamed(KEY, key)
    return out.join(counts.withColumnRenamed(KEY, key), key, "left").join(sugg, key, "left") \
        .join(analysis.withColumnRenamed(KEY, key).select(key, F.struct(*[c for c in analysis.columns if c != KEY])
                                                           .alias("analysis")), key, "left")
