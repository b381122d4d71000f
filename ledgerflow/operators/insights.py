"""Recommendations drawn from a ledger's statistics, in a fixed rule order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import round2

# Recommendation rules in the order they are considered: (number, type, priority).
RULES = [
    (1, "anomaly_alert", "high"),
    (2, "category_dominance", "medium"),
    (3, "high_variance", "medium"),
    (4, "increasing_trend", "high"),
    (5, "weekend_spending", "low"),
    (6, "ml_enhancement", "low"),
    (7, "data_rich", "low"),
]


def spending_recommendations(n_rows: DataFrame, anomalies: DataFrame, category_stats: DataFrame,
                             trend: DataFrame, weekend: DataFrame, models_available: int = 0,
                             limit: int = 5) -> DataFrame:
    """Up to ``limit`` recommendations per user, the first candidates in rule order.

    ``n_rows`` holds (user_id, n); ``anomalies`` the listed anomaly rows;
    ``category_stats`` the rounded per-category statistics; ``trend`` and
    ``weekend`` their labels.
    """
    meta = {t: (num, pri) for num, t, pri in RULES}

    def cand(df, kind, category=None):
        num, pri = meta[kind]
        return df.select("user_id", F.lit(num).alias("_rule"),
                         (category if category is not None else F.lit(None).cast("string")).alias("category"),
                         F.lit(kind).alias("type"), F.lit(pri).alias("priority"))

    flagged = anomalies.groupBy("user_id").agg(F.count(F.lit(1)).alias("_a"))
    c1 = n_rows.join(flagged, "user_id").filter(F.col("_a") > 0.1 * F.col("n"))
    top = category_stats.groupBy("user_id").agg(
        F.min_by(F.struct("category", "percent"), F.struct(-F.col("total"), F.col("category"))).alias("_top"))
    c2 = top.filter(F.col("_top.percent") > 40)
    c3 = category_stats.filter((F.col("stddev") > 0.8 * F.col("mean")) & (F.col("n") > 3))
    c4 = trend.filter(F.col("label") == "increasing")
    c5 = weekend.filter(F.col("label") == "higher_on_weekends")
    parts = [cand(c1, "anomaly_alert"), cand(c2, "category_dominance", F.col("_top.category")),
             cand(c3, "high_variance", F.col("category")), cand(c4, "increasing_trend"),
             cand(c5, "weekend_spending")]
    if models_available < 4:
        parts.append(cand(n_rows, "ml_enhancement"))
    parts.append(cand(n_rows.filter(F.col("n") > 100), "data_rich"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("user_id").orderBy("_rule", F.asc_nulls_first("category"))
    ranked = out.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "type", "priority", "category")


def burn_rate(summary: DataFrame, consistency: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Spend per active day with weekly and monthly projections, the consistency label and the
    percentage of rows listed as anomalies (figures rounded half-up to 2 places)."""
    listed = anomalies.groupBy("user_id").agg(F.count(F.lit(1)).alias("_a"))
    j = summary.join(consistency.select("user_id", F.col("label").alias("consistency")), "user_id") \
        .join(listed, "user_id", "left")
    rate = F.col("total") / F.col("active_days")
    return j.select("user_id", round2(rate).alias("daily_burn_rate"), round2(rate * 7).alias("weekly_projection"),
                    round2(rate * 30).alias("monthly_projection"), "consistency",
                    round2(F.lit(100.0) * F.coalesce(F.col("_a"), F.lit(0)) / F.col("n")).alias("anomaly_rate"))
