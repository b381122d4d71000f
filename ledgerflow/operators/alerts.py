"""Alert rules, the alert log and its maintenance.

The log is one table with ``acknowledged`` and ``archived`` flags; history is
``archived = true``. Updates return a new snapshot. Alert ids are determined by
user, type, category and the evaluation date, so a rerun of the same night
produces the same ids and appends nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import dates, rules
from ledgerflow.functions.numeric import exact_sum
from ledgerflow.functions.scoring import threshold_flag
from ledgerflow.operators.ordering import ordered_rank

ALERT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("type", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()), T.StructField("data", T.StringType()),
    T.StructField("acknowledged", T.BooleanType()), T.StructField("archived", T.BooleanType()),
])
ALERT_COLUMNS = [f.name for f in ALERT_SCHEMA.fields]


def budget_alerts(summary: DataFrame, budgets: DataFrame, warning: float = rules.BUDGET_WARNING,
                  critical: float = rules.BUDGET_CRITICAL) -> DataFrame:
    """At most one alert per user as spend reaches ``warning``, ``critical`` or all of the budget."""
    s = summary.join(budgets, "user_id").withColumn("_ratio", F.col("total") / F.col("budget"))
    over = F.col("_ratio") >= 1
    severity = (F.when(over, "critical").when(F.col("_ratio") >= critical, "critical")
                .when(F.col("_ratio") >= warning, "warning"))
    return s.filter(F.col("_ratio") >= warning).select(
        "user_id", severity.alias("severity"), F.col("total").alias("spent"), "budget",
        (F.lit(100.0) * F.col("_ratio")).alias("percentage"),
        F.when(over, F.col("total") - F.col("budget")).alias("overspend"),
        F.when(~over, F.col("budget") - F.col("total")).alias("remaining"))


def anomaly_alerts(ledger: DataFrame, threshold: float = rules.ANOMALY_THRESHOLD, days: int = 7) -> DataFrame:
    """One warning per user gathering the last week's rows whose amount alone is unusual."""
    latest = ledger.groupBy("user_id").agg(F.max("date").alias("_latest"))
    flag, conf = threshold_flag(F.col("amount"), None, False)
    recent = (ledger.join(latest, "user_id")
              .filter((F.col("date") > F.col("_latest") - F.make_dt_interval(F.lit(days)))
                      & flag & (conf >= threshold)))
    agg = recent.groupBy("user_id").agg(F.count(F.lit(1)).alias("count"),
                                        exact_sum(F.col("amount")).alias("total_amount"),
                                        F.sort_array(F.collect_list("row_id")).alias("row_ids"))
    return agg.select("user_id", F.lit("warning").alias("severity"), "count", "total_amount",
                      (F.col("count") == 1).alias("single"), "row_ids")


def latest_category_limits(limits: DataFrame) -> DataFrame:
    """Per user and category string: the latest limit (ties: the larger), dropped when not positive."""
    chosen = limits.groupBy("user_id", "category").agg(
        F.max_by("limit_amount", F.struct("updated_at", "limit_amount")).alias("limit_amount"))
    return chosen.filter(F.col("limit_amount") > 0)


def category_alerts(ledger: DataFrame, limits: DataFrame, threshold: float = rules.CATEGORY_THRESHOLD) -> DataFrame:
    spend = ledger.groupBy("user_id", "category").agg(exact_sum(F.col("amount")).alias("spent"))
    s = spend.join(latest_category_limits(limits), ["user_id", "category"]) \
        .withColumn("_ratio", F.col("spent") / F.col("limit_amount"))
    over = F.col("_ratio") >= 1
    return s.filter(F.col("_ratio") >= threshold).select(
        "user_id", "category", F.when(over, "critical").otherwise("warning").alias("severity"), "spent",
        "limit_amount", (F.lit(100.0) * F.col("_ratio")).alias("percentage"),
        F.when(over, F.col("spent") - F.col("limit_amount")).alias("overspend"),
        F.when(~over, F.col("limit_amount") - F.col("spent")).alias("remaining"))


def daily_summary_alerts(ledger: DataFrame, summary: DataFrame, budgets: DataFrame, day: dt.date,
                         high: float = 1.5, light: float = 0.5) -> DataFrame:
    """Per user who spent on ``day``: that day's spend against their average per covered day."""
    today = ledger.filter(F.to_date("date") == dates.day_literal(day))
    per_cat = today.groupBy("user_id", "category").agg(exact_sum(F.col("amount")).alias("_cat"),
                                                       F.count(F.lit(1)).alias("_n"))
    per_user = per_cat.groupBy("user_id").agg(
        F.sum("_cat").alias("today_total"), F.sum("_n").alias("today_count"),
        F.min_by(F.struct("category", "_cat"), F.struct(-F.col("_cat"), F.col("category"))).alias("_top"))
    s = per_user.join(summary, "user_id").join(budgets, "user_id", "left")
    avg = F.col("total") / (F.col("span_days") + 1)
    s = s.withColumn("daily_average", avg)
    tone = (F.when(F.col("today_total") > high * F.col("daily_average"), "high")
            .when(F.col("today_total") < light * F.col("daily_average"), "light").otherwise("normal"))
    return s.select(
        "user_id", dates.day_literal(day).alias("day"), "today_total", F.col("today_count").cast("long").alias("today_count"),
        "daily_average", F.col("_top.category").alias("top_category"),
        F.col("_top._cat").alias("top_category_amount"), (F.col("budget") - F.col("total")).alias("remaining"),
        (F.col("today_total") / F.col("daily_average")).alias("comparison"), tone.alias("tone"),
        F.when(tone == "high", "warning").otherwise("info").alias("severity"))


def alert_id(kind: F.Column, user: F.Column, category: F.Column, day: dt.date) -> F.Column:
    """Deterministic id: type, user, category ('-' when none) and the evaluation date."""
    return F.concat_ws(":", kind, user.cast("string"), F.coalesce(category, F.lit("-")),
                       F.lit(day.strftime("%Y%m%d")))


def _money(col: F.Column) -> F.Column:
    return F.format_number(col, 2)


def as_alerts(rule_rows: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Turn rule outputs into alert-log rows with deterministic ids and a JSON payload."""
    day = as_of.date()
    parts = []
    if "budget" in rule_rows:
        b = rule_rows["budget"]
        title = F.when(F.col("overspend").isNotNull(), F.lit("Budget exceeded")).otherwise(
            F.concat(F.lit("Budget "), F.col("severity")))
        msg = F.when(F.col("overspend").isNotNull(),
                     F.concat(F.lit("Spending is over budget by "), _money(F.col("overspend")), F.lit(".")))\
            .otherwise(F.concat(F.format_number(F.col("percentage"), 1), F.lit("% of the budget used; "),
                                _money(F.col("remaining")), F.lit(" left.")))
        parts.append(b.select("user_id", F.lit("budget").alias("type"), F.lit(None).cast("string").alias("category"),
                              "severity", title.alias("title"), msg.alias("message"),
                              F.to_json(F.struct("spent", "budget", "percentage", "overspend", "remaining"))
                              .alias("data")))
    if "anomaly" in rule_rows:
        a = rule_rows["anomaly"]
        msg = F.when(F.col("single"), F.concat(F.lit("One unusual expense of "), _money(F.col("total_amount")),
                                               F.lit(" in the last week.")))\
            .otherwise(F.concat(F.col("count").cast("string"), F.lit(" unusual expenses totalling "),
                                _money(F.col("total_amount")), F.lit(" in the last week.")))
        parts.append(a.select("user_id", F.lit("anomaly").alias("type"), F.lit(None).cast("string").alias("category"),
                              "severity", F.lit("Unusual spending").alias("title"), msg.alias("message"),
                              F.to_json(F.struct("count", "total_amount", "row_ids")).alias("data")))
    if "category" in rule_rows:
        c = rule_rows["category"]
        title = F.concat(F.col("category"), F.when(F.col("overspend").isNotNull(), F.lit(" limit exceeded"))
                         .otherwise(F.lit(" limit warning")))
        msg = F.when(F.col("overspend").isNotNull(),
                     F.concat(F.col("category"), F.lit(" spending is over its limit by "),
                              _money(F.col("overspend")), F.lit(".")))\
            .otherwise(F.concat(F.format_number(F.col("percentage"), 1), F.lit("% of the "), F.col("category"),
                                F.lit(" limit used; "), _money(F.col("remaining")), F.lit(" left.")))
        parts.append(c.select("user_id", F.lit("category").alias("type"), "category", "severity",
                              title.alias("title"), msg.alias("message"),
                              F.to_json(F.struct("category", "spent", "limit_amount", "percentage", "overspend",
                                                 "remaining")).alias("data")))
    if "daily_summary" in rule_rows:
        d = rule_rows["daily_summary"]
        msg = F.concat(F.lit("Spent "), _money(F.col("today_total")), F.lit(" today in "),
                       F.col("today_count").cast("string"), F.lit(" expenses ("), F.col("tone"),
                       F.lit(" day); top category "), F.col("top_category"), F.lit("."))
        parts.append(d.select("user_id", F.lit("daily_summary").alias("type"),
                              F.lit(None).cast("string").alias("category"), "severity",
                              F.lit("Daily spending summary").alias("title"), msg.alias("message"),
                              F.to_json(F.struct("today_total", "today_count", "daily_average", "top_category",
                                                 "top_category_amount", "remaining", "comparison")).alias("data")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        alert_id(F.col("type"), F.col("user_id"), F.col("category"), day).alias("id"),
        "user_id", "type", "category", "severity", "title", "message",
        dates.moment(as_of).alias("timestamp"), "data",
        F.lit(False).alias("acknowledged"), F.lit(False).alias("archived"))


def new_alerts(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Candidates whose id is not yet in the log (a rerun for the same night adds nothing)."""
    return candidates.join(log.select("id").distinct(), "id", "left_anti")


def append_new_alerts(spark, candidates: DataFrame, log_path: str, known: DataFrame | None = None) -> DataFrame:
    """Append to the log at ``log_path`` the candidates it does not hold yet; return them.

    ``known`` replaces the log as the set of existing alerts (for a log kept in layers).

    The new rows are written to their own folder first and then appended, so a
    stop between the two steps leaves the log unchanged and a restart recomputes
    the same rows.
    """
    log = known if known is not None else spark.read.schema(ALERT_SCHEMA).parquet(log_path)
    fresh = new_alerts(candidates, log)
    staged = f"{log_path.rstrip('/')}-staged"
    fresh.write.mode("overwrite").parquet(staged)
    staged_rows = spark.read.parquet(staged)
    staged_rows.select(*ALERT_COLUMNS).write.mode("append").parquet(log_path)
    return staged_rows


def active_alerts(alerts: DataFrame, severity: str | None = None) -> DataFrame:
    live = alerts.distinct().filter(~F.col("archived") & ~F.col("acknowledged"))
    if severity is not None:
        live = live.filter(F.col("severity") == severity)
    ranked = ordered_rank(live, ["user_id"],
                          [F.desc("timestamp"), F.asc("id"), F.asc("message"), F.asc("type"), F.asc("severity"),
                           F.asc("title"), F.asc_nulls_first("data")], rank_col="_r")
    return ranked.select("user_id", (F.col("_r") + 1).cast("int").alias("rank"), "id", "type", "severity", "title",
                         "message", "timestamp")


def acknowledge_alerts(alerts: DataFrame, acks: DataFrame) -> DataFrame:
    """Apply acknowledgements. An ack with an id reaches that id's earliest live alert of the user
    if it is not later than the ack; an ack without an id reaches all the user's live alerts up to it.

    The earliest live timestamp per (user, id) is an aggregate, so no ack is ever
    paired with every alert of its id.
    """
    log = alerts.distinct()
    live = log.filter(~F.col("archived"))
    first_live = live.groupBy("user_id", "id").agg(F.min("timestamp").alias("_first"))
    named = (acks.filter(F.col("alert_id").isNotNull())
             .select("user_id", F.col("alert_id").alias("id"), "acked_at")
             .join(first_live, ["user_id", "id"])
             .filter(F.col("_first") <= F.col("acked_at"))
             .select("user_id", "id", F.col("_first").alias("timestamp"), F.lit(True).alias("_named"))
             .distinct())
    sweeping = (acks.filter(F.col("alert_id").isNull()).groupBy("user_id")
                .agg(F.max("acked_at").alias("_sweep")))
    marked = log.join(named, ["user_id", "id", "timestamp"], "left").join(sweeping, "user_id", "left")
    reached = ~F.col("archived") & (F.coalesce(F.col("_named"), F.lit(False))
                                    | F.coalesce(F.col("timestamp") <= F.col("_sweep"), F.lit(False)))
    acked = F.col("acknowledged") | reached
    return marked.select(*[acked.alias(c) if c == "acknowledged"
                           else (F.col("archived") | acked).alias(c) if c == "archived"
                           else F.col(c) for c in ALERT_COLUMNS])


def expire_alerts(alerts: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    cutoff = dates.moment(as_of) - F.make_dt_interval(F.lit(days))
    return alerts.distinct().withColumn("archived", F.col("archived") | (F.col("timestamp") < cutoff)) \
        .select(*ALERT_COLUMNS)


def alert_summary(alerts: DataFrame, budget_warning: float = rules.BUDGET_WARNING,
                  budget_critical: float = rules.BUDGET_CRITICAL, anomaly_threshold: float = rules.ANOMALY_THRESHOLD,
                  category_threshold: float = rules.CATEGORY_THRESHOLD) -> DataFrame:
    active = ~F.col("archived") & ~F.col("acknowledged")
    d = alerts.distinct()
    counts = [F.count_if(active).alias("total_active")]
    counts += [F.count_if(active & (F.col("severity") == s)).alias(s) for s in ("critical", "warning", "info")]
    counts += [F.count_if(active & (F.col("type") == t)).alias(t)
               for t in ("budget", "anomaly", "category", "daily_summary")]
    counts.append(F.max(F.when(active, F.col("timestamp"))).alias("last_alert_time"))
    return d.groupBy("user_id").agg(*counts).select(
        "*", F.lit(float(budget_warning)).alias("budget_warning"),
        F.lit(float(budget_critical)).alias("budget_critical"),
        F.lit(float(anomaly_threshold)).alias("anomaly_threshold"),
        F.lit(float(category_threshold)).alias("category_threshold"))


def iso_timestamp(col: F.Column) -> F.Column:
    """'yyyy-MM-ddTHH:mm:ss', followed by '.ffffff' when the microseconds are not zero."""
    shown = F.translate(col.cast("timestamp_ntz").cast("string"), " ", "T")  # a format would go through the session's zone
    return F.when(F.contains(shown, F.lit(".")), F.rpad(shown, 26, "0")).otherwise(shown)


def export_alerts(alerts: DataFrame, path: str) -> None:
    """Write each distinct alert once as a JSON line; the payload is kept as its stored JSON text."""
    out = alerts.distinct().select(*[iso_timestamp(F.col(c)).alias(c) if c == "timestamp" else F.col(c)
                                     for c in ALERT_COLUMNS])
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


EXPORT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType() if f.name == "timestamp" else f.dataType)
                              for f in ALERT_SCHEMA.fields])


def read_exported_alerts(spark, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).json(path)


def import_alerts(spark, path: str) -> DataFrame:
    """Alerts read back from exported JSON lines; acknowledged ones go to history."""
    raw = read_exported_alerts(spark, path)
    return raw.select(*[F.to_timestamp_ntz(F.col(c)).alias(c) if c == "timestamp"
                        else (F.col("archived") | F.col("acknowledged")).alias(c) if c == "archived"
                        else F.col(c) for c in ALERT_COLUMNS])
