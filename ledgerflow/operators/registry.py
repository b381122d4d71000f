"""Stored tables as versioned snapshots: budgets, datasets, expenses and users.

Parquet has no in-place update, so every change returns the complete new
snapshot, which the caller writes to a new path. Per-user choices ("newest
wins") are grouped aggregates joined back, never row windows over a user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import dates, text
from ledgerflow.functions.numeric import exact_sum, is_finite
from ledgerflow.operators.ordering import ordered_rank

BUDGET_COLUMNS = ["id", "user_id", "amount", "period", "start_date", "end_date", "is_active", "created_at"]
DATASET_COLUMNS = ["id", "user_id", "name", "filename", "upload_date", "total_records", "total_amount",
                   "date_range_start", "date_range_end", "is_active"]
EXPENSE_COLUMNS = ["id", "user_id", "dataset_id", "date", "amount", "description", "category", "is_anomaly",
                   "anomaly_confidence", "created_at", "updated_at"]


def active_dataset(users: DataFrame, datasets: DataFrame) -> DataFrame:
    chosen = datasets.filter("is_active").groupBy("user_id").agg(
        F.max_by(F.struct("id", "name", "filename", "upload_date"), "id").alias("_d"))
    return users.select(F.col("id").alias("user_id")).join(chosen, "user_id", "left").select(
        "user_id", F.col("_d.id").alias("dataset_id"), F.col("_d.name").alias("name"),
        F.col("_d.filename").alias("filename"), F.col("_d.upload_date").alias("upload_date"))


def remove_users(tables: dict[str, DataFrame], removed: DataFrame) -> dict[str, DataFrame]:
    """New versions of users, expenses, budgets and datasets without the ``removed`` users' rows.

    ``removed`` holds one column ``user_id``; each table is anti-joined with it.
    """
    ids = removed.select(F.col("user_id").alias("_uid")).distinct()
    out = {"users": tables["users"].join(ids, F.col("id") == F.col("_uid"), "left_anti")}
    for name in ("expenses", "budgets", "datasets"):
        out[name] = tables[name].join(ids, F.col("user_id") == F.col("_uid"), "left_anti")
    return out


def remaining_rows(kept: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, user_id) of every row kept by :func:`remove_users`."""
    parts = [kept["users"].select(F.lit("users").alias("table_name"), "id", F.col("id").alias("user_id"))]
    for name in ("expenses", "budgets", "datasets"):
        parts.append(kept[name].select(F.lit(name).alias("table_name"), "id", "user_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _newest_per_user_active(existing: DataFrame, new: DataFrame, order_cols: list[str], columns: list[str]) -> DataFrame:
    """Union old and new rows; for users with new rows only the newest new row is active."""
    newest = new.groupBy("user_id").agg(F.max(F.struct(*order_cols)).alias("_newest"))
    new_marked = new.join(newest, "user_id").withColumn(
        "is_active", F.struct(*order_cols) == F.col("_newest")).select(*columns)
    touched = newest.select("user_id", F.lit(True).alias("_touched"))
    old = existing.join(touched, "user_id", "left").withColumn(
        "is_active", F.when(F.col("_touched"), F.lit(False)).otherwise(F.col("is_active"))).select(*columns)
    return old.unionByName(new_marked)


def register_datasets(datasets: DataFrame, files: DataFrame, cleaned: DataFrame) -> DataFrame:
    """New datasets snapshot with one dataset per upload that has cleaned rows."""
    stats = cleaned.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_records"), exact_sum(F.col("amount")).alias("total_amount"),
        F.to_date(F.min("date")).alias("date_range_start"), F.to_date(F.max("date")).alias("date_range_end"))
    new = files.join(stats, "upload_id").select(
        F.col("upload_id").alias("id"), "user_id",
        F.regexp_replace(F.col("filename"), r"\.[^.]*$", "").alias("name"), "filename",
        F.col("uploaded_at").alias("upload_date"), "total_records", "total_amount", "date_range_start",
        "date_range_end", F.lit(True).alias("is_active"))
    old = datasets.select(
        "id", "user_id", "name", "filename", "upload_date", F.lit(None).cast("long").alias("total_records"),
        F.lit(None).cast("double").alias("total_amount"), F.lit(None).cast("date").alias("date_range_start"),
        F.lit(None).cast("date").alias("date_range_end"), "is_active")
    return _newest_per_user_active(old, new, ["upload_date", "id"], DATASET_COLUMNS)


def budget_period(period: F.Column, day: F.Column) -> tuple[F.Column, F.Column]:
    """Bounds of the period around ``day``: monthly the calendar month, weekly Monday to Sunday,
    anything else the calendar year."""
    monday = F.date_sub(day, F.weekday(day))
    start = (F.when(period == "monthly", F.trunc(day, "month")).when(period == "weekly", monday)
             .otherwise(F.trunc(day, "year")))
    end = (F.when(period == "monthly", F.last_day(day)).when(period == "weekly", F.date_add(monday, 6))
           .otherwise(F.make_date(F.year(day), F.lit(12), F.lit(31))))
    return start, end


def apply_budget_requests(budgets: DataFrame, new_rows: DataFrame) -> DataFrame:
    return _newest_per_user_active(budgets.select(*BUDGET_COLUMNS), new_rows, ["created_at", "id"], BUDGET_COLUMNS)


def expenses_from_uploads(expenses: DataFrame, cleaned: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Stored-expense rows for every cleaned upload not loaded before, with fresh unique ids.

    New ids continue after the largest stored id, numbered in (upload_id, line_no)
    order by a distributed rank, so a rerun assigns the same ids.
    """
    loaded = expenses.filter(F.col("dataset_id").isNotNull()).select(F.col("dataset_id").alias("upload_id")).distinct()
    fresh = cleaned.join(loaded, "upload_id", "left_anti")
    ranked = ordered_rank(fresh, [], ["upload_id", "line_no"], rank_col="_seq")
    base = expenses.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base")).first()["_base"]
    return ranked.select(
        (F.lit(base) + F.col("_seq") + 1).alias("id"), "user_id", F.col("upload_id").alias("dataset_id"),
        "date", "amount", "description", "category", F.lit(False).alias("is_anomaly"),
        F.lit(None).cast("double").alias("anomaly_confidence"), dates.moment(loaded_at).alias("created_at"),
        dates.moment(loaded_at).alias("updated_at"))


def page_expenses(expenses: DataFrame, page_size: int, offset: int = 0) -> DataFrame:
    """Rows offset .. offset + page_size - 1 of each user's expenses, newest first.

    The ``row_number() <= k`` filter lets Spark keep at most k rows per user on
    each task before the shuffle.
    """
    if page_size <= 0 or offset < 0:
        raise ValueError("page_size must be > 0 and offset >= 0")
    w = Window.partitionBy("user_id").orderBy(F.desc("date"), F.desc("id"))
    ranked = expenses.withColumn("_rn", F.row_number().over(w))
    page = ranked.filter(F.col("_rn") <= offset + page_size).filter(F.col("_rn") > offset)
    return page.select("user_id", "id", (F.col("_rn") - 1).cast("long").alias("idx"), "date", "amount",
                       "description", "category")


def recent_expenses(ledger: DataFrame, k: int = 5) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.desc("date"), F.asc("row_id"))
    top = ledger.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("user_id", "row_id", F.col("rank").cast("int").alias("rank"), "date", "amount",
                      "description", "category")


def filter_expenses(expenses: DataFrame, user_id=None, category=None, start_date=None, end_date=None,
                    min_amount=None, max_amount=None, anomalies_only=None) -> DataFrame:
    """Stored rows passing every set test; None means unset and 0 is a real bound.

    A date-only end bound means that day's midnight. A NaN amount fails any set amount bound.
    """
    cond = F.lit(True)
    if user_id is not None:
        cond &= F.col("user_id") == F.lit(user_id)
    if category is not None:
        cond &= F.col("category") == F.lit(category)
    if start_date is not None:
        cond &= F.col("date") >= dates.moment(_as_timestamp(start_date))
    if end_date is not None:
        cond &= F.col("date") <= dates.moment(_as_timestamp(end_date))
    amount_ok = ~F.isnan("amount")
    if min_amount is not None:
        cond &= amount_ok & (F.col("amount") >= F.lit(float(min_amount)))
    if max_amount is not None:
        cond &= amount_ok & (F.col("amount") <= F.lit(float(max_amount)))
    if anomalies_only:
        cond &= F.col("is_anomaly")
    return expenses.filter(cond).select("id", "user_id", "date", "amount", "description", "category", "is_anomaly")


def _as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.combine(value, dt.time())


def amount_text(col: F.Column) -> F.Column:
    """Decimal text of a double that reads back to the same value (no exponent notation)."""
    plain = col.cast("string")
    expanded = F.regexp_replace(F.regexp_replace(col.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(~is_finite(col), plain).when(plain.contains("E"), expanded).otherwise(plain)


LEDGER_CSV_HEADER = ["user_id", "row_id", "date", "amount", "description", "category", "is_outlier"]
CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "false"}


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """CSV files with a header, dates cut to the day, fields quoted when they need it."""
    out = ledger.select(
        F.col("user_id").cast("string").alias("user_id"), F.col("row_id").cast("string").alias("row_id"),
        F.date_format("date", "yyyy-MM-dd").alias("date"), amount_text(F.col("amount")).alias("amount"),
        "description", "category",
        F.when(F.col("is_outlier").isNull(), F.lit(None)).otherwise(
            F.when(F.col("is_outlier"), "true").otherwise("false")).alias("is_outlier"))
    out.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_ledger_csv(spark, path: str) -> DataFrame:
    schema = ", ".join(f"{c} STRING" for c in LEDGER_CSV_HEADER)
    return spark.read.schema(schema).options(header="true", quote='"', escape='"', multiLine="true").csv(path)


def current_ledger(files: DataFrame, cleaned: DataFrame, entries: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each user's latest usable upload up to ``as_of`` and the manual entries made since, ranked by date.

    ``cleaned`` holds the rows of all uploads; an upload without any is not usable. ``entries`` are accepted
    entries with ``submitted_at``.
    """
    until = dates.moment(as_of)
    usable = files.filter(F.col("uploaded_at") <= until).join(cleaned.select("upload_id").distinct(), "upload_id", "left_semi")
    latest = usable.groupBy("user_id").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_u")) \
        .select("user_id", "_u.upload_id", "_u.uploaded_at")
    uploaded = cleaned.drop("user_id").join(latest.select("user_id", "upload_id"), "upload_id")
    since = entries.join(latest, "user_id").filter((F.col("submitted_at") > F.col("uploaded_at")) & (F.col("submitted_at") <= until))
    shared = ["user_id", "upload_id", "date", "amount", "description", "category"]
    rows = uploaded.select(*shared, "line_no", "is_outlier").unionByName(since.select(*shared, "entry_id"), allowMissingColumns=True)
    # Nulls sort first, so at equal dates rows of the upload come before entries.
    return ordered_rank(rows, ["user_id"], ["date", "entry_id", "line_no"]).select(
        "user_id", "position", "upload_id", "line_no", "entry_id", "date", "amount", "description", "category", "is_outlier")
