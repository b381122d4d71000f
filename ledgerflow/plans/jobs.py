"""Named jobs over a folder of stored tables.

Each job reads the tables it needs from ``folder`` and returns a DataFrame; the
work stays lazy until the caller acts on it. Parameters default to
``ledgerflow.plans.defaults`` and can be passed by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import dates, text
from ledgerflow.functions.numeric import round_half_up
from ledgerflow.operators import (alerts, allocation, anomaly, budget, cleaning, forest, insights, ledger_store, models,
                                  outcomes, quantiles, recurring, registry, requests, stats, textmodel)
from ledgerflow.operators.ordering import ordered_rank
from ledgerflow.plans import reports
from ledgerflow.plans.defaults import AS_OF, DAYS_REMAINING
from ledgerflow.session import work_path
from ledgerflow.sources import requests as req_source
from ledgerflow.sources import uploads
from ledgerflow.sources.tables import read_if_present, read_table, table_state
from ledgerflow.streaming import alert_states, entries, model_scores


_STORED_LEDGERS: dict[tuple, str] = {}


def _ledger_key(spark: SparkSession, folder: str, as_of: dt.datetime) -> tuple:
    return spark.sparkContext.applicationId, folder, as_of, table_state(spark, folder, "expenses")


def ledger_table(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The stored ledger of ``folder`` for ``as_of``, built once per session and state of the expenses.

    Analytics read this table, as they would read the nightly ledger table in
    production, instead of re-cleaning the expenses in every job.
    """
    key = _ledger_key(spark, folder, as_of)
    path = _STORED_LEDGERS.get(key)
    if path is None:
        path = build_ledger_table(spark, folder, work_path(spark, "ledger"), as_of)
        _STORED_LEDGERS[key] = path
    return spark.read.parquet(path)


def _ledger(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The stored ledger; it carries outlier flags and positions, read only when a job selects them."""
    return ledger_table(spark, folder, as_of)


def _budgets(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return budget.budgets_in_force(read_table(spark, folder, "budgets"), as_of.date())


# --- the ledger and its cleaning steps -------------------------------------------------------

def build_ledger_table(spark: SparkSession, folder: str, out_path: str, as_of: dt.datetime = AS_OF,
                       entries_path: str | None = None) -> str:
    """Build the ledger, store it clustered by user under ``out_path``/ledger, and store per-user
    drop counts (bad amount, future date, duplicate) under ``out_path``/dropped.

    ``entries_path`` names the output of the entry stream; its accepted entries join the stored expenses."""
    expenses = read_table(spark, folder, "expenses")
    if entries_path:
        entered = entries.as_expenses(spark.read.parquet(f"{entries_path}/accepted"))
        expenses = expenses.unionByName(entered, allowMissingColumns=True)
    ledger = cleaning.build_ledger(expenses, as_of)
    cleaning.write_ledger(ledger, f"{out_path}/ledger")
    stored = spark.read.parquet(f"{out_path}/ledger")
    cleaning.dropped_counts(expenses, stored, as_of).write.mode("overwrite").parquet(f"{out_path}/dropped")
    return f"{out_path}/ledger"


def build_ledger(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF, entries_path: str | None = None) -> DataFrame:
    path = build_ledger_table(spark, folder, work_path(spark, "ledger"), as_of, entries_path)
    if not entries_path:
        _STORED_LEDGERS[_ledger_key(spark, folder, as_of)] = path
    return spark.read.parquet(path)


def refresh_ledger(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF, since: dt.datetime | None = None,
                   out_path: str | None = None) -> DataFrame:
    """Bring the ledger stored under ``out_path`` to ``as_of`` for the users with new expenses; return the rows that changed.

    If nothing is stored there yet, the ledger at ``since`` (default: 30 days earlier) is built first.
    """
    expenses, out_path = read_table(spark, folder, "expenses"), out_path or work_path(spark, "ledger-store")
    if ledger_store.refreshed_to(spark, out_path) is None:
        ledger_store.refresh(expenses, out_path, since or as_of - dt.timedelta(days=30))
    return ledger_store.refresh(expenses, out_path, as_of)


def canonicalize_categories(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.canonicalize_categories(read_table(spark, folder, "expenses"))


def clean_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_descriptions(read_table(spark, folder, "expenses"))


def flag_iqr_outliers(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF, exact: bool = True) -> DataFrame:
    rows = cleaning.valid_expenses(read_table(spark, folder, "expenses"), as_of).select("id", "user_id", "amount")
    flagged = cleaning.flag_outliers(rows, cleaning.iqr_bounds(rows, exact=exact))
    return flagged.select("id", "user_id", "amount", "q1", "q3", "is_outlier")


def approx_iqr_outliers(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return flag_iqr_outliers(spark, folder, as_of, exact=False)


def dedup_expenses(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    rows = text.with_clean_description(cleaning.valid_expenses(read_table(spark, folder, "expenses"), as_of)
                                       .select("id", "user_id", "date", "amount", "description"))
    return cleaning.dedup_transactions(rows).select("id", "user_id", "date", "amount", "description")


# --- statistics ----------------------------------------------------------------------------

def dataset_profile(spark, folder):
    return stats.dataset_profile(_ledger(spark, folder))


def category_counts(spark, folder):
    return stats.category_counts(_ledger(spark, folder))


def category_stats(spark, folder):
    return stats.category_stats(_ledger(spark, folder))


def category_breakdown(spark, folder):
    return stats.category_breakdown(_ledger(spark, folder))


def category_share_status(spark, folder):
    return stats.category_share_status(_ledger(spark, folder))


def share_status_summary(spark, folder):
    return stats.share_status_summary(_ledger(spark, folder))


def daily_totals(spark, folder):
    return stats.daily_totals(_ledger(spark, folder))


def daily_stats(spark, folder):
    return stats.daily_stats(stats.daily_totals(_ledger(spark, folder)))


def weekly_average(spark, folder):
    return stats.weekly_average(_ledger(spark, folder))


def monthly_average(spark, folder):
    return stats.monthly_average(_ledger(spark, folder))


def weekday_totals(spark, folder):
    return stats.weekday_totals(_ledger(spark, folder))


def weekday_patterns(spark, folder):
    return stats.weekday_patterns(_ledger(spark, folder))


def weekend_vs_weekday(spark, folder):
    return stats.weekend_vs_weekday(_ledger(spark, folder))


def hourly_patterns(spark, folder):
    return stats.hourly_patterns(_ledger(spark, folder))


def spending_trend(spark, folder):
    return stats.spending_trend(stats.daily_totals(_ledger(spark, folder)))


def trend_direction(spark, folder):
    return stats.trend_direction(_ledger(spark, folder))


def spending_consistency(spark, folder):
    return stats.spending_consistency(stats.daily_totals(_ledger(spark, folder)))


def burn_rate(spark, folder):
    ledger = _ledger(spark, folder)
    return insights.burn_rate(budget.ledger_summary(ledger), stats.spending_consistency(stats.daily_totals(ledger)),
                              anomaly.list_anomalies(ledger))


def recent_activity(spark, folder):
    return stats.recent_activity(_ledger(spark, folder))


def calendar_features(spark, folder):
    return stats.calendar_features(_ledger(spark, folder))


def allocation_features(spark, folder):
    return stats.allocation_features(_ledger(spark, folder))


def filtered_totals(spark, folder, **filters):
    return stats.filtered_totals(_ledger(spark, folder), read_table(spark, folder, "users"), **filters)


def user_expense_stats(spark, folder, start_date=None, end_date=None):
    return stats.user_expense_stats(_ledger(spark, folder), read_table(spark, folder, "users"),
                                    start_date, end_date)


def recurring_expenses(spark, folder, as_of: dt.datetime = AS_OF):
    return recurring.recurring_expenses(_ledger(spark, folder, as_of), as_of)


def charge_budgets(spark, folder, as_of: dt.datetime = AS_OF):
    return outcomes.charge_budgets(_ledger(spark, folder, as_of), read_table(spark, folder, "budgets"))


def typical_amounts(spark, folder, as_of: dt.datetime = AS_OF, out_path: str | None = None):
    """Median and quartiles per user for each month, each year and all time, from daily summaries stored under ``out_path``."""
    out_path = out_path or work_path(spark, "daily-summaries")
    quantiles.daily_summaries(_ledger(spark, folder, as_of)).write.mode("overwrite").parquet(out_path)
    return quantiles.typical_amounts(spark.read.parquet(out_path))


def running_spend(spark, folder):
    ledger = _ledger(spark, folder).select("user_id", "row_id", "date", "amount",
                                           F.col("amount").cast("decimal(24,6)").alias("_exact"))
    ranked = ordered_rank(ledger, ["user_id"], ["date", "row_id"], rank_col="_pos",
                          running={"running_total": "_exact"})
    return ranked.select("user_id", "row_id", "date", "amount", F.col("running_total").cast("double").alias("running_total"))


# --- anomalies ------------------------------------------------------------------------------

def threshold_anomalies(spark, folder, use_category: bool = True):
    return anomaly.threshold_anomalies(_ledger(spark, folder), use_category)


def list_anomalies(spark, folder):
    return anomaly.list_anomalies(_ledger(spark, folder))


def filter_anomalies(spark, folder, **filters):
    return anomaly.filter_anomalies(_ledger(spark, folder), **filters)


def top_anomalies(spark, folder):
    return anomaly.top_anomalies(_ledger(spark, folder))


def anomaly_score_summary(spark, folder):
    return anomaly.anomaly_score_summary(anomaly.score_expenses(_ledger(spark, folder)))


# --- budgets --------------------------------------------------------------------------------

def active_budget(spark, folder, as_of: dt.date | None = None):
    return budget.active_budget(read_table(spark, folder, "users"), read_table(spark, folder, "budgets"),
                                as_of or AS_OF.date())


def linear_depletion(spark, folder):
    linear = budget.linear_depletion(budget.ledger_summary(_ledger(spark, folder)), _budgets(spark, folder))
    return linear.drop("budget")


def depletion_curve(spark, folder):
    return budget.depletion_curve(
        budget.linear_depletion(budget.ledger_summary(_ledger(spark, folder)), _budgets(spark, folder)))


def budget_status(spark, folder):
    return budget.budget_status(budget.ledger_summary(_ledger(spark, folder)), _budgets(spark, folder))


def budget_health(spark, folder, days_remaining: int = DAYS_REMAINING):
    return budget.budget_health(budget.ledger_summary(_ledger(spark, folder)), _budgets(spark, folder),
                                days_remaining)


def quick_insights(spark, folder):
    ledger = _ledger(spark, folder)
    return budget.quick_insights(ledger, budget.ledger_summary(ledger), stats.category_breakdown(ledger),
                                 _budgets(spark, folder))


def ledger_month_summary(spark, folder, as_of: dt.datetime = AS_OF):
    return outcomes.month_summary(_ledger(spark, folder, as_of), read_table(spark, folder, "budgets"))


def budget_period_outcomes(spark, folder, as_of: dt.datetime = AS_OF):
    return outcomes.budget_period_outcomes(stats.daily_totals(_ledger(spark, folder, as_of)),
                                           read_table(spark, folder, "budgets"), as_of.date())


def category_limit_status(spark, folder, as_of: dt.datetime = AS_OF, threshold: float = 0.8):
    return outcomes.category_limit_status(_ledger(spark, folder, as_of), read_table(spark, folder, "category_limits"), threshold)


# --- alerts ---------------------------------------------------------------------------------

def _summary(spark, folder):
    return budget.ledger_summary(_ledger(spark, folder))


def budget_alerts(spark, folder, warning: float = 0.7, critical: float = 0.9):
    return alerts.budget_alerts(_summary(spark, folder), _budgets(spark, folder), warning, critical)


def anomaly_alerts(spark, folder, threshold: float = 0.6):
    return alerts.anomaly_alerts(_ledger(spark, folder), threshold)


def category_alerts(spark, folder, threshold: float = 0.8):
    return alerts.category_alerts(_ledger(spark, folder), read_table(spark, folder, "category_limits"), threshold)


def daily_summary_alerts(spark, folder, as_of: dt.datetime = AS_OF):
    ledger = _ledger(spark, folder, as_of)
    return alerts.daily_summary_alerts(ledger, budget.ledger_summary(ledger), _budgets(spark, folder, as_of),
                                       as_of.date())


def alert_candidates(spark, folder, as_of: dt.datetime = AS_OF, budget_rule: bool = True,
                     anomaly_rule: bool = True, category_rule: bool = True, daily_summary_rule: bool = True):
    """The enabled alert rules for every user, as alert-log rows."""
    ledger = _ledger(spark, folder, as_of)
    summary = budget.ledger_summary(ledger)
    in_force = _budgets(spark, folder, as_of)
    rows = {}
    if budget_rule:
        rows["budget"] = alerts.budget_alerts(summary, in_force)
    if anomaly_rule:
        rows["anomaly"] = alerts.anomaly_alerts(ledger)
    if category_rule:
        rows["category"] = alerts.category_alerts(ledger, read_table(spark, folder, "category_limits"))
    if daily_summary_rule:
        rows["daily_summary"] = alerts.daily_summary_alerts(ledger, summary, in_force, as_of.date())
    return alerts.as_alerts(rows, as_of)


def generate_alerts(spark, folder, as_of: dt.datetime = AS_OF, log_path: str | None = None,
                    appended_path: str | None = None, **switches):
    """Nightly run: append the new alerts to the log and return the rows appended.

    With ``log_path`` the alerts are appended to that log. Otherwise the stored log of ``folder``
    is left as it is and new alerts go to ``appended_path`` (default: a new folder), the log being
    the union of both.
    """
    candidates = alert_candidates(spark, folder, as_of, **switches)
    if log_path is not None:
        return alerts.append_new_alerts(spark, candidates, log_path)
    target = appended_path or work_path(spark, "alerts-appended")
    known = _layered(spark, read_table(spark, folder, "alerts"), target, alerts.ALERT_COLUMNS)
    return alerts.append_new_alerts(spark, candidates, target, known=known)


def active_alerts(spark, folder, severity: str | None = None):
    return alerts.active_alerts(read_table(spark, folder, "alerts"), severity)


def acknowledge_alerts(spark, folder, out_path: str | None = None):
    updated = alerts.acknowledge_alerts(read_table(spark, folder, "alerts"), read_table(spark, folder, "alert_acks"))
    out_path = out_path or work_path(spark, "alert-log")
    updated.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def expire_alerts(spark, folder, as_of: dt.datetime = AS_OF, days: int = 30):
    return alerts.expire_alerts(read_table(spark, folder, "alerts"), as_of, days)


def alert_summary(spark, folder):
    return alerts.alert_summary(read_table(spark, folder, "alerts"))


def export_alerts(spark, folder, out_path: str | None = None):
    out_path = out_path or work_path(spark, "alerts-json")
    alerts.export_alerts(read_table(spark, folder, "alerts"), out_path)
    return alerts.read_exported_alerts(spark, out_path)


def import_alerts(spark, folder, log_path: str | None = None):
    """Export the stored log, import the files into an empty log at ``log_path``, return its rows."""
    exported = work_path(spark, "alerts-json")
    alerts.export_alerts(read_table(spark, folder, "alerts"), exported)
    log_path = log_path or work_path(spark, "alert-log")
    alerts.import_alerts(spark, exported).write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)


# --- uploaded files -------------------------------------------------------------------------

def _uploads(spark, folder):
    return uploads.UploadParse(read_table(spark, folder, "upload_files"), read_table(spark, folder, "upload_lines"))


def detect_upload_encoding(spark, folder):
    return uploads.detect_encoding(read_table(spark, folder, "upload_files"), read_table(spark, folder, "upload_lines"))


def normalize_upload_headers(spark, folder):
    return _uploads(spark, folder).mapping


def parse_dates(spark, folder):
    return _uploads(spark, folder).dates()


def parse_amounts(spark, folder):
    return _uploads(spark, folder).amounts()


def ingest_uploads_tables(spark, folder, out_path: str, as_of: dt.datetime = AS_OF) -> str:
    """Clean every upload and store, under ``out_path``: ``cleaned`` (ledger rows), ``quarantined_files``
    (files lacking required columns, with the names) and ``quarantined_lines`` (dropped lines, with the reason).

    Each table is written whole with overwrite, so a rerun after a stop leaves the same output."""
    parse = _uploads(spark, folder)
    # Parsed lines are staged once; cleaned rows and both quarantines are derived from the stage.
    parse.parsed_rows(as_of).write.mode("overwrite").parquet(f"{out_path}/parsed")
    cleaned, dropped = parse.clean(spark.read.parquet(f"{out_path}/parsed"))
    cleaned.write.mode("overwrite").parquet(f"{out_path}/cleaned")
    parse.quarantined_files().write.mode("overwrite").parquet(f"{out_path}/quarantined_files")
    dropped.write.mode("overwrite").parquet(f"{out_path}/quarantined_lines")
    return f"{out_path}/cleaned"


_STORED_UPLOADS: dict[tuple, str] = {}


def _uploads_key(spark, folder, as_of: dt.datetime) -> tuple:
    return spark.sparkContext.applicationId, folder, as_of, table_state(spark, folder, "upload_files", "upload_lines")


def uploads_table(spark, folder, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The cleaned upload rows of ``folder`` for ``as_of``, built once per session and state of the uploads."""
    key = _uploads_key(spark, folder, as_of)
    if key not in _STORED_UPLOADS:
        _STORED_UPLOADS[key] = ingest_uploads_tables(spark, folder, work_path(spark, "uploads"), as_of)
    return spark.read.parquet(_STORED_UPLOADS[key])


def ingest_uploads(spark, folder, as_of: dt.datetime = AS_OF):
    path = ingest_uploads_tables(spark, folder, work_path(spark, "uploads"), as_of)
    _STORED_UPLOADS[_uploads_key(spark, folder, as_of)] = path
    return spark.read.parquet(path)


def upload_quality_report(spark, folder, as_of: dt.datetime = AS_OF):
    return uploads.quality_report(_uploads(spark, folder), uploads_table(spark, folder, as_of))


def cleaning_suggestions(spark, folder, as_of: dt.datetime = AS_OF):
    return uploads.cleaning_suggestions(uploads_table(spark, folder, as_of))


# --- allocation and recommendations ----------------------------------------------------------

def trend_category_spend(spark, folder, days_remaining: int = DAYS_REMAINING):
    return allocation.trend_category_spend(_ledger(spark, folder), days_remaining)


def allocate_budget(spark, folder, days_remaining: int = DAYS_REMAINING):
    return allocation.allocate_budget(_ledger(spark, folder), _budgets(spark, folder), days_remaining)


def allocation_summary(spark, folder, days_remaining: int = DAYS_REMAINING):
    return allocation.allocation_summary(_ledger(spark, folder), _budgets(spark, folder), days_remaining)


def default_allocation(spark, folder, days_remaining: int = DAYS_REMAINING):
    return allocation.default_allocation(_budgets(spark, folder), _ledger(spark, folder), days_remaining)


def smart_allocation(spark, folder, as_of: dt.datetime = AS_OF, days_remaining: int = DAYS_REMAINING):
    """Budgets by category for every user with a budget in force, from the fitted spending models where there are any."""
    ledger = _ledger(spark, folder, as_of)
    in_force = active_budget(spark, folder, as_of.date()).select("user_id", F.col("amount").alias("budget"))
    predictions = models.model_category_spend(ledger, models.train_category_regressors(ledger), days_remaining)
    return allocation.smart_allocation(ledger, in_force, predictions, days_remaining)


def saving_tips(spark, folder):
    return allocation.saving_tips(_ledger(spark, folder))


def spending_recommendations(spark, folder, models_available: int = 0):
    ledger = _ledger(spark, folder)
    daily = stats.daily_totals(ledger)
    n_rows = ledger.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return insights.spending_recommendations(
        n_rows, anomaly.list_anomalies(ledger), stats.category_stats(ledger), stats.spending_trend(daily),
        stats.weekend_vs_weekday(ledger), models_available)


# --- request bodies -------------------------------------------------------------------------

def _requests(spark, folder):
    return read_table(spark, folder, "api_requests")


def parse_api_requests(spark, folder, out_path: str | None = None):
    """Expense records of all request bodies; bodies that are no valid JSON go to ``out_path``/quarantined."""
    out_path = out_path or work_path(spark, "requests")
    quarantined_requests(spark, folder).write.mode("overwrite").parquet(f"{out_path}/quarantined")
    return req_source.expense_records(_requests(spark, folder))


def quarantined_requests(spark, folder):
    return req_source.quarantined_bodies(_requests(spark, folder))


def drop_incomplete_rows(spark, folder):
    return requests.drop_incomplete_rows(req_source.expense_records(_requests(spark, folder)))


def depletion_report(spark, folder):
    r = _requests(spark, folder)
    return requests.depletion_report(r, req_source.expense_records(r))


def spending_forecast(spark, folder):
    r = _requests(spark, folder)
    return requests.spending_forecast(r, req_source.expense_records(r))


def category_forecast(spark, folder):
    r = _requests(spark, folder)
    return requests.category_forecast(r, req_source.expense_records(r))


def allocation_score(spark, folder):
    r = _requests(spark, folder)
    return requests.allocation_score(r, req_source.expense_records(r))


def anomaly_risk_levels(spark, folder):
    return requests.anomaly_risk_levels(_requests(spark, folder))


# --- stored tables and their versions --------------------------------------------------------

def active_dataset(spark, folder):
    return registry.active_dataset(read_table(spark, folder, "users"), read_table(spark, folder, "datasets"))


def inactive_users(spark, folder, as_of: dt.datetime = AS_OF, days: int = 365):
    """Users not active in the ``days`` days before ``as_of``: the default set for removal."""
    users = read_table(spark, folder, "users")
    return users.filter(F.col("last_active") < dates.moment(as_of) - F.make_dt_interval(F.lit(days))) \
        .select(F.col("id").alias("user_id"))


def cascade_user_removal(spark, folder, removed=None, out_path: str | None = None):
    """Remove users (a DataFrame with ``user_id``; default: :func:`inactive_users`) with their
    expenses, budgets and datasets; write the four new table versions and return what remains."""
    tables = {n: read_table(spark, folder, n) for n in ("users", "expenses", "budgets", "datasets")}
    removed = removed if removed is not None else inactive_users(spark, folder)
    kept = registry.remove_users(tables, removed)
    out_path = out_path or work_path(spark, "tables")
    for name, df in kept.items():
        df.write.mode("overwrite").parquet(f"{out_path}/{name}")
    return registry.remaining_rows({n: spark.read.parquet(f"{out_path}/{n}") for n in kept})


def register_datasets(spark, folder, as_of: dt.datetime = AS_OF, out_path: str | None = None):
    cleaned = uploads_table(spark, folder, as_of)
    snapshot = registry.register_datasets(read_table(spark, folder, "datasets"),
                                          read_table(spark, folder, "upload_files"), cleaned)
    out_path = out_path or work_path(spark, "datasets")
    snapshot.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def apply_budget_requests(spark, folder, out_path: str | None = None):
    rows, skipped = registry.budget_requests(_requests(spark, folder))
    snapshot = registry.apply_budget_requests(read_table(spark, folder, "budgets"), rows)
    out_path = out_path or work_path(spark, "budgets")
    snapshot.write.mode("overwrite").parquet(f"{out_path}/budgets")
    skipped.write.mode("overwrite").parquet(f"{out_path}/skipped_requests")
    return spark.read.parquet(f"{out_path}/budgets")


def _layered(spark, base: DataFrame, appended_path: str, columns: list[str]) -> DataFrame:
    """A stored table as its base rows plus the rows appended under ``appended_path`` (if any)."""
    appended = read_if_present(spark, appended_path)
    base = base.select(*columns)
    return base if appended is None else base.unionByName(appended.select(*columns))


def load_expenses(spark, folder, loaded_at: dt.datetime = AS_OF, as_of: dt.datetime = AS_OF,
                  expenses_path: str | None = None, appended_path: str | None = None):
    """Append every upload's cleaned rows to the stored expenses; uploads already present are skipped.

    With ``expenses_path`` the rows are appended to that table. Otherwise the stored table of
    ``folder`` is left as it is and new rows go to ``appended_path`` (default: a new folder), the
    stored expenses being the union of both. Returns the appended rows.
    """
    if expenses_path is not None:
        target, stored = expenses_path, spark.read.parquet(expenses_path)
    else:
        target = appended_path or work_path(spark, "expenses-appended")
        stored = _layered(spark, read_table(spark, folder, "expenses"), target, registry.EXPENSE_COLUMNS)
    new_rows = registry.expenses_from_uploads(stored, uploads_table(spark, folder, as_of), loaded_at)
    staged = f"{target.rstrip('/')}-staged"
    new_rows.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).select(*registry.EXPENSE_COLUMNS).write.mode("append").parquet(target)
    return spark.read.parquet(staged)


def current_ledger(spark, folder, as_of: dt.datetime = AS_OF, out_path: str | None = None):
    """Write the ledgers in use at ``as_of``: the latest usable upload per user and the manual entries since."""
    entered = entries.validate(entries.dedup_retries(read_table(spark, folder, "new_entries")))
    ledger = registry.current_ledger(read_table(spark, folder, "upload_files"), uploads_table(spark, folder, as_of),
                                     entries.accepted(entered, "submitted_at"), as_of)
    out_path = out_path or work_path(spark, "current-ledger")
    ledger.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def page_expenses(spark, folder, page_size: int = 20, offset: int = 0):
    return registry.page_expenses(read_table(spark, folder, "expenses"), page_size, offset)


def filter_expenses(spark, folder, **filters):
    return registry.filter_expenses(read_table(spark, folder, "expenses"), **filters)


def recent_expenses(spark, folder):
    return registry.recent_expenses(_ledger(spark, folder))


def score_expenses(spark, folder, scored_at: dt.datetime = AS_OF, out_path: str | None = None):
    """Score every ledger row and write the flags back into a new version of stored expenses."""
    scores = anomaly.score_expenses(_ledger(spark, folder))
    out_path = out_path or work_path(spark, "expenses")
    scores.write.mode("overwrite").parquet(f"{out_path}/scores")
    stored = spark.read.parquet(f"{out_path}/scores")
    anomaly.merge_scores(read_table(spark, folder, "expenses"), stored, scored_at) \
        .write.mode("overwrite").parquet(f"{out_path}/expenses")
    return stored


def export_ledger_csv(spark, folder, out_path: str | None = None):
    out_path = out_path or work_path(spark, "ledger-csv")
    registry.write_ledger_csv(_ledger(spark, folder), out_path)
    return registry.read_ledger_csv(spark, out_path)


# --- text classifier --------------------------------------------------------------------------

def normalize_descriptions(spark, folder):
    return textmodel.normalize_descriptions(read_table(spark, folder, "phrases"))


def augment_descriptions(spark, folder):
    return textmodel.augment_descriptions(read_table(spark, folder, "phrases"))


def stratified_split(spark, folder, seed: int = 42):
    return textmodel.stratified_split(textmodel.normalize_descriptions(read_table(spark, folder, "phrases")), seed)


def tfidf_features(spark, folder, stop_words: list[str] | None = None):
    normalized = textmodel.normalize_descriptions(read_table(spark, folder, "phrases"))
    weights, _ = textmodel.tfidf_features(normalized, stop_words)
    return weights.select("phrase_id", "term", "weight")


def train_category_model_tables(spark, folder, model_path: str, seed: int = 42):
    """Split, augment the training part, fit; save the model and the held-out report under ``model_path``.
    Returns the held-out predictions."""
    phrases = read_table(spark, folder, "phrases")
    normalized = textmodel.normalize_descriptions(phrases)
    split = textmodel.stratified_split(normalized, seed)
    train_ids = split.filter(F.col("split") == "train").select("phrase_id")
    # Only the split tells labels apart by case.
    augmented = textmodel.augment_descriptions(phrases.join(train_ids.hint("merge"), "phrase_id")).withColumn("category", text.title_case(F.col("category")))
    train_rows = augmented.select((F.col("phrase_id") * 2 + F.col("variant")).alias("_rid"),
                                  text.normalize_text(F.col("description")).alias("text"), "category") \
        .filter(F.col("text") != "")
    model = textmodel.train_text_model(train_rows)
    model.save(spark, f"{model_path}/model")
    test = normalized.join(split.filter(F.col("split") == "test").select("phrase_id").hint("merge"), "phrase_id")
    pred = model.predict(test.select("phrase_id", "text"), "phrase_id")
    out = test.select("phrase_id", text.title_case(F.col("category")).alias("label")).join(pred.hint("merge"), "phrase_id")
    out.write.mode("overwrite").parquet(f"{model_path}/test_predictions")
    stored = spark.read.parquet(f"{model_path}/test_predictions")
    textmodel.classification_report(stored.select(F.col("label").alias("truth"), F.col("predicted").alias("prediction"))) \
        .write.mode("overwrite").parquet(f"{model_path}/report")
    return stored


_TRAINED: dict[tuple, str] = {}


def _training_key(spark, kind: str, folder: str) -> tuple:
    table = {"text": "phrases", "forest": "expenses"}[kind]
    return spark.sparkContext.applicationId, kind, folder, table_state(spark, folder, table)


def _trained_path(spark, kind: str, folder: str) -> str | None:
    return _TRAINED.get(_training_key(spark, kind, folder))


def train_category_model(spark, folder, seed: int = 42):
    path = work_path(spark, "text-model")
    out = train_category_model_tables(spark, folder, path, seed)
    _TRAINED[_training_key(spark, "text", folder)] = path
    return out


def classification_report(spark, folder):
    """The keyword categoriser judged against the phrase labels."""
    phrases = read_table(spark, folder, "phrases")
    return textmodel.classification_report(phrases.select(
        F.col("category").alias("truth"), text.keyword_category(F.col("description")).alias("prediction")))


def categorize_by_keyword(spark, folder):
    expenses = read_table(spark, folder, "expenses").select("id", "description")
    return text.with_keyword_category(expenses, "description", "category", "confidence") \
        .select("id", "category", "confidence")


def predict_category(spark, folder, model_path: str | None = None, use_model: bool = True):
    """Category and probability of every stored description by the text classifier.

    Equal normalised texts are predicted once. ``model_path`` names a saved
    model; without one the model trained from these phrases earlier in the session is used, or one
    is trained first. With ``use_model`` off, the keyword categoriser answers.
    """
    if not use_model:
        return categorize_by_keyword(spark, folder)
    expenses = read_table(spark, folder, "expenses").select("id", "description")
    return _with_predicted_category(spark, folder, expenses, model_path).select("id", "category", "confidence")


def _with_predicted_category(spark, folder, rows: DataFrame, model_path: str | None = None) -> DataFrame:
    """``rows`` with the ``category`` of their ``description`` by the text classifier, and its ``confidence``."""
    model_path = model_path or _trained_path(spark, "text", folder)
    if model_path is None:
        model_path = work_path(spark, "text-model")
        train_category_model_tables(spark, folder, model_path)
        _TRAINED[_training_key(spark, "text", folder)] = model_path
    return textmodel.with_predicted_category(rows, textmodel.TextModel.load(spark, f"{model_path}/model"))


def batch_category_predictions(spark, folder, model_path: str | None = None, use_model: bool = True, out_path: str | None = None):
    """Category and confidence of every description in batch requests; unusable requests go to ``out_path``/quarantined."""
    rows, unusable = req_source.description_batches(_requests(spark, folder), requests.CATEGORY_BATCH)
    unusable.write.mode("overwrite").parquet(f"{out_path or work_path(spark, 'category-batches')}/quarantined")
    if use_model:
        answered = _with_predicted_category(spark, folder, rows, model_path)
    else:
        answered = text.with_keyword_category(rows, "description", "category", "confidence")
    return answered.select("request_id", "position", "user_id", "description", "category",
                           round_half_up(F.col("confidence"), 3).alias("confidence"))


def learn_category_mappings(spark, folder, as_of: dt.datetime = AS_OF, out_path: str | None = None):
    """Write which category each description text belongs to, learnt from everyone's categorised expenses."""
    out_path = out_path or work_path(spark, "category-mappings")
    textmodel.category_mappings(_ledger(spark, folder, as_of)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def recategorize_expenses(spark, folder, as_of: dt.datetime = AS_OF, changed_at: dt.datetime = AS_OF, model_path: str | None = None, out_path: str | None = None):
    """Give expenses filed under Other the category learnt for their text, else the classifier's.

    Writes the answers and a new version of the stored expenses that holds them, under ``out_path``.
    """
    out_path = out_path or work_path(spark, "recategorized")
    expenses, ledger = read_table(spark, folder, "expenses"), _ledger(spark, folder, as_of)
    filed = expenses.groupBy(F.col("id").alias("row_id")).agg(F.min("category").alias("old_category"))
    rows = ledger.filter("category = 'Other'").select("row_id", "user_id", "description").join(filed.hint("merge"), "row_id")
    found = textmodel.recategorize(rows, textmodel.category_mappings(ledger), lambda others: _with_predicted_category(spark, folder, others, model_path))
    found.select("row_id", "user_id", "old_category", "category", "confidence", "source").write.mode("overwrite").parquet(f"{out_path}/changes")
    changes = spark.read.parquet(f"{out_path}/changes")
    new = changes.filter("source <> 'none'").select(F.col("row_id").alias("id"), F.col("category").alias("_new"))
    expenses.join(new.hint("merge"), "id", "left").withColumns({
        "category": F.coalesce("_new", "category"), "updated_at": F.when(F.col("_new").isNotNull(), dates.moment(changed_at)).otherwise(F.col("updated_at")),
    }).select(expenses.columns).write.mode("overwrite").parquet(f"{out_path}/expenses")
    return changes


# --- numeric models ---------------------------------------------------------------------------

def anomaly_features(spark, folder):
    return forest.anomaly_features(_ledger(spark, folder))


def train_anomaly_model_tables(spark, folder, model_path: str):
    ledger = _ledger(spark, folder)
    scale = forest.feature_scaler(ledger)
    model, scored = forest.train(spark, forest.anomaly_features(ledger, scale))
    forest.save(model, scale, spark, f"{model_path}/model")
    scored.write.mode("overwrite").parquet(f"{model_path}/scores")
    stored = spark.read.parquet(f"{model_path}/scores")
    stored.agg(F.count_if(~F.col("flagged")).alias("normal"), F.count_if("flagged").alias("anomalous"),
               F.min("score").alias("min_score"), F.max("score").alias("max_score")) \
        .write.mode("overwrite").parquet(f"{model_path}/training_stats")
    return stored


def train_anomaly_model(spark, folder):
    path = work_path(spark, "forest")
    out = train_anomaly_model_tables(spark, folder, path)
    _TRAINED[_training_key(spark, "forest", folder)] = path
    return out


def detect_anomalies(spark, folder, model_path: str | None = None, use_category: bool = True,
                     use_date: bool = True, as_of: dt.datetime = AS_OF):
    model_path = model_path or _trained_path(spark, "forest", folder)
    if model_path is None:
        model_path = work_path(spark, "forest")
        train_anomaly_model_tables(spark, folder, model_path)
        _TRAINED[_training_key(spark, "forest", folder)] = model_path
    model, scale = forest.load(spark, f"{model_path}/model")
    return forest.detect(spark, _ledger(spark, folder), model, scale, use_category,
                         None if use_date else as_of.date())


def depletion_features(spark, folder):
    return models.depletion_features(stats.daily_totals(_ledger(spark, folder)))


def train_depletion_model(spark, folder):
    return models.train_depletion_model(models.depletion_features(stats.daily_totals(_ledger(spark, folder))))


def model_depletion(spark, folder):
    ledger = _ledger(spark, folder)
    coefficients = models.train_depletion_model(models.depletion_features(stats.daily_totals(ledger)))
    in_force = _budgets(spark, folder)
    linear = budget.linear_depletion(budget.ledger_summary(ledger), in_force)
    return models.model_depletion(ledger, in_force, coefficients, linear)


def train_category_regressors(spark, folder, out_path: str | None = None):
    fitted = models.train_category_regressors(_ledger(spark, folder))
    out_path = out_path or work_path(spark, "category-regressors")
    fitted.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def model_category_spend(spark, folder, days_remaining: int = DAYS_REMAINING):
    ledger = _ledger(spark, folder)
    return models.model_category_spend(ledger, models.train_category_regressors(ledger), days_remaining)


def backtest_category_spend(spark, folder, as_of: dt.datetime = AS_OF, days: int = 30):
    """Both forecasts of category spend made ``days`` days before ``as_of``, next to what was then spent."""
    cutoff = as_of - dt.timedelta(days=days)
    known = _ledger(spark, folder, cutoff)
    # The model falls back to the same trend. From the same rows, dealt alike, Spark moves them once for both.
    dealt = models.by_category(known.select("user_id", "category", "date", "amount"))
    return outcomes.backtest(models.model_category_spend(known, models.train_category_regressors(known), days),
                             allocation.trend_category_spend(dealt, days), _ledger(spark, folder, as_of), cutoff)


def train_allocation_model(spark, folder):
    return models.train_allocation_model(stats.allocation_features(_ledger(spark, folder)))


# --- streams ----------------------------------------------------------------

def _stream_source(folder: str, table: str) -> str:
    """A pattern, because a stream reads a single file only through one; it fits a folder of files too."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def _entries_source(folder: str) -> str:
    return _stream_source(folder, "new_entries")


def ingest_new_entries(spark, folder, out_path: str | None = None):
    """Run the entry stream to the end of its input; return the accepted entries.

    Restarting with the same ``out_path`` resumes from its checkpoint.
    """
    out_path = out_path or work_path(spark, "entries")
    query = entries.run_ingest(spark, _entries_source(folder), out_path, f"{out_path}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out_path}/accepted").drop("batch_id")


def streaming_scored_entries(spark, folder, out_path: str | None = None):
    """Run the entry stream; return the accepted entries scored on arrival."""
    out_path = out_path or work_path(spark, "entries")
    query = entries.run_ingest(spark, _entries_source(folder), out_path, f"{out_path}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out_path}/scored").drop("batch_id")


def publish_models(spark, folder, models_path: str) -> str:
    """Train the category and the anomaly model, save them under a new version of ``models_path`` and let it serve."""
    version = model_scores.next_version(spark, models_path)
    train_category_model_tables(spark, folder, f"{models_path}/{version}/category")
    train_anomaly_model_tables(spark, folder, f"{models_path}/{version}/anomaly")
    model_scores.publish(spark, models_path, version)
    return version


def streaming_model_scores(spark, folder, models_path: str | None = None, out_path: str | None = None):
    """Run the entry stream; return the valid entries categorised and scored by the models serving under ``models_path``.

    Models are trained first if none are there. Restarting with the same ``out_path`` resumes from its checkpoint.
    """
    models_path, out_path = models_path or work_path(spark, "models"), out_path or work_path(spark, "model-scores")
    if model_scores.published(spark, models_path) is None:
        publish_models(spark, folder, models_path)
    model_scores.run(spark, _entries_source(folder), models_path, out_path, f"{out_path}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{out_path}/scored").drop("batch_id")


def streaming_daily_totals(spark, folder, out_path: str | None = None):
    out_path = out_path or work_path(spark, "daily-totals")
    query = entries.run_daily_totals(spark, _entries_source(folder), out_path, f"{out_path}/_checkpoint")
    query.awaitTermination()
    return entries.latest_values(spark.read.parquet(f"{out_path}/updates"), ["user_id", "day"], ["total", "n"])


def streaming_budget_alerts(spark, folder, as_of: dt.datetime = AS_OF, out_path: str | None = None):
    out_path = out_path or work_path(spark, "budget-stream")
    in_force = _budgets(spark, folder, as_of)
    query = entries.run_budget_alerts(spark, _entries_source(folder), in_force, out_path,
                                      f"{out_path}/_checkpoint", as_of)
    query.awaitTermination()
    return entries.budget_levels(entries.current_spend(spark, out_path), in_force)


def streaming_alert_lifecycle(spark, folder, as_of: dt.datetime = AS_OF, days: int = 30, out_path: str | None = None):
    """Run the streams of alerts and acknowledgements to their end; return every alert's state at ``as_of``.

    Restarting with the same ``out_path`` resumes from its checkpoint, also for another ``as_of``.
    """
    out_path = out_path or work_path(spark, "alert-states")
    alert_states.run(spark, _stream_source(folder, "alerts"), _stream_source(folder, "alert_acks"), out_path,
                     f"{out_path}/_checkpoint", days).awaitTermination()
    return alert_states.states(spark.read.parquet(f"{out_path}/updates"), as_of, days)


# --- composite reports ------------------------------------------------------------------------

def ledger_analysis(spark, folder, models_available: int = 0, out_path: str | None = None):
    """The report per user. It holds each user's top anomalies; ``out_path``/anomalies lists them all."""
    out_path = out_path or work_path(spark, "analysis")
    anomaly.list_anomalies(_ledger(spark, folder)).write.mode("overwrite").parquet(f"{out_path}/anomalies")
    return reports.ledger_analysis(_ledger(spark, folder), models_available)


def dashboard_summary(spark, folder):
    """The dashboard per user. Depletion days come from the user's fitted model, or the linear rule without one."""
    return reports.dashboard_summary(_ledger(spark, folder), _budgets(spark, folder), model_depletion(spark, folder))


def spending_patterns(spark, folder):
    """The report per request. Bodies are parsed once, into a table that every section reads."""
    path = work_path(spark, "pattern-records")
    requests.drop_incomplete_rows(req_source.expense_records(_requests(spark, folder))).write.mode("overwrite").parquet(path)
    return reports.spending_patterns(spark.read.parquet(path).withColumn("row_id", F.col("position").cast("long")))


def ingest_report(spark, folder, as_of: dt.datetime = AS_OF, out_path: str | None = None):
    """The report per upload. It holds each upload's top anomalies; ``out_path``/anomalies lists them all."""
    parse = _uploads(spark, folder)
    cleaned = uploads_table(spark, folder, as_of)
    out_path = out_path or work_path(spark, "ingest_report")
    listed = anomaly.list_anomalies(reports.upload_ledger(cleaned)).withColumnRenamed("user_id", "upload_id")
    listed.write.mode("overwrite").parquet(f"{out_path}/anomalies")
    return reports.ingest_report(uploads.quality_report(parse, cleaned), cleaned, uploads.cleaning_suggestions(cleaned))
