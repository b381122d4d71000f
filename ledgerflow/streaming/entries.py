"""Manually entered expenses as a stream.

Entries are validated and client retries counted once, however late they arrive; the ids seen
so far are kept in RocksDB, on the executors' disks. Every sink is written
per micro-batch under ``batch_id=<n>`` with overwrite, so a batch replayed after
a restart from the checkpoint replaces its own output instead of adding to it.
Aggregates are emitted in update mode and kept as a log of updates whose
latest value per key is the current result, so late entries for earlier days
simply produce a newer value for that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import dates, text
from ledgerflow.functions.dates import parse_date
from ledgerflow.functions.numeric import exact_sum, is_finite
from ledgerflow.functions.scoring import consequences, threshold_flag
from ledgerflow.sources.tables import read_if_present

ENTRY_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()), T.StructField("date", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
])


def read_entries(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of entry files. ``source`` is a folder of files, or a pattern for files and folders of them."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(ENTRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def validate(entries: DataFrame) -> DataFrame:
    """Add the parsed date and the first failed check (null when the entry is valid)."""
    parsed = entries.withColumn("_date", parse_date(text.strip_ws(F.col("date"))))
    reason = (F.when(~is_finite(F.col("amount")) | (F.col("amount") <= 0), "bad_amount")
              .when(F.col("description").isNull() | (F.col("description") == ""), "missing_description")
              .when(F.col("_date").isNull(), "bad_date"))
    return parsed.withColumn("reason", reason)


def dedup_retries(entries: DataFrame) -> DataFrame:
    """One row per entry id. Without a watermark no late entry is lost."""
    return entries.dropDuplicates(["entry_id"])


def accepted(validated: DataFrame, *extra: str) -> DataFrame:
    """Valid entries with a missing, empty or 'Other' category filled from the description keywords; ``extra`` columns stay."""
    ok = validated.filter(F.col("reason").isNull())
    fill = F.col("category").isNull() | (F.col("category") == "") | (F.col("category") == "Other")
    filled = text.with_keyword_category(ok, "description", "_kw")
    return filled.select("entry_id", "user_id", F.col("_date").alias("date"), "amount", "description",
                         F.when(fill, F.col("_kw")).otherwise(F.col("category")).alias("category"),
                         F.when(fill, "predicted").otherwise("given").alias("category_source"), *extra)


def scored(entries: DataFrame, high: float = 0.7, review_amount: float = 1000.0) -> DataFrame:
    """Accepted entries scored on arrival: the category-range anomaly flag and confidence, a level,
    the essential flag and whether the entry needs review (flagged or above ``review_amount``)."""
    flag, conf = threshold_flag(F.col("amount"), F.col("category"), True)
    out = entries.withColumn("is_anomaly", flag).withColumn("confidence", conf)
    return out.select("entry_id", "user_id", "date", "amount", "category", "is_anomaly", "confidence", *consequences(high, review_amount))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def run_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True):
    """Start the ingest stream: ``out``/accepted and ``out``/quarantined, one folder per batch."""
    stream = validate(dedup_retries(read_entries(spark, source)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepted(batch).write.mode("overwrite").parquet(batch_path(f"{out}/accepted", batch_id))
        scored(spark.read.parquet(batch_path(f"{out}/accepted", batch_id))) \
            .write.mode("overwrite").parquet(batch_path(f"{out}/scored", batch_id))
        batch.filter(F.col("reason").isNotNull()).select("entry_id", "user_id", "submitted_at", "reason") \
            .write.mode("overwrite").parquet(batch_path(f"{out}/quarantined", batch_id))
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def as_expenses(accepted_entries: DataFrame) -> DataFrame:
    """Accepted entries as ledger input. Their ids are made negative, apart from those of stored expenses."""
    return accepted_entries.select((-F.col("entry_id") - 1).alias("id"), "user_id", "date", "amount", "description", "category")


def run_daily_totals(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True):
    """Per user and day of the expense: total and count, updated as entries (also late ones) arrive."""
    valid = accepted(validate(dedup_retries(read_entries(spark, source))))
    totals = valid.groupBy("user_id", F.to_date("date").alias("day")).agg(
        exact_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("n"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(batch_path(f"{out}/updates", batch_id))

    writer = totals.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_values(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest value per key in a log of updates (one grouped aggregate)."""
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def budget_levels(spend: DataFrame, budgets: DataFrame, warning: float = 0.7, critical: float = 0.9) -> DataFrame:
    j = spend.join(budgets, "user_id").withColumn("_ratio", F.col("spent") / F.col("budget"))
    severity = F.when(F.col("_ratio") >= critical, "critical").when(F.col("_ratio") >= warning, "warning")
    return j.select("user_id", "spent", "budget", (F.lit(100.0) * F.col("_ratio")).alias("percentage"),
                    severity.alias("severity")).filter(F.col("severity").isNotNull())


def run_budget_alerts(spark: SparkSession, source: str, budgets: DataFrame, out: str, checkpoint: str,
                      as_of: dt.datetime, available_now: bool = True):
    """Running spend per user against the budget; an alert is appended once per level reached.

    Alert ids are (user, level, as_of date), and each batch appends only ids not
    yet in the log, so replays and restarts add no duplicates.
    """
    valid = accepted(validate(dedup_retries(read_entries(spark, source))))
    spend = valid.groupBy("user_id").agg(exact_sum(F.col("amount")).alias("spent"))
    log_path = f"{out}/alerts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch", F.lit(batch_id))
        batch.write.mode("overwrite").parquet(batch_path(f"{out}/updates", batch_id))
        levels = budget_levels(batch.select("user_id", "spent"), budgets)
        candidates = levels.select(
            F.concat_ws(":", F.lit("budget_stream"), F.col("user_id").cast("string"), F.col("severity"),
                        F.lit(as_of.strftime("%Y%m%d"))).alias("id"),
            "user_id", F.lit("budget").alias("type"), "severity",
            F.concat(F.lit("Budget "), F.col("severity")).alias("title"),
            F.concat(F.format_number("percentage", 1), F.lit("% of the budget used.")).alias("message"),
            dates.moment(as_of).alias("timestamp"),
            F.to_json(F.struct("spent", "budget", "percentage")).alias("data"),
            F.lit(False).alias("acknowledged"), F.lit(False).alias("archived"))
        logged = read_if_present(spark, log_path)
        if logged is not None:
            # Ids written by earlier batches; this batch's own folder is replaced, so a replay re-adds its rows.
            candidates = candidates.join(logged.filter(F.col("batch_id") != batch_id).select("id"), "id", "left_anti")
        candidates.write.mode("overwrite").parquet(batch_path(log_path, batch_id))

    writer = spend.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_spend(spark: SparkSession, out: str) -> DataFrame:
    return latest_values(spark.read.parquet(f"{out}/updates"), ["user_id"], ["spent"])

