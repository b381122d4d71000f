"""Manually entered expenses, categorised and scored on arrival by fitted models.

Models are saved under a version, which serves once it is published. Each batch takes the newest one and notes it before
it scores anything, so a batch that is repeated after a stop uses the same models again, and results never change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.scoring import consequences
from ledgerflow.operators import forest, textmodel
from ledgerflow.sources.tables import read_if_present
from ledgerflow.streaming import entries


def published(spark: SparkSession, models: str) -> str | None:
    """The newest version under ``models`` that serves."""
    ready = read_if_present(spark, f"{models}/published")
    return ready and ready.agg(F.max("version")).first()[0]


def next_version(spark: SparkSession, models: str) -> str:
    return f"v{int((published(spark, models) or 'v0')[1:]) + 1:06d}"


def publish(spark: SparkSession, models: str, version: str) -> None:
    """Let the models saved under ``models``/``version`` serve."""
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{models}/published")


def categorize(valid: DataFrame, path: str) -> DataFrame:
    """Valid entries with a ``category`` and its ``category_confidence``: as given, or the classifier's if null, empty or 'Other'."""
    missing = F.col("given").isNull() | F.col("given").isin("", "Other")
    rows = valid.select("entry_id", "user_id", F.col("_date").alias("date"), "amount", "description", F.col("category").alias("given"))
    unnamed = textmodel.with_predicted_category(rows.where(missing), textmodel.TextModel.load(valid.sparkSession, f"{path}/category/model"))
    named = rows.where(~missing).withColumns({"category": F.col("given"), "confidence": F.lit(1.0)}).unionByName(unnamed)
    return named.withColumnRenamed("confidence", "category_confidence").drop("given", "description")


def judge(named: DataFrame, path: str) -> DataFrame:
    """Categorised entries with their anomaly flag, its confidence and what follows from them."""
    spark, rows = named.sparkSession, named.withColumnRenamed("entry_id", "row_id")
    flags = forest.detect(spark, rows, *forest.load(spark, f"{path}/anomaly/model")).drop("decision")
    return rows.join(flags, "row_id").select(F.col("row_id").alias("entry_id"), "user_id", "category", "category_confidence", "is_anomaly", "confidence", *consequences())


def scorer(spark: SparkSession, models: str, out: str) -> Callable[[DataFrame, int], None]:
    """A sink that scores each batch by the newest models, or by those that it used before."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        noted = entries.batch_path(f"{out}/versions", batch_id)
        used = read_if_present(spark, noted)
        if used is None:
            spark.createDataFrame([(published(spark, models),)], "version string").coalesce(1).write.mode("overwrite").parquet(noted)
            used = spark.read.parquet(noted)
        version = used.first()["version"]
        named = categorize(batch.where("reason is null"), f"{models}/{version}").persist()  # read for its features and for its rows
        judge(named, f"{models}/{version}").withColumn("model_version", F.lit(version)) \
            .write.mode("overwrite").parquet(entries.batch_path(f"{out}/scored", batch_id))
        named.unpersist()
    return sink


def run(spark: SparkSession, source: str, models: str, out: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream; results go to ``out``/scored, one folder per batch. ``models`` needs a published version."""
    stream = entries.validate(entries.dedup_retries(entries.read_entries(spark, source, max_files_per_trigger)))
    writer = stream.writeStream.foreachBatch(scorer(spark, models, out)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
