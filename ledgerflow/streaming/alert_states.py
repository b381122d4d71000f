"""The state of every alert, kept current while alerts and acknowledgements stream in, in any order.

An alert is open for some days from its time on. An acknowledgement closes the user's alerts that are open at its own time:
all of them, or the earliest one with the id that it names. Which acknowledgement closed an alert first is kept as state.

Time alone expires an alert, also where nothing further arrives for its user: :func:`states` compares what is stored with the
moment asked about. Earlier moments can be asked about too, and a late acknowledgement still counts.

What arrived is stored, and each batch works out anew only the users and periods that it concerns. A period has as many days as
an alert stays open, so an acknowledgement concerns two periods at most and a user's long history is split over many groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.operators.alerts import ALERT_COLUMNS, ALERT_SCHEMA
from ledgerflow.streaming.entries import batch_path, latest_values

ACK_SCHEMA = "ack_id long, user_id long, alert_id string, acked_at timestamp_ntz"
DETAILS = ["id", "user_id", "type", "severity", "timestamp", "stored_closed", "acked_at"]


def arrivals(alerts: DataFrame, acks: DataFrame, days: int = 30) -> DataFrame:
    """Alerts and acknowledgements as rows of one ``kind`` each (alert, closed or ack), with the ``period`` of their time.

    ``alert`` tells alerts apart; repeated rows are the same one. Alerts that were stored as acknowledged or archived are
    closed. Rows without a time are left out.
    """
    closed = F.coalesce(F.col("acknowledged") | F.col("archived"), F.lit(False))
    none = F.lit(None).cast("string")
    rows = alerts.select(
        "user_id", F.when(closed, "closed").otherwise("alert").alias("kind"),
        F.sha2(F.to_json(F.struct(*ALERT_COLUMNS), {"ignoreNullFields": "false"}), 256).alias("alert"), "id", "type", "severity", "timestamp")
    rows = rows.union(acks.select("user_id", F.lit("ack"), none, "alert_id", none, none, "acked_at"))
    period = F.floor(F.date_diff(F.col("timestamp").cast("date"), F.lit(dt.date(1970, 1, 1))) / max(days, 1))
    return rows.where("timestamp is not null").withColumn("period", period)


def by_group(rows: DataFrame) -> DataFrame:
    """Open alerts and acknowledgements, each with every period (``group``) for whose alerts it matters.

    Alerts matter to the next period too, as ``earlier`` ones that an acknowledgement by id may mean.
    """
    def to(periods_on: int, kind: str) -> F.Column:
        return F.struct((F.col("period") + periods_on).alias("group"), F.lit(kind).alias("kind"))

    places = F.when(F.col("kind") == "ack", F.array(to(0, "ack"), to(-1, "ack"))).otherwise(F.array(to(0, "alert"), to(1, "earlier")))
    return rows.where("kind <> 'closed'").withColumn("_to", F.explode(places)).withColumn("kind", F.col("_to.kind")) \
        .withColumn("group", F.col("_to.group")).drop("_to")


def first_acks(grouped: DataFrame, days: int = 30) -> DataFrame:
    """The alerts among the rows of whole groups, with the time ``acked_at`` at which each was first acknowledged.

    Going back in time, the last acknowledgement passed is the next one after an alert, and the last alert passed is the
    earliest that was still open at an acknowledgement.
    """
    open_for, time, ack = F.make_dt_interval(F.lit(days)), F.col("timestamp"), F.col("kind") == "ack"
    named = ack & F.col("id").isNotNull()
    group = ["user_id", "group"]

    def passed(value: F.Column, keys: list[str], *order: F.Column) -> F.Column:
        return F.min(value).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))

    earliest = passed(F.when(~ack, time), [*group, "id"], F.when(ack, time - open_for).otherwise(time).desc(), ack)
    rows = grouped.withColumn("_earliest", earliest) \
        .withColumn("_meant", F.when(~ack, time).when(named & (F.col("_earliest") <= time), F.col("_earliest"))) \
        .withColumn("_named", F.min(F.when(named, time)).over(Window.partitionBy(*group, "id", "_meant"))) \
        .withColumn("_next", passed(F.when(ack & ~named, time), group, time.desc(), ~ack))
    acked = F.least("_named", F.when(F.col("_next") <= time + open_for, F.col("_next")))
    return rows.where("kind = 'alert'").withColumn("acked_at", acked).withColumn("stored_closed", F.lit(False)) \
        .select("alert", *DETAILS).distinct()


def follow(new: DataFrame, known: DataFrame, days: int = 30) -> DataFrame:
    """The alerts concerned by ``new`` arrivals as they now are; ``known`` holds all arrivals, the new ones included."""
    concerned = by_group(new).select(F.col("user_id").alias("_user"), F.col("group").alias("_group")).distinct()
    first, last = concerned.agg(F.min("_group"), F.max("_group")).first()
    closed = new.where("kind = 'closed'").withColumns({"stored_closed": F.lit(True), "acked_at": F.lit(None).cast("timestamp_ntz")}) \
        .select("alert", *DETAILS)
    if first is None:
        return closed
    near = by_group(known.where(F.col("period").between(first - 1, last + 1)))
    whole = near.join(concerned, near["user_id"].eqNullSafe(F.col("_user")) & (near["group"] == F.col("_group")), "left_semi")
    return first_acks(whole, days).union(closed)


def run(spark: SparkSession, alerts: str, acks: str, out: str, checkpoint: str, days: int = 30, available_now: bool = True,
        max_files_per_trigger: int | None = None):
    """Start the stream from folders (or patterns) of alert and acknowledgement files. What arrives is kept in ``out``/arrived,
    and the alerts it concerns go to ``out``/updates, one folder per batch. A checkpoint keeps to the ``days`` that it began with."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = arrivals(reader.schema(ALERT_SCHEMA).parquet(alerts), reader.schema(ACK_SCHEMA).parquet(acks), days)

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = batch_path(f"{out}/arrived", batch_id)
        batch.sortWithinPartitions("period").write.mode("overwrite").parquet(arrived)  # sorted, so that other periods are skipped
        updates = follow(spark.read.parquet(arrived), spark.read.parquet(f"{out}/arrived"), days)
        updates.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(batch_path(f"{out}/updates", batch_id))

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def states(updates: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Every alert up to ``as_of`` as it then was: ``status`` is closed (stored so), acknowledged, expired or active."""
    now, ends = dates.moment(as_of), F.col("timestamp") + F.make_dt_interval(F.lit(days))
    known = latest_values(updates, ["alert"], DETAILS).where(F.col("timestamp") <= now)
    status = (F.when(F.col("stored_closed"), "closed").when(F.col("acked_at") <= now, "acknowledged")
              .when(ends < now, "expired").otherwise("active"))
    closed_at = F.when(F.col("status") == "acknowledged", F.col("acked_at")).when(F.col("status") == "expired", ends)
    return known.withColumn("status", status).select("id", "user_id", "type", "severity", "timestamp", "status", closed_at.alias("closed_at"))
