"""A stored ledger that is brought up to date for the users concerned only.

Every refresh adds a layer with the whole ledgers of the users it touches; the rows of all others stay where they are.
An index, one row per user, names the layer that holds each user's ledger. It is written last: until then readers see
the state before, and a rerun after a stop writes the unfinished layer anew.

Under the store's path lie ``rows``, ``index``, ``changes`` and the ids ``touched``, each with a folder per layer. A layer is named by the time
that it brings the ledger to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.operators import cleaning
from ledgerflow.sources.tables import read_if_present

EPOCH = dt.datetime(1970, 1, 1)
SAME_ROW = ["user_id", "row_id", "date", "amount", "description"]


def layer_path(path: str, kind: str, as_of: dt.datetime) -> str:
    return f"{path}/{kind}/layer={(as_of - EPOCH) // dt.timedelta(microseconds=1)}"


def refreshed_to(spark: SparkSession, path: str) -> dt.datetime | None:
    """The time that the ledger stored under ``path`` is at, or None if there is none."""
    index = read_if_present(spark, f"{path}/index")
    newest = index and index.agg(F.max("layer")).first()[0]
    return None if newest is None else EPOCH + dt.timedelta(microseconds=newest)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger as of its last refresh."""
    index = spark.read.parquet(layer_path(path, "index", refreshed_to(spark, path)))
    rows = spark.read.parquet(f"{path}/rows")
    return rows.join(index, (rows["user_id"] == index["owner"]) & (rows["layer"] == index["held_in"])).select(cleaning.LEDGER_COLUMNS)


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows ``added``, ``removed`` or ``reflagged`` (another outlier flag) between two states of a ledger."""
    old = before.select(*SAME_ROW, F.struct("category", "is_outlier").alias("old"))
    new = after.select(*SAME_ROW, F.struct("category", "is_outlier").alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old.is_outlier") != F.col("new.is_outlier"), "reflagged"))
    kept = F.coalesce("new", "old")
    return (old.join(new, SAME_ROW, "full").withColumn("change", change).where("change is not null")
            .select("user_id", "row_id", "change", "date", "amount", "description", kept["category"].alias("category"), kept["is_outlier"].alias("is_outlier")))


def refresh(expenses: DataFrame, path: str, as_of: dt.datetime) -> DataFrame:
    """Bring the ledger stored under ``path`` to ``as_of`` and return what changed; the first time, build it.

    The ledger at a time covers the expenses loaded (``created_at``) by then. Users are touched by valid expenses that were
    loaded, or came due, since the last refresh; only their expenses are cleaned and ranked.
    """
    spark = expenses.sparkSession
    since = refreshed_to(spark, path)
    changes = layer_path(path, "changes", as_of)
    if since == as_of:
        return spark.read.parquet(changes)
    if since and since > as_of:
        raise ValueError(f"the stored ledger is at {since} already, after {as_of}")
    loaded = expenses.where(F.col("created_at") <= dates.moment(as_of))
    valid = cleaning.valid_expenses(loaded, as_of)
    if since:
        valid = valid.where((F.col("created_at") > dates.moment(since)) | (F.col("date") > dates.moment(since)))
    touched_path = layer_path(path, "touched", as_of)
    valid.select("user_id").where("user_id is not null").distinct().write.mode("overwrite").parquet(touched_path)
    touched = spark.read.parquet(touched_path)

    rows = layer_path(path, "rows", as_of)
    cleaning.write_ledger(cleaning.build_ledger(loaded.join(touched, "user_id", "left_semi"), as_of), rows)
    after, index = spark.read.parquet(rows), touched.select(F.col("user_id").alias("owner"), F.lit(int(rows.rpartition("=")[2])).alias("held_in"))
    if since:
        before = read_ledger(spark, path).join(touched, "user_id", "left_semi")
        index = index.union(spark.read.parquet(layer_path(path, "index", since)).join(index, "owner", "left_anti"))
    else:
        before = after.limit(0)
    differences(before, after).write.mode("overwrite").parquet(changes)
    index.write.mode("overwrite").parquet(layer_path(path, "index", as_of))
    return spark.read.parquet(changes)
