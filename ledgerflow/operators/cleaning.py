"""From stored expenses to the analysis ledger.

The ledger keeps rows with a finite positive amount dated no later than
``as_of``, with cleaned descriptions, standard categories, per-user IQR outlier
flags (quartiles over all kept rows, copies included) and repeated
transactions removed (smallest id kept). Most analytics read it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import dates, text
from ledgerflow.functions.numeric import positive_amount
from ledgerflow.operators.ordering import in_position

LEDGER_COLUMNS = ["user_id", "row_id", "date", "amount", "description", "category", "is_outlier", "position"]
#: Quantile sketches err by at most one in so many ranks.
SKETCH_ACCURACY = 10_000
#: Expenses that one task joins with quartiles and searches for copies; it sorts them in memory.
TASK_ROWS = 250_000


def valid_expenses(expenses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows with a finite amount > 0 and a date no later than ``as_of``."""
    return expenses.filter(positive_amount(F.col("amount")) & (F.col("date") <= dates.moment(as_of)))


def clean_descriptions(expenses: DataFrame) -> DataFrame:
    return text.with_clean_description(expenses.select("id", "description"))


def canonicalize_categories(expenses: DataFrame) -> DataFrame:
    """One row per distinct stored label with its standard category."""
    labels = expenses.select(F.col("category").alias("raw_category")).distinct()
    return text.with_canonical_category(labels, "raw_category", "category")


def exact_quantiles(rows: DataFrame, probs: dict[str, float], key: str = "user_id", value: str = "amount",
                    few_keys: bool = False) -> DataFrame:
    """Per key: the quantiles ``probs`` (name -> p) of ``value``, interpolating linearly at p*(n-1). Nulls don't count.

    Values are selected, not sorted. A sketch first gives each key a narrow range around every quantile. Then values
    within a range are counted one by one and all others by the gap they lie in, which yields exact ranks. Keys with
    at most ``SKETCH_ACCURACY`` values have all of them counted. With ``few_keys`` the ranges go to the values, which
    otherwise are brought together by key.
    """
    rows = rows.select(key, value).where(F.col(value).isNotNull())
    margin = 3 / SKETCH_ACCURACY  # the sketch's own error, and a rank or two for the neighbours
    edges = [min(1.0, max(0.0, p + side)) for p in probs.values() for side in (-margin, margin)]
    ranges = rows.groupBy(key).agg(F.count("*").alias("_n"), F.percentile_approx(value, F.array(*map(F.lit, edges)), SKETCH_ACCURACY).alias("_edges"))
    ranges = ranges.hint("broadcast" if few_keys else "merge")
    least, most = ([F.col("_edges")[k] for k in range(start, len(edges), 2)] for start in (0, 1))
    v, few = F.col(value), F.col("_n") <= SKETCH_ACCURACY
    near = reduce(Column.__or__, (v.between(a, b) for a, b in zip(least, most)), few)
    passed = reduce(Column.__add__, ((v >= a).cast("int") + (v > b).cast("int") for a, b in zip(least, most)))
    counted = (rows.join(ranges, key).groupBy(key, "_n", F.when(few, 0).otherwise(passed).alias("_gap"), F.when(near, v).alias("_value"))
               .agg(F.count("*").alias("_count")))
    upto = F.sum("_count").over(Window.partitionBy(key).orderBy("_gap", "_value"))

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, F.struct("_gap", "_value")))["_value"]

    picks, found = [], []
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("_n") - 1)
        picks += [at(F.floor(h)).alias(f"_{name}_lo"), at(F.ceil(h)).alias(f"_{name}_hi"), F.max(h - F.floor(h)).alias(f"_{name}_f")]
        lo, hi, f = (F.col(f"_{name}_{x}") for x in ("lo", "hi", "f"))
        outside = F.raise_error(F.lit("a quantile lies outside the range of its sketch")).cast("double")
        found.append(F.when(lo.isNull() | hi.isNull(), outside).otherwise((lo * (1 - f) + hi * f).cast("double")).alias(name))
    return counted.withColumn("_upto", upto).groupBy(key).agg(*picks).select(key, *found)


def iqr_bounds(rows: DataFrame, key: str = "user_id", value: str = "amount", exact: bool = True) -> DataFrame:
    """Per key: q1 and q3 of ``value``; exact, or from a bounded quantile sketch."""
    if exact:
        return exact_quantiles(rows, {"q1": 0.25, "q3": 0.75}, key, value)
    return rows.groupBy(key).agg(
        F.percentile_approx(value, F.array(F.lit(0.25), F.lit(0.75)), SKETCH_ACCURACY).alias("_q"),
    ).select(key, F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("q3"))


def flag_outliers(rows: DataFrame, bounds: DataFrame, key: str = "user_id", value: str = "amount") -> DataFrame:
    """Join quartiles back and flag values beyond three IQRs outside them."""
    iqr = F.col("q3") - F.col("q1")
    # Without the hint Spark may send the rows through the driver if they compress well.
    return rows.join(bounds.hint("merge"), key).withColumn(
        "is_outlier", (F.col(value) < F.col("q1") - 3 * iqr) | (F.col(value) > F.col("q3") + 3 * iqr))


def dedup_transactions(rows: DataFrame, key_cols=("user_id", "date", "amount", "description"),
                       id_col: str = "id") -> DataFrame:
    """Keep the row with the smallest id among rows equal on ``key_cols``.

    A grouped ``min(struct(id, ...))`` combines copies on the map side, so even a
    group of copies holding a large share of all rows never lands whole on one task.
    """
    key_cols = list(key_cols)
    rest = [c for c in rows.columns if c not in key_cols and c != id_col]
    picked = rows.groupBy(*key_cols).agg(F.min(F.struct(id_col, *rest)).alias("_kept"))
    return picked.select(*key_cols, *[F.col(f"_kept.{c}").alias(c) for c in [id_col, *rest]])


def build_ledger(expenses: DataFrame, as_of: dt.datetime, outliers: bool = True, position: bool = True,
                 exact_quartiles: bool = True) -> DataFrame:
    """The analysis ledger. ``outliers`` and ``position`` can be skipped when a report needs neither."""
    kept = valid_expenses(expenses, as_of).select("id", "user_id", "date", "amount", "description", "category")
    kept = text.with_canonical_category(text.with_clean_description(kept))
    if outliers:
        bounds, tasks = iqr_bounds(kept, exact=exact_quartiles), expenses.count() // TASK_ROWS
        # Repetitive rows compress so well that Spark would give far too many of them to one task.
        if tasks > expenses.sparkSession.sparkContext.defaultParallelism:
            kept, bounds = (x.repartition(tasks, "user_id") for x in (kept, bounds))
        kept = flag_outliers(kept, bounds).drop("q1", "q3")
    else:
        kept = kept.withColumn("is_outlier", F.lit(None).cast("boolean"))
    ledger = dedup_transactions(kept).withColumnRenamed("id", "row_id")
    if position:
        ledger = in_position(ledger, "user_id", ["date", "row_id"])
    else:
        ledger = ledger.withColumn("position", F.lit(None).cast("long"))
    return ledger.select(*LEDGER_COLUMNS)


def dropped_counts(expenses: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per user, rows dropped by reason: bad amount, future date, duplicate."""
    bad_amount = ~positive_amount(F.col("amount"))
    future = ~bad_amount & (F.col("date") > dates.moment(as_of))
    per_user = expenses.groupBy("user_id").agg(
        F.count_if(bad_amount).alias("bad_amount"),
        F.count_if(future).alias("future_date"),
        F.count_if(~bad_amount & ~future).alias("_kept"),
    )
    ledger_n = ledger.groupBy("user_id").agg(F.count(F.lit(1)).alias("_ledger"))
    return (per_user.join(ledger_n, "user_id", "left")
            .select("user_id", "bad_amount", "future_date",
                    (F.col("_kept") - F.coalesce(F.col("_ledger"), F.lit(0))).alias("duplicate")))


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Store the ledger clustered by user so per-user reads touch few files.

    ``build_ledger`` gives rows with positions ranged and sorted by (user, date, row_id), and they are
    stored as they come: each file holds a contiguous user range, so Parquet min/max statistics prune
    per-user reads, and a user with very many rows spans several files instead of one oversized task.
    No directory per user is made, which would not scale to millions of users.
    """
    ledger.write.mode("overwrite").parquet(path)
