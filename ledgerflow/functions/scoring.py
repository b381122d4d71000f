"""Rule-based anomaly scoring: fixed normal ranges per category, or the amount alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions import rules


def threshold_flag(amount: Column, category: Column | None = None, use_category: bool = True,
                   ranges: dict | None = None) -> tuple[Column, Column]:
    """(is_anomaly, confidence) of an amount, judged by its category's normal range when known.

    Without a category (or when told not to use it): outside [10, 10000] is
    (true, 0.7), else (false, 0.3). A known category, any case: below its range
    (true, 0.8), above it (true, 0.9). Anything else, Other included, (false, 0.2).
    """
    general = (amount < rules.GENERAL_LOW) | (amount > rules.GENERAL_HIGH)
    general_conf = F.when(general, F.lit(0.7)).otherwise(F.lit(0.3))
    if not use_category or category is None:
        return general, general_conf
    no_cat = category.isNull() | (category == "")
    lowered = F.lower(category)
    flag = F.when(no_cat, general)
    conf = F.when(no_cat, general_conf)
    for name, (low, high) in (ranges or rules.NORMAL_RANGES).items():
        known = lowered == F.lit(name.lower())
        flag = flag.when(known, (amount < low) | (amount > high))
        conf = conf.when(known & (amount < low), F.lit(0.8)).when(known & (amount > high), F.lit(0.9))
    return flag.otherwise(F.lit(False)), conf.otherwise(F.lit(0.2))


def consequences(high: float = 0.7, review_amount: float = 1000.0) -> list[Column]:
    """``level``, ``is_essential`` and ``review`` (flagged or above ``review_amount``) of rows scored with ``is_anomaly`` and ``confidence``."""
    flagged = F.col("is_anomaly")
    return [F.when(flagged & (F.col("confidence") > high), "high").when(flagged, "medium").otherwise("normal").alias("level"),
            F.col("category").isin(*rules.ESSENTIAL).alias("is_essential"), (flagged | (F.col("amount") > review_amount)).alias("review")]
