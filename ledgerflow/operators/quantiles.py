"""Typical amounts of any span of days, from small summaries of each day.

A day's summary is a quantile sketch that merges with others. It holds up to about ``K`` amounts as they are and samples
beyond that; a merged one then errs by some 0.2 % in rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 2000
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def daily_summaries(ledger: DataFrame) -> DataFrame:
    """(user_id, day, n, sketch) for each day with expenses."""
    return ledger.groupBy("user_id", F.to_date("date").alias("day")).agg(F.count("*").alias("n"), F.kll_sketch_agg_double("amount", K).alias("sketch"))


def merged(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """For each of ``keys`` the exact number of amounts, and their quartiles, each one of the amounts.

    Filter ``summaries`` by ``day`` before to ask for a span of days.
    """
    found = summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", K).alias("sketch"))
    at = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, QUARTILES.values())))
    return found.withColumns({name: at[k] for k, name in enumerate(QUARTILES)}).drop("sketch")


def typical_amounts(summaries: DataFrame) -> DataFrame:
    """Quartiles of each user's expenses per month, per year and over all time."""
    starts = {"month": F.trunc("day", "month"), "year": F.trunc("day", "year"), "all": F.lit(None).cast("date")}
    periods = F.array(*(F.struct(F.lit(name).alias("period"), day.alias("start_date")) for name, day in starts.items()))
    return merged(summaries.select("user_id", "n", "sketch", F.inline(periods)), "user_id", "period", "start_date")
