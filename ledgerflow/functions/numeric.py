"""Rounding and safe arithmetic that give the same answer on every engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int = 2) -> Column:
    """Half-up rounding with a small bias: floor(x * 10^p + 0.5 + 1e-6) / 10^p.

    Spark's ``round`` and Python's differ at binary ties; this one formula is
    used everywhere a rounded figure is reported.
    """
    scale = 10 ** places
    return (F.floor(col * F.lit(float(scale)) + F.lit(0.5 + 1e-6)) / F.lit(float(scale))).cast("double")


def round2(col: Column) -> Column:
    return round_half_up(col, 2)


def round1(col: Column) -> Column:
    return round_half_up(col, 1)


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def positive_amount(col: Column) -> Column:
    """Finite and strictly positive (``NaN > 0`` is true in Spark, so NaN is tested first)."""
    return is_finite(col) & (col > 0)


def exact_sum(col: Column) -> Column:
    """Order-independent sum of amounts: summed as decimal, returned as double."""
    return F.sum(col.cast("decimal(24,6)")).cast("double")


def exact_mean(col: Column) -> Column:
    """Mean of the non-null values as an exact decimal sum divided by their count (null when none)."""
    return F.try_divide(exact_sum(col), F.count(col))
