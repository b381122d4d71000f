"""Date parsing and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions import rules


_TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _parse_one(col: Column, pattern: str) -> Column:
    """Wall-clock parse of one format straight to ``timestamp_ntz``.

    The calendar part goes through ``try_to_date`` (strict, so 30 February is
    null) and the time of day is added as an interval after a range check, so no
    time zone -- and no daylight-saving gap -- is involved.
    """
    if "HH:mm:ss" not in pattern:
        return F.try_to_date(col, pattern).cast("timestamp_ntz")
    date_pattern = pattern.split("HH:mm:ss")[0].rstrip(" ").removesuffix("'T'")
    width = len(date_pattern.replace("'", ""))
    day = F.try_to_date(F.substring(col, 1, width), date_pattern)
    clock = F.substring(col, width + 2, 8)
    offset = F.make_dt_interval(F.lit(0), F.substring(clock, 1, 2).cast("int"), F.substring(clock, 4, 2).cast("int"),
                                F.substring(clock, 7, 2).cast("int"))
    return F.when(clock.rlike(_TIME_OF_DAY), day.cast("timestamp_ntz") + offset)


def parse_date(col: Column, formats=None) -> Column:
    """Naive timestamp from text, trying each accepted format in order.

    A format applies only when the whole value has its shape and names a real
    calendar date, so 2024-02-30 and words give null.
    """
    # Formats sharing a shape (MM/dd/yyyy and dd/MM/yyyy) are tried in order under one shape test;
    # different shapes exclude each other, so testing each shape once keeps the list's precedence.
    by_shape: dict[str, list[str]] = {}
    for pattern, shape in (formats or rules.DATE_FORMATS):
        by_shape.setdefault(shape, []).append(pattern)
    out = None
    for shape, patterns in by_shape.items():
        tries = [_parse_one(col, p) for p in patterns]
        parsed = tries[0] if len(tries) == 1 else F.coalesce(*tries)
        out = F.when(col.rlike(shape), parsed) if out is None else out.when(col.rlike(shape), parsed)
    return out


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from start to end (floor of the elapsed time)."""
    return F.timestamp_diff("DAY", start, end)


def weekday(col: Column) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(col)


def day_name(col: Column) -> Column:
    return F.date_format(col, "EEEE")


def month_name(col: Column) -> Column:
    return F.date_format(col, "MMMM")


def is_weekend(col: Column) -> Column:
    return F.weekday(col) >= 5


def moment(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime (or a date, at midnight).

    Built from the wall-clock text, so neither the machine's nor the session's
    time zone can shift it.
    """
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00.000000")
    return F.lit(text).cast("timestamp_ntz")


def day_literal(value) -> Column:
    """A ``date`` literal from its calendar text."""
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")
