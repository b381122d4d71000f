"""Hand-built cases on both sides of every rule boundary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import amounts, dates, numeric, scoring, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("MCDONALDS lunch ", "McDonald's lunch"),
    ("McDonald's drive thru", "McDonald's drive thru"),
    ("\t uber  ride\t", "Uber  ride"),
    ("starbuck coffee", "Starbucks coffee"),
    ("ubereats", "ubereats"),
    ("nan", "Unknown Expense"),
    ("   ", "Unknown Expense"),
    ("", "Unknown Expense"),
    (None, "Unknown Expense"),
    ("amazon_prime", "amazon_prime"),
    ("apple-store", "Apple-store"),
    ("éamazon", "éamazon"),
    ("netflix netflix", "Netflix Netflix"),
])
def test_clean_description(spark, raw, expected):
    assert one(spark, text.clean_description, raw) == expected
    assert one(spark, text.clean_description, expected) == expected  # cleaning is idempotent


@pytest.mark.parametrize("raw,expected", [
    (" FOOD ", "Food"), ("Headphones", "Bills"), ("Transport", "Other"), ("groceries", "Food"),
    ("Food & Dining", "Food"), ("utilities", "Bills"), ("misc", "Other"), ("", "Other"), (None, "Other"),
    ("\tother\t", "Other"), ("EDUCATION", "Education"), ("Online Shopping", "Shopping"),
])
def test_canonical_category(spark, raw, expected):
    assert one(spark, text.canonical_category, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("Chocolate", "Travel"), ("Training", "Travel"), ("Pizza night", "Food"), ("netflix", "Entertainment"),
    ("amazon prime", "Entertainment"), ("amazon order", "Shopping"), ("random", "Other"), (None, "Other"),
])
def test_keyword_category(spark, raw, expected):
    assert one(spark, text.keyword_category, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("$1,200.50", 1200.5), ("(200)", 200.0), ("Rs. 500", 0.5), ("1.234,56", 1.23456), ("12d", 12.0),
    ("1.2e+03", 1200.0), ("1.2.3", None), ("inf", None), ("NaN", None), ("-45", -45.0), ("0", 0.0),
    ("₹250", 250.0), ("abc", None),
])
def test_parse_amount(spark, raw, expected):
    assert one(spark, amounts.parse_amount, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2024-03-05", dt.datetime(2024, 3, 5)), ("03/05/2024", dt.datetime(2024, 3, 5)),
    ("13/02/2024", dt.datetime(2024, 2, 13)), ("2024-02-30", None), ("05-03-2024", dt.datetime(2024, 3, 5)),
    ("2024/03/05", dt.datetime(2024, 3, 5)), ("2024-03-05 10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("2024-03-05T10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)), ("yesterday", None), ("2024-3-5", None),
])
def test_parse_date(spark, raw, expected):
    assert one(spark, dates.parse_date, raw) == expected


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(dates.elapsed_days(F.col("a"), F.col("b")).alias("d")).first()["d"] == 0


def test_round_half_up(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (-0.5,)], "v double")
    assert [r["r"] for r in df.select(numeric.round2(F.col("v")).alias("r")).collect()] == [2.68, 1.01, -0.5]


@pytest.mark.parametrize("amount,category,use_cat,flag,conf", [
    (20.0, "Food", True, False, 0.2), (19.99, "Food", True, True, 0.8), (1500.0, "food", True, False, 0.2),
    (1500.01, "FOOD", True, True, 0.9), (5.0, None, True, True, 0.7), (10.0, "", True, False, 0.3),
    (10000.01, None, True, True, 0.7), (99999.0, "Other", True, False, 0.2), (5.0, "Food", False, True, 0.7),
    (500.0, "Food", False, False, 0.3), (499.0, "Education", True, True, 0.8), (25000.0, "Education", True, False, 0.2),
])
def test_threshold_flag(spark, amount, category, use_cat, flag, conf):
    df = spark.createDataFrame([(amount, category)], "amount double, category string")
    f, c = scoring.threshold_flag(F.col("amount"), F.col("category"), use_cat)
    row = df.select(f.alias("f"), c.alias("c")).first()
    assert (row["f"], row["c"]) == (flag, conf)


def test_normalize_text(spark):
    assert one(spark, text.normalize_text, "  Café -- Latte!! 2x ") == "caf latte 2x"
    assert one(spark, text.normalize_text, None) == ""
