"""Random inputs: Spark expressions agree with the plain-Python reading of the same rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions import amounts, dates, text
from tests import plain_uploads as ref

AMOUNT_CHARS = "0123456789.,-+eE$() Rs₹dinfNa"
DATE_PARTS = st.sampled_from(["2024", "2025", "1999", "02", "13", "30", "31", "01", "12", "00", "29", "7"])
SEPARATORS = st.sampled_from(["-", "/", " ", "T", ":", ""])
WORDS = st.sampled_from(["uber", "UBER", "mcdonald's", "McDonalds", "starbuck", "apple", "amazon_prime", "café",
                         "netflix", "google", "microsoft", "ride", "lunch", "'s", "nan", "\t", "  ", "é", "数据", "🍕"])
SETTINGS = dict(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


@settings(**SETTINGS)
@given(st.lists(st.text(alphabet=AMOUNT_CHARS, max_size=12), min_size=20, max_size=60))
def test_amounts(spark, values):
    got = spark_values(spark, values, amounts.parse_amount)
    for v, g in zip(values, got):
        expected = ref.parse_amount(v)
        assert (g is None and expected is None) or g == expected, (v, g, expected)


@settings(**SETTINGS)
@given(st.lists(st.tuples(DATE_PARTS, SEPARATORS, DATE_PARTS, SEPARATORS, DATE_PARTS)
                .map(lambda t: "".join(t)), min_size=20, max_size=60))
def test_dates(spark, values):
    got = spark_values(spark, values, dates.parse_date)
    for v, g in zip(values, got):
        assert g == ref.parse_date(v), v


@settings(**SETTINGS)
@given(st.lists(st.lists(WORDS, max_size=6).map(" ".join), min_size=20, max_size=60))
def test_descriptions(spark, values):
    got = spark_values(spark, values, text.clean_description)
    again = spark_values(spark, got, text.clean_description)
    for v, g, a in zip(values, got, again):
        assert g == ref.clean_description(v), v
        assert a == g, v
