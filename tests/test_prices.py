import math

from pyspark.sql import functions as F

from daycast.functions.prices import parse_price

# Made-up price texts covering the ways declared values arrive.
CASES = [
    ("12.50", 12.5),
    ("  7 ", 7.0),
    ("-3.25", -3.25),
    ("+4", 4.0),
    ("1.2345E+02", 123.45),
    ("5.", 5.0),
    ("0", 0.0),
    ("0.00", 0.0),
    ("Infinity", math.inf),
    (" -Infinity", -math.inf),
    ("NaN", None),
    ("", None),
    ("abc", None),
    ("N/A", None),
    ("-", None),
    ("1,250.00", None),
    ("USD 40", None),
    (None, None),
]


def test_price_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(parse_price(F.col("t"))).collect()]
    for (text, want), value in zip(CASES, got):
        if want is None:
            assert value is None, text
        else:
            assert value == want, text


def test_shortest_decimal(spark):
    from daycast.functions.text import shortest_decimal

    values = [0.1 + 0.2, 1e7, 1e23, 2.82879384806159e17, 5e-324, -0.0, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_decimal(F.col("x"))).collect()]
    assert got[:6] == [repr(v) for v in values[:6]]
    assert got[6:] == ["NaN", "Infinity", None]
