import datetime as dt

import pytest
from pyspark.sql import functions as F

from usagelens.functions import event_time, lenient_double, lenient_long, pround, ratio, strip_ws


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_numbers(spark):
    raw = ["42", "100.0", "-2.7", "1e3", " 42", "1_000", "5.", ".5", "+3", "0x1F", "n/a", "inf", "nan", "", None, "1e400", "1d", "1__0", "_1"]
    longs = one_column(spark, raw, lenient_long)
    assert longs == [42, 100, -2, 1000, 42, 1000, 5, 0, 3, None, None, None, None, None, None, None, None, None, None]
    doubles = one_column(spark, ["3.14", "abc", "-0.5e1"], lenient_double)
    assert doubles == [3.14, None, -5.0]


def test_long_range(spark):
    assert one_column(spark, ["9.3e18", "-9.2e18"], lenient_long) == [None, -9200000000000000000]


def test_pround_is_half_even_like_pandas(spark):
    df = spark.createDataFrame([(6.25,), (0.125,), (2.5,), (3.5,), (1.005,)], "x double")
    got = [r[0] for r in df.select(pround(F.col("x"), 1)).collect()][:1]
    assert got == [6.2]
    assert [r[0] for r in df.select(pround(F.col("x"), 0)).collect()][2:4] == [2.0, 4.0]


def test_ratio_replaces_zero_denominator(spark):
    df = spark.createDataFrame([(40, 0), (1, 4), (0, 0)], "a int, b int")
    assert [r[0] for r in df.select(ratio(F.col("a"), F.col("b"))).collect()] == [40.0, 0.25, 0.0]


def test_strip_all_white_space(spark):
    assert one_column(spark, ["\t a b  ", "　x\n"], strip_ws) == ["a b", "x"]


@pytest.mark.parametrize(
    "raw, valid, ts, date, hour",
    [
        ("2026-10-03T09:30:45.123Z", True, dt.datetime(2026, 10, 3, 9, 30, 45, 123000), dt.date(2026, 10, 3), 9),
        ("2026-10-03T09:30:45Z", True, dt.datetime(2026, 10, 3, 9, 30, 45), dt.date(2026, 10, 3), 9),
        ("2026-10-03T23:30:00-05:00", True, dt.datetime(2026, 10, 4, 4, 30), dt.date(2026, 10, 3), 23),
        ("2026-10-03T01:00:00.1234567+02:00", True, dt.datetime(2026, 10, 2, 23, 0, 0, 123456), dt.date(2026, 10, 3), 1),
        ("2026-13-45T99:00:00Z", False, None, None, None),
        ("2026-02-30T10:00:00Z", False, None, None, None),
        ("2026-10-03T24:00:00Z", False, None, None, None),
        ("2026-10-03", False, None, None, None),
        ("bad", False, None, None, None),
        ("", False, None, None, None),
        (" 2026-10-03T09:30:45Z", False, None, None, None),
        ("2026-10-03 09:30:45Z", False, None, None, None),
    ],
)
def test_event_time(spark, raw, valid, ts, date, hour):
    df = spark.createDataFrame([(raw,)], "raw string")
    parts = event_time(F.col("raw"))
    row = df.select(*[parts[k].alias(k) for k in ("valid", "timestamp", "date", "hour")]).first()
    assert (row.valid, row.timestamp, row.date, row.hour) == (valid, ts, date, hour)
