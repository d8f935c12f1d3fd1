"""Column functions: splitting, strict numbers, full-line patterns."""

from pyspark.sql import functions as F

from tideline.functions.text import full_match, is_decimal, is_int64, split_fields, to_double
from tideline.functions.time import format_utc_millis


def test_split_drops_trailing_empty_fields(spark):
    rows = spark.createDataFrame([("a,b,,",), ("a,,b",), (",a",), (",",), ("",), ("x,\r",)],
                                 "v string")
    got = [r.f for r in rows.select(split_fields("v").alias("f")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], [], [""], ["x", "\r"]]


def test_strict_integers(spark):
    cases = ["1", "+7", "-0", "007", " 1", "1 ", "1\r", "1.0", "", "x1", "٣",
             "9223372036854775807", "9223372036854775808", "-9223372036854775808"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [r.ok for r in df.select(is_int64(F.col("v")).alias("ok")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, False,
                   True, False, True]


def test_decimals(spark):
    cases = ["1", "1.5", " 2.25 ", ".5", "5.", "-1e3", "1e", "N/A", "", " large", "1,5", "\t3\t"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [(r.ok, r.x) for r in df.select(is_decimal(F.col("v")).alias("ok"),
                                          to_double(F.col("v")).alias("x")).collect()]
    assert got == [(True, 1.0), (True, 1.5), (True, 2.25), (True, 0.5), (True, 5.0),
                   (True, -1000.0), (False, None), (False, None), (False, None), (False, None),
                   (False, None), (True, 3.0)]


def test_full_match_excludes_line_terminators(spark):
    cases = ["hadoop", "Hadoop", "x\nhad", "had\r", "a had b", "had ", "chad"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [r.m for r in df.select(full_match("v", ".*had.*").alias("m")).collect()]
    assert got == [True, False, False, False, True, False, True]


def test_format_utc_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([(1_795_392_300_000,)], "ms long")
        assert df.select(format_utc_millis(F.col("ms")).alias("s")).first().s == \
            "2026-11-23 00:05:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
