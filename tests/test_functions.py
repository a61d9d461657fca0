"""Reading rules and key expressions, including dirty export values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.functions import (
    compose_key,
    dash_zero,
    is_missing,
    key_code,
    key_year,
    mask_sentinel,
    pad_code,
    per_capita,
    presence_flag,
    read_area,
    read_double,
    read_flag,
    read_timestamp,
    read_whole,
    strip_prefix,
)


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12", 12), (" 12 ", 12), ("12.7", 12), ("25.0", 25), ("-0.5", 0), (".5", 0), ("+7", 7),
        ("128", None), ("-129", None), ("-128", -128), ("127", 127), ("", None), ("   ", None),
        ("N/A", None), ("1e2", None), ("12a", None), (None, None), ("007", 7),
    ],
)
def test_read_area(spark, text, expected):
    assert one(spark, read_area, text) == expected


def test_read_whole_int_range(spark):
    assert one(spark, lambda c: read_whole(c, "int"), "60614") == 60614
    assert one(spark, lambda c: read_whole(c, "int"), "3000000000") is None
    assert one(spark, lambda c: read_whole(c, "int"), "0") == 0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2019-03-01T10:11:12.000", dt.datetime(2019, 3, 1, 10, 11, 12)),
        ("2019-03-01 10:11:12", dt.datetime(2019, 3, 1, 10, 11, 12)),
        (" 2019-03-01 10:11 ", dt.datetime(2019, 3, 1, 10, 11)),
        ("2019-03-01", dt.datetime(2019, 3, 1)),
        ("2018-12-31T23:59:59.999", dt.datetime(2018, 12, 31, 23, 59, 59, 999000)),
        ("03/01/2019 10:11:12 AM", None),
        ("03/01/2019", None),
        ("2019-02-30T00:00:00", None),
        ("", None),
        (None, None),
    ],
)
def test_read_timestamp(spark, text, expected):
    assert one(spark, read_timestamp, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("true", True), ("TRUE", True), (" t ", True), ("Yes", True), ("1", True), ("false", False),
     ("F", False), ("no", False), ("0", False), ("", None), ("junk", None), (None, None)],
)
def test_read_flag(spark, text, expected):
    assert one(spark, read_flag, text) == expected


def test_read_double(spark):
    assert one(spark, read_double, " 41.881234567 ") == pytest.approx(41.881234567)
    assert one(spark, read_double, "NaN") is None
    assert one(spark, read_double, "") is None


def test_is_missing(spark):
    assert one(spark, is_missing, "  ") is True
    assert one(spark, is_missing, None) is True
    assert one(spark, is_missing, "x") is False


@pytest.mark.parametrize("area, expected", [(0, "00"), (3, "03"), (41, "41"), (123, "123"), (-5, "-5")])
def test_pad_code_never_cuts(spark, area, expected):
    assert one(spark, pad_code, area, "int") == expected


def test_key_round_trip(spark):
    rows = [(a, y) for a in (0, 3, 12, 77, 123) for y in (2011, 2019)]
    df = spark.createDataFrame(rows, "area int, year int").select(
        "area", "year", compose_key("area", "year").alias("k")
    )
    got = df.select("area", "year", key_code("k").alias("code"), key_year("k").alias("y"), "k").collect()
    for r in got:
        assert r["y"] == r["year"]
        assert int(r["code"]) == r["area"]
    assert {r["k"] for r in got} >= {"00_2011", "03_2019", "123_2019"}


def test_key_with_null_part_is_null(spark):
    df = spark.createDataFrame([(None, 2019), (3, None)], "area int, year int")
    assert [r[0] for r in df.select(compose_key("area", "year")).collect()] == [None, None]


def test_unreadable_year_in_key(spark):
    assert one(spark, key_year, "03_abcd") is None


def test_strip_prefix_does_not_check(spark):
    assert one(spark, lambda c: strip_prefix(c, "request:"), "request:rodents") == "rodents"
    assert one(spark, lambda c: strip_prefix(c, "request:"), "xxxxxxx:rodents") == "rodents"


def test_dash_zero_and_presence(spark):
    assert one(spark, dash_zero, 0, "bigint") == "-"
    assert one(spark, dash_zero, 12, "bigint") == "12"
    for text, expected in [("1", True), ("0", True), ("false", True), ("on", True), ("", False), (None, False)]:
        assert one(spark, presence_flag, text) is expected


def test_mask_and_per_capita(spark):
    df = spark.createDataFrame([(-666666666,), (None,), (5,)], "v bigint")
    assert [r[0] for r in df.select(mask_sentinel("v")).collect()] == [0, 0, 5]
    df = spark.createDataFrame([(5, 2), (7, 0), (10**12, 1), (1, 3)], "t bigint, p bigint")
    got = [r[0] for r in df.select(per_capita("t", "p")).collect()]
    assert [None if g is None else int(g) for g in got] == [3, None, None, 0]
