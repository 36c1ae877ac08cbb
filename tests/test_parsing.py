"""Strict parsers: the feeds' integer, decimal and timestamp rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cairn.functions.parsing import parse_as


def parse_all(spark, values, kind):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(parse_as("s", kind)).collect()]


def test_smallint(spark):
    values = ["32767", "32768", "-32768", "01", "+5", " 7 ", "\t8\t", "12.0", "1e2", "", "٣", None, "n/a"]
    assert parse_all(spark, values, "smallint") == [32767, None, -32768, 1, 5, 7, 8, None, None, None, None, None, None]


def test_int_weights(spark):
    values = ["9", "100", "n/a", "-", "1.2kg", "peso", "19.0", "2147483647", "2147483648"]
    assert parse_all(spark, values, "int") == [9, 100, None, None, None, None, None, 2147483647, None]


def test_decimal_rounds_half_up_and_rejects_other_text(spark):
    values = ["0.004", "1.005", "-0.005", "12,50", " 3.5 ", "1e2", "99999999.99", "100000000.00", ".5", "5.", "12.345"]
    expected = [
        Decimal("0.00"), Decimal("1.01"), Decimal("-0.01"), None, Decimal("3.50"), None,
        Decimal("99999999.99"), None, None, None, Decimal("12.35"),
    ]
    assert parse_all(spark, values, "decimal") == expected


def test_timestamps(spark):
    values = [
        "2021-03-01 12:30:45",
        "2021-03-01T12:30",
        "2021-03-01",
        "2021-03-01 01:02:03.1234567",
        "2023-02-29 00:00:00",
        "2022-13-01 00:00:00",
        "0000-00-00 00:00:00",
        "31/12/2022 14:05",
        "not a date",
        "",
        "2021",
        "2021-03-01 10:00:00Z",
        " 2021-03-01 10:00:00 ",
    ]
    expected = [
        dt.datetime(2021, 3, 1, 12, 30, 45),
        dt.datetime(2021, 3, 1, 12, 30),
        dt.datetime(2021, 3, 1),
        dt.datetime(2021, 3, 1, 1, 2, 3, 123456),
        None, None, None, None, None, None, None, None,
        dt.datetime(2021, 3, 1, 10, 0),
    ]
    assert parse_all(spark, values, "timestamp") == expected


def test_timestamps_do_not_shift_with_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert parse_all(spark, ["2017-10-15 00:30:00"], "timestamp") == [dt.datetime(2017, 10, 15, 0, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("kind", ["smallint", "int", "decimal", "timestamp"])
def test_null_stays_null(spark, kind):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(parse_as(F.col("s"), kind)).collect()[0][0] is None
