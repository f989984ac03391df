"""Typing of wire text: bad input becomes null and the row survives."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnflow.functions.parse import parse_amount, parse_bank, parse_timestamp, parse_label
from txnflow.schema import TYPED_FIELDS, WIRE_FIELDS


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_event_time(spark):
    got = one_col(
        spark,
        ["2022/09/01 00:20", "2022/9/1 0:20", "2022/09/01 00:20:30", "2022-09-01 00:20", "2022/02/30 00:00", "", None,
         "2026/02/03 24:00", " 2022/09/01 00:20"],
        parse_timestamp,
    )
    assert got[0] == dt.datetime(2022, 9, 1, 0, 20)
    assert got[1:] == [None] * 8


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2022/09/01 00:20",)], "s string")
        epoch = df.select(F.unix_seconds(parse_timestamp("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2022, 9, 1, 0, 20, tzinfo=dt.timezone.utc).timestamp())


def test_bank(spark):
    got = one_col(spark, ["010", "10", "000010", " 10 ", "+4", "-3", "1.5", "1e2", "abc", "2147483648", "", None, "n/a"], parse_bank)
    assert got == [10, 10, 10, 10, 4, -3, None, None, None, None, None, None, None]


def test_amount(spark):
    got = one_col(
        spark,
        ["1.005", "0.004", "1e3", "-2.50", "9999999999999.99", "10000000000000", "1,000.00", "", "12.345", "abc"],
        parse_amount,
    )
    assert got == [Decimal("1.01"), Decimal("0.00"), Decimal("1000.00"), Decimal("-2.50"), Decimal("9999999999999.99"),
                   None, None, None, Decimal("12.35"), None]


def test_label(spark):
    got = one_col(spark, ["1", "t", "YES", " true ", "0", "n", "No", "F", "2", "1.0", "", None], parse_label)
    assert got == [True, True, True, True, False, False, False, False, None, None, None, None]


def test_wire_names():
    assert [w.replace(" ", "_") for w in WIRE_FIELDS] == list(TYPED_FIELDS)
