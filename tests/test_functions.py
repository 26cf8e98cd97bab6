"""Column helpers: UTC text and truncation whatever the session zone, exact rounded means."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.binary import is_utf8, utf8_or_null
from tessera.functions.money import round_half_up_mean
from tessera.functions.timefmt import utc_day, utc_hour_start, utc_text


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_helpers_ignore_the_session_zone(new_york):
    # A made-up instant on a daylight-saving change day, 02:30 UTC.
    df = new_york.sql("SELECT to_timestamp('2026-03-08T02:30:15.123456Z') AS ts")
    row = df.select(utc_text(F.col("ts")).alias("s"), utc_text(F.col("ts"), millis=True).alias("ms"),
                    utc_day(F.col("ts")).alias("d"), F.unix_micros(utc_hour_start(F.col("ts"))).alias("h")).first()
    assert row.s == "2026-03-08 02:30:15"
    assert row.ms == "2026-03-08 02:30:15.123"
    assert row.d == dt.date(2026, 3, 8)
    start = dt.datetime(2026, 3, 8, 2, tzinfo=dt.timezone.utc)
    assert row.h == int(start.timestamp()) * 1_000_000


def test_utc_text_before_1970(spark):
    df = spark.sql("SELECT to_timestamp('1969-12-31T23:59:59.5Z') AS ts")
    assert df.select(utc_text(F.col("ts"), millis=True)).first()[0] == "1969-12-31 23:59:59.500"


def test_round_half_up_mean(spark):
    rows = [(1, 2), (5, 1000), (-5, 1000), (4995, 1000000), (3, 0)]
    df = spark.createDataFrame(rows, "total long, n long")
    got = [r[0] for r in df.select(round_half_up_mean(F.col("total"), F.col("n"))).collect()]
    assert got == [0.5, 0.01, -0.01, 0.0, None]


def test_utf8_checks(spark):
    # Made-up byte values, one of them not UTF-8.
    df = spark.createDataFrame([(bytearray(b"ok"),), (bytearray(b"\xc3\x28"),), (bytearray(b""),)], "v binary")
    got = [(r[0], r[1]) for r in df.select(utf8_or_null(F.col("v")), is_utf8(F.col("v"))).collect()]
    assert got == [("ok", True), (None, False), ("", True)]
