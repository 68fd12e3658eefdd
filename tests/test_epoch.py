"""Epoch and text-date conversions on small hand-made rows."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from trackwise.functions.dates import clock_text_to_epoch_millis, parse_date, text_to_date
from trackwise.functions.epoch import (
    day_bounds,
    epoch_to_date,
    epoch_to_utc_wall,
    fixed_offset_seconds,
    on_day,
    parse_epoch_text,
    to_epoch_seconds,
)


def test_fixed_offsets():
    assert fixed_offset_seconds("UTC") == 0
    assert fixed_offset_seconds("+08:00") == 8 * 3600
    assert fixed_offset_seconds("-0800") == -8 * 3600
    assert fixed_offset_seconds("America/Los_Angeles") is None


def test_day_bounds_daylight_saving():
    assert day_bounds("2023-11-05", "America/Los_Angeles") == (1699167600, 1699257600)
    assert day_bounds("2024-09-18", "UTC") == (1726617600, 1726704000)


def test_epoch_text(spark):
    rows = [
        ("1726617599.5", 1726617600),
        (" 1726617599.6 ", 1726617600),
        ("1726617599.65", 1726617600),
        ("1726617599.0", 1726617599),
        ("1726617599.4", 1726617599),
        ("-3.5", -4),
        ("+12", 12),
        ("1726617599123", 1726617599123),
        ("NaN", None),
        ("null", None),
        ("undefined", None),
        ("-", None),
        ("", None),
        (None, None),
        ("99999999999999999999", None),
        ("1e5", None),
    ]
    df = spark.createDataFrame(rows, "s string, want bigint")
    got = df.select(parse_epoch_text(F.col("s")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_numeric_epochs_round_half_away(spark):
    df = spark.createDataFrame([(10.5,), (10.6,), (11.5,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(to_epoch_seconds(F.col("x"), "double")).collect()] == [11, 11, 12, -3]
    dec = spark.createDataFrame([(10.5,)], "x double").select(F.col("x").cast("decimal(10,1)").alias("x"))
    assert dec.select(to_epoch_seconds(F.col("x"), "decimal(10,1)")).collect()[0][0] == 11


def test_dates_in_zones(spark):
    df = spark.createDataFrame([(1726991155,), (None,), (1726991155000,), (-62135596800,)], "e bigint")
    got = df.select(
        epoch_to_date(F.col("e"), "UTC").alias("u"),
        epoch_to_date(F.col("e"), "-08:00").alias("m"),
        epoch_to_date(F.col("e"), "+08:00").alias("p"),
        epoch_to_date(F.col("e"), "America/Los_Angeles").alias("la"),
        epoch_to_utc_wall(F.col("e")).alias("w"),
    ).collect()
    assert (got[0].u, got[0].m, got[0].p, got[0].la) == (
        _dt.date(2024, 9, 22), _dt.date(2024, 9, 21), _dt.date(2024, 9, 22), _dt.date(2024, 9, 22)
    )
    assert got[0].w == _dt.datetime(2024, 9, 22, 7, 45, 55)
    assert got[1].u is None and got[1].w is None
    assert got[2].u is None and got[2].w is None  # milliseconds land beyond year 9999
    assert got[3].u == _dt.date(1, 1, 1) and got[3].m is None


def test_on_day_matches_date(spark):
    # Every hour across a daylight-saving change.
    df = spark.range(1699120800, 1699300800, 1800).select(F.col("id").alias("e"))
    a = df.where(on_day(F.col("e"), "2023-11-05", "America/Los_Angeles")).count()
    b = df.where(epoch_to_date(F.col("e"), "America/Los_Angeles") == F.lit(_dt.date(2023, 11, 5))).count()
    assert a == b == 50


@pytest.mark.parametrize(
    "text,want",
    [
        ("2024-09-21 23:45:55.623", _dt.date(2024, 9, 21)),
        ("2024-09-21T23:59:59.999Z", _dt.date(2024, 9, 21)),
        ("  2024-9-5 10:00", _dt.date(2024, 9, 5)),
        ("2024-09-21", _dt.date(2024, 9, 21)),
        ("2024/09/21 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2021-02-30 01:00:00", None),
        ("2024-09-21x", None),
        ("", None),
        (None, None),
    ],
)
def test_text_to_date(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(text_to_date(F.col("t"))).collect()[0][0] == want


def test_parse_date(spark):
    df = spark.createDataFrame([("2021-3-5",), ("2025-03-18",), ("2021-02-30",), ("2025-03-18 ",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_date(F.col("t"))).collect()]
    assert got == [_dt.date(2021, 3, 5), _dt.date(2025, 3, 18), None, None, None]
    assert df.select(parse_date(F.lit("2023-02-11"))).first()[0] == _dt.date(2023, 2, 11)


def test_clock_text(spark):
    rows = [
        ("2024-09-01 08:00:00.5", 1725148800500),
        ("2024-09-01 08:00:00", 1725148800000),
        ("2024-09-01T00:00:00.250Z", 1725148800250),
        ("2024-09-01T00:00:00", None),
        ("2024/09/01 08:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "t string, want bigint")
    got = df.select(clock_text_to_epoch_millis(F.col("t"), "+08:00").alias("g"), "want").collect()
    assert [r.g for r in got] == [r.want for r in got]


def test_day_bounds_at_the_calendar_ends():
    assert day_bounds("9999-12-31", "UTC") == (253402214400, 253402300800)
    assert day_bounds("9999-12-31", "-08:00") == (253402243200, 253402329600)
    assert day_bounds("0001-01-01", "+08:00") == (-62135625600, -62135539200)
