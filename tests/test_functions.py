"""Hand-written cases for the column expressions and small operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pedalcast.functions import (
    greatest_condition,
    is_rain,
    mentions_rain,
    time_grid,
)
from pedalcast.operators.views import station_status


def test_greatest_condition_ignores_case(spark):
    df = spark.createDataFrame([(1, "Rain"), (1, "clear"), (1, "Snow"), (1, None), (2, None), (3, "rain"), (3, "Clouds")], "h int, c string")
    got = {r.h: r.m for r in df.groupBy("h").agg(greatest_condition(F.col("c")).alias("m")).collect()}
    assert got == {1: "Snow", 2: None, 3: "rain"}


def test_rain_flags(spark):
    df = spark.createDataFrame([("Rain",), ("rain",), ("Drizzle",), ("Light rain",), (None,)], "c string")
    rows = df.select(is_rain(F.col("c")).alias("f"), mentions_rain(F.col("c")).alias("m")).collect()
    assert [r.f for r in rows] == [1, 1, 0, 0, 0]
    assert [r.m for r in rows] == [True, True, False, True, False]


def test_time_grid_excludes_end(spark):
    start = dt.datetime(2026, 2, 23, 0, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(start, start + dt.timedelta(minutes=20))], "s timestamp, e timestamp")
    grid = df.select(time_grid(F.col("s"), F.col("e"), 5).alias("g")).first().g
    assert [g.minute for g in grid] == [0, 5, 10, 15]


def test_station_status_display_rules(spark):
    rows = [
        (1, None, 10, None, 20, "OPEN"),
        (2, "", None, 5, None, "open"),
        (3, "  ", 3, 17, 0, "CLOSED"),
        (4, "Quay", 25, 0, 20, "OPEN"),
    ]
    snap = spark.createDataFrame(rows, "station_id bigint, name string, available_bikes int, available_stands int, capacity int, status string")
    got = {r.station_id: r for r in station_status(snap).collect()}
    assert got[1].display_name == "Station 1" and got[1].stands == 10 and got[1].availability == "ok"
    assert got[2].display_name == "Station 2" and got[2].bikes == 0 and got[2].stands == 5 and got[2].fill_percent == 0
    assert got[2].availability == "off"
    assert got[3].display_name == "  " and got[3].fill_percent is None and got[3].state == "Closed"
    assert got[4].fill_percent == 100 and got[4].state == "Open"
