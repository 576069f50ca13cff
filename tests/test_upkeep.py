"""Lasting tables: repeated runs, retention, and the jobs that keep tables current."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalcast.plans import upkeep
from pedalcast.sources.lasting import StoredTables

from .conftest import assert_frames_match


@pytest.fixture()
def folder(odd) -> str:
    return odd


def _rows(df, *without) -> list[tuple]:
    return sorted((tuple(r) for r in df.drop(*without).collect()), key=str)


def _files(table) -> set[str]:
    return {r[0] for r in table.select(F.input_file_name()).distinct().collect()}


def test_days_are_appended_replaced_and_dropped(spark):
    tables = StoredTables.fresh(spark, "days")
    days = [(k, dt.date(2026, 2, 10 + k)) for k in range(4)]

    def make(rows):
        return spark.createDataFrame(rows, "n int, scraped_date date")

    tables.create("station_readings", make(days))
    tables.create("station_readings", make(days))  # exists already
    tables.append("station_readings", make([(9, days[1][1])]))
    before = {d: _files(tables.read("station_readings").where(F.col("scraped_date") == d)) for _, d in days}
    tables.replace_days("station_readings", tables.read("station_readings").where("n = 2").withColumn("n", F.lit(7)))
    tables.replace_days("station_readings", make([]))
    assert _rows(tables.read("station_readings")) == sorted([(0, days[0][1]), (1, days[1][1]), (9, days[1][1]), (7, days[2][1]), (3, days[3][1])], key=str)
    after = {d: _files(tables.read("station_readings").where(F.col("scraped_date") == d)) for _, d in days}
    assert [before[d] == after[d] for _, d in days] == [True, True, False, True]
    assert tables.drop_days_before("station_readings", days[1][1]) == [days[0][1]]
    assert tables.days("station_readings") == [d for _, d in days[1:]]


def test_second_cycle_changes_no_forecast(spark, small):
    tables = StoredTables.fresh(spark, "cycle")
    first = upkeep.full_cycle(spark, small, tables=tables).toPandas()
    assert not first.duplicated(["station_id", "forecast_time"]).any()
    as_of = pd.Timestamp("2026-02-23 18:00:00")
    assert first.forecast_time.max() > as_of
    given = spark.read.parquet(f"{small}/forecast_store.parquet").toPandas()
    merged = given.merge(first, on=["station_id", "forecast_time"], suffixes=("", "_now"))
    assert len(merged) == len(given)
    assert (merged.available_bike == merged.available_bike_now)[merged.forecast_time < as_of].all()
    assert tables.days("station_readings")[0] == dt.date(2026, 2, 16)
    second = upkeep.full_cycle(spark, small, tables=tables).toPandas()
    assert_frames_match(second.drop(columns="updated_at"), first.drop(columns="updated_at"), rel=1e-9)
