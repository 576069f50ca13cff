"""Recursion, grid fill, model fit and scoring of the station forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalcast.operators import features as feat
from pedalcast.operators import forecast as fc
from pedalcast.operators import history as hist
from pedalcast.plans import model

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 2, 23, 0, 0, tzinfo=UTC)


def _hour(h):
    return T0 + dt.timedelta(hours=h)


def _weather(spark, hours):
    rows = [(_hour(h), 0.0, 0.0, "Clear") for h in hours]
    return spark.createDataFrame(rows, "hour_ts timestamp, wind_speed double, temperature double, weather_main string")


def test_recursion_floors_and_feeds_back(spark):
    # Start 4, lag weight 0.5, other terms -9, 1, 2 -> 0, 1, 2.5 (the floored value feeds back).
    wx = _weather(spark, [0, 1, 2])
    stations = spark.createDataFrame([(7, 4.0, 0.0)], "station_id bigint, p0 double, gamma double")
    terms = spark.createDataFrame([(_hour(0), -9.0), (_hour(1), 1.0), (_hour(2), 2.0)], "hour_ts timestamp, c double")
    # Feed the per-hour terms through the intercept-free path by shaping them as temperature.
    wx = terms.select("hour_ts", F.lit(0.0).alias("wind_speed"), F.col("c").alias("temperature"), F.lit("Clear").alias("weather_main"))
    betas = {k: 0.0 for k in feat.FEATURES}
    betas["lag_1h"] = 0.5
    betas["temp"] = 1.0
    out = fc.recursive_forecast(stations, wx, 0.0, betas, 24).orderBy("forecast_time").collect()
    assert [r.available_bike for r in out] == [0.0, 1.0, 2.5]
    unclamped = fc.recursive_forecast(stations, wx, 0.0, betas, 24, clamp=False).orderBy("forecast_time").collect()
    assert [r.available_bike for r in unclamped] == [-7.0, -2.5, 0.75]


def test_missing_hours_are_skipped_and_filled(spark):
    stations = spark.createDataFrame([(1, 10.0, 0.0)], "station_id bigint, p0 double, gamma double")
    wx = _weather(spark, [1, 3])  # no weather for hours 0 and 2
    betas = {k: 0.0 for k in feat.FEATURES}
    betas["lag_1h"] = 1.0
    hourly = fc.recursive_forecast(stations, wx, 1.0, betas, 4)
    assert [r.forecast_time.hour for r in hourly.orderBy("forecast_time").collect()] == [1, 3]
    grid = fc.upsample_forecast(hourly, T0, 4, 30).orderBy("forecast_time").collect()
    # Leading slots before the first hour are omitted; hour 2 carries hour 1's value.
    assert [(r.forecast_time.hour, r.forecast_time.minute, r.available_bike) for r in grid] == [
        (1, 0, 11.0),
        (1, 30, 11.0),
        (2, 0, 11.0),
        (2, 30, 11.0),
        (3, 0, 12.0),
        (3, 30, 12.0),
    ]


def test_no_weather_fails(spark):
    stations = spark.createDataFrame([(1, 10.0, 0.0)], "station_id bigint, p0 double, gamma double")
    with pytest.raises(ValueError):
        fc.recursive_forecast(stations, _weather(spark, []), 1.0, {"lag_1h": 1.0}, 4)


def test_start_is_floored_to_the_hour(spark, small):
    a = model.recursive_forecast(spark, small, start="2026-02-23 00:17:00").toPandas()
    b = model.recursive_forecast(spark, small, start="2026-02-23 00:00:00").toPandas()
    pd.testing.assert_frame_equal(a.sort_values(["station_id", "forecast_time"]).reset_index(drop=True),
                                  b.sort_values(["station_id", "forecast_time"]).reset_index(drop=True))


def test_unseen_station_gets_no_effect(spark):
    levels = spark.createDataFrame([(1, 5.0), (2, 5.0)], "station_id bigint, p0 double")
    effects = spark.createDataFrame([(1, 3.0)], "station_id bigint, gamma double")
    betas = {k: 0.0 for k in feat.FEATURES}
    out = model.forecast_stations(levels, 1.0, betas, effects, _weather(spark, [0]), T0, 1, 60).collect()
    assert {r.station_id: r.available_bike for r in out} == {1: 4.0, 2: 1.0}


def test_saved_model_round_trip(spark, small, scratch):
    coefs = model.training_refresh(spark, small, model_path=f"{scratch}/model")
    from pedalcast.sources.models import load_model

    saved = load_model(spark, f"{scratch}/model")
    got = coefs.select("term", "station_id", "coefficient").toPandas().sort_values(["term", "station_id"]).reset_index(drop=True)
    back = saved.coefficients.toPandas().sort_values(["term", "station_id"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, back)
    assert saved.metadata["feature_columns"] == list(feat.FEATURES)
    assert saved.metadata["n_rows"] == coefs.first()["n_rows"]


def test_gate_thresholds(spark):
    def verdict(n_rows, newest_age_h):
        as_of = dt.datetime(2026, 2, 23, tzinfo=UTC)
        newest = as_of - dt.timedelta(hours=newest_age_h)
        rows = [(1, newest - dt.timedelta(seconds=i)) for i in range(n_rows)]
        rows.append((1, as_of - dt.timedelta(days=8)))
        df = spark.createDataFrame(rows, "station_id bigint, scraped_at timestamp")
        from pedalcast.operators.history import data_sufficiency

        return data_sufficiency(df, as_of, min_rows=50, max_age_hours=48, min_lookback_days=7).first().ok

    assert verdict(50, 1) is True
    assert verdict(49, 1) is False
    assert verdict(50, 48) is True
    assert verdict(50, 49) is False


def test_fallback_is_used_when_gate_fails(spark, small):
    rows = model.select_training_source(spark, small, min_rows=10**9).toPandas()
    assert set(rows.source) == {"fallback"}
    assert rows.drop(columns="source").isna().sum().sum() == 0
    real = model.select_training_source(spark, small, use_fallback=False).toPandas()
    assert set(real.source) == {"real"}


def test_lag_reaches_across_gaps(spark):
    rows = [(1, _hour(1), 1.0), (1, _hour(2), 2.0), (1, _hour(5), 5.0)]
    df = spark.createDataFrame(rows, "station_id bigint, hour_ts timestamp, y_available_bikes double")
    out = feat.previous_row_lag(df).orderBy("hour_ts").collect()
    assert [(r.hour_ts.hour, r.lag_1h) for r in out] == [(2, 1.0), (5, 2.0)]


def test_backtest_scores_every_station_once(spark, small):
    out = model.forecast_backtest(spark, small).toPandas()
    assert out.station_id.isna().sum() == 1
    assert out.station_id.dropna().is_unique
    assert (out.mae <= out.rmse + 1e-12).all()


def test_profile_from_hourly_sums_equals_profile_from_readings(spark):
    rows = [(k % 3 or None, _hour(k % 200) + dt.timedelta(minutes=k % 7), k % 11 if k % 5 else None) for k in range(600)]
    rows += rows[:50] + [(9, _hour(1), None)]
    bikes = spark.createDataFrame(rows, "station_id long, scraped_at timestamp, available_bikes int")
    readings = bikes.selectExpr("*", "to_date(scraped_at) AS scraped_date", "5 AS available_stands", "16 AS capacity", "'OPEN' AS status")
    as_of = T0 + dt.timedelta(days=7, minutes=3)
    sums = hist.hourly_sums(readings, as_of)
    plain, summed = (
        sorted(map(str, hist.weekly_profile(readings, as_of, hourly=x).collect())) for x in (None, sums)
    )
    assert plain == summed and any("station_id=9" in x and "average=None" in x for x in plain)


def test_analytics_frees_history_of_repeats_once(spark, small, monkeypatch):
    calls, recent = [], hist.recent_readings
    monkeypatch.setattr(hist, "recent_readings", lambda *args: calls.append(args) or recent(*args))
    assert model.analytics_run(spark, small).count() > 0
    assert len(calls) == 1
