"""Hand-written cases for windows, lookups, merges and retention."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from pedalcast.operators import history as hist
from pedalcast.operators import views
from pedalcast.operators import weather as wx
from pedalcast.plans import history as history_jobs
from pedalcast.plans import model
from pedalcast.sources.schemas import FORECAST_STORE, STATION_READINGS, WEATHER_FORECASTS
from pedalcast.sources.store import merge_by_key

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 2, 23, tzinfo=UTC)


def _ts(h=0, m=0, d=0):
    return AS_OF + dt.timedelta(days=d, hours=h, minutes=m)


def test_forecast_window_edges(spark):
    rows = [(1, _ts(0), 1.0, _ts()), (1, _ts(23, 55), 2.0, _ts()), (1, _ts(24), 3.0, _ts()), (0, _ts(1), 4.0, _ts()), (1, _ts(-1), 5.0, _ts())]
    store = spark.createDataFrame(rows, FORECAST_STORE)
    open_end = views.station_forecast_window(store, AS_OF, 24).collect()
    closed = views.station_forecast_window(store, AS_OF, 24, closed=True).collect()
    assert [r.available_bike for r in open_end] == [4.0, 1.0, 2.0]
    assert [r.available_bikes for r in closed] == [4.0, 1.0, 2.0, 3.0]
    only_zero = views.station_forecast_window(store, AS_OF, 24, station_id=0).collect()
    assert [r.station_id for r in only_zero] == [0]
    clamped = views.station_forecast_window(store, AS_OF, 1000).collect()
    assert len(clamped) == 4


def test_forecast_at_lookups(spark):
    store = spark.createDataFrame(
        [(1, _ts(0), 1.9, _ts()), (1, _ts(2), -2.7, _ts()), (1, _ts(0, 5, d=3), 7.0, _ts()), (2, _ts(0), 5.0, _ts())], FORECAST_STORE
    )
    requests = spark.createDataFrame(
        [(10, 1, _ts(0)), (11, 1, _ts(0, 1)), (12, 1, _ts(2, 30)), (13, 1, _ts(3, d=5)), (14, 3, _ts(0)), (15, 1, None), (16, 2, _ts(-5))],
        "request_id bigint, station_id bigint, target_time timestamp",
    )
    got = {r.request_id: (r.forecast_time, r.available_bikes) for r in views.forecast_at(requests, store).collect()}
    assert got[10] == (_ts(0).replace(tzinfo=None), 1)
    assert got[11] == (_ts(2).replace(tzinfo=None), -2)
    assert got[12] == (_ts(0, 5, d=3).replace(tzinfo=None), 7)
    assert got[13] == (None, None)
    assert got[14] == (None, None)
    assert got[15] == (None, None)
    assert got[16] == (_ts(0).replace(tzinfo=None), 5)


def test_profile_merge_keeps_old_cells(spark, small, scratch):
    merged = model.profile_refresh(spark, small, out_dir=scratch).toPandas()
    stored = pd.read_parquet(f"{small}/profile_store.parquet")
    fresh = model.profile_cells(spark.read.parquet(f"{small}/station_readings.parquet"), AS_OF, 7).toPandas()
    key = ["station_id", "day", "hour"]
    assert not merged.duplicated(key).any()
    kept = stored.merge(fresh[key], on=key, how="left", indicator=True)
    kept = kept[kept._merge == "left_only"].drop(columns="_merge")
    assert len(merged) == len(fresh) + len(kept)
    check = merged.merge(kept[key + ["average"]], on=key, suffixes=("", "_old"))
    assert (check.average == check.average_old).all()
    again = model.profile_refresh(spark, small, out_dir=f"{scratch}/again").toPandas()
    a = merged.sort_values(key).reset_index(drop=True).average
    b = again.sort_values(key).reset_index(drop=True).average
    assert (a == b).all()


def test_upsert_new_rows_win(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    got = sorted((r.k, r.v) for r in merge_by_key(old, new, ["k"]).collect())
    assert got == [(1, "a"), (2, None), (3, "c")]


def test_rain_alert_first_eight_rows(spark):
    def fc(h, main, gen=0):
        return ("loc", _ts(h), _ts(h).date(), _ts(-gen), 0, 1.0, 1.0, 1, 1, 1.0, 1, 1, main, "", 0.1)

    rows = [fc(h, "Clouds") for h in range(8)] + [fc(8, "Rain")]
    df = spark.createDataFrame(rows, WEATHER_FORECASTS)
    assert wx.rain_alert(df, AS_OF).first().rain is False
    drizzle = [fc(h, "Drizzle") for h in range(8)]
    assert wx.rain_alert(spark.createDataFrame(drizzle, WEATHER_FORECASTS), AS_OF).first().rain is False
    tie = [fc(h, "Clouds") for h in range(8)] + [fc(3, "Light Rain")]
    assert wx.rain_alert(spark.createDataFrame(tie, WEATHER_FORECASTS), AS_OF).first().rain is True
    older = [fc(h, "Clouds") for h in range(8)] + [fc(3, "Rain", gen=5)]
    assert wx.rain_alert(spark.createDataFrame(older, WEATHER_FORECASTS), AS_OF).first().rain is False


def test_hourly_weather_pools_locations(spark):
    rows = [
        ("a", _ts(-2, 10), None, 10.0, 1.0, "rain"),
        ("b", _ts(-2, 20), None, 20.0, 3.0, "Clear"),
        ("b", _ts(-2, 20), None, 20.0, 3.0, "Clear"),
        ("a", _ts(-3), None, None, None, "Snow"),
    ]
    df = spark.createDataFrame(rows, "location_key string, observed_at timestamp, obs_date date, temperature double, wind_speed double, weather_main string")
    got = {r.hour_ts.hour: r for r in wx.hourly_weather(df.withColumn("obs_date", df.observed_at.cast("date")), AS_OF, 7).collect()}
    assert got[22].temperature == 15.0 and got[22].wind_speed == 2.0 and got[22].weather_main == "rain"
    assert got[21].temperature is None and got[21].weather_main == "Snow"


def test_snapshot_changes_classes(spark):
    def r(sid, t, bikes, cap=20, status="OPEN"):
        return (sid, t, t.date(), bikes, cap - bikes, cap, status)

    t1, t2 = _ts(12, d=-1), _ts(18, d=-1)
    rows = [
        r(1, t1 - dt.timedelta(minutes=5), 10), r(1, t2, 10),
        r(2, t1, 10), r(2, t2 - dt.timedelta(minutes=1), 3),
        r(3, t1, 10),
        r(4, t2, 1),
        r(5, t1 - dt.timedelta(minutes=20), 10), r(5, t2, 10, status="closed"),
        r(6, t1, 2), r(6, t1, 12),
    ]
    df = spark.createDataFrame(rows, STATION_READINGS)
    got = {x.station_id: (x.change, x.old_class, x.new_class) for x in hist.snapshot_changes(df, t1, t2).collect()}
    assert got == {
        2: ("changed", "ok", "low"),
        3: ("removed", "ok", None),
        4: ("added", None, "low"),
        5: ("added", None, "off"),
        6: ("removed", "ok", None),
    }


def test_station_ids_fall_back_to_history(spark, small):
    snap = spark.read.parquet(f"{small}/station_snapshot.parquet")
    readings = spark.read.parquet(f"{small}/station_readings.parquet")
    ids = [r.station_id for r in views.station_ids(snap, readings).collect()]
    assert ids == sorted(set(pd.read_parquet(f"{small}/station_snapshot.parquet").station_id))
    from_history = [r.station_id for r in views.station_ids(snap.limit(0), readings).collect()]
    assert from_history == sorted(set(pd.read_parquet(f"{small}/station_readings.parquet").station_id))


def test_append_refuses_or_skips_stored_keys(spark, small, scratch):
    from pedalcast.sources.store import DuplicateKeyError, append_new

    stored = spark.read.parquet(f"{small}/station_readings.parquet")
    batch = stored.limit(5)
    with pytest.raises(DuplicateKeyError):
        append_new(batch, stored, f"{scratch}/h", ["station_id", "scraped_at"], "scraped_date", on_duplicate="error")
    assert append_new(batch, stored, f"{scratch}/h2", ["station_id", "scraped_at"], "scraped_date").count() == 0


def test_quantiles_within_rank_tolerance(spark, small):
    import math

    got = history_jobs.availability_quantiles(spark, small).toPandas().set_index("station_id")
    raw = pd.read_parquet(f"{small}/station_readings.parquet").drop_duplicates()
    raw = raw[raw.scraped_at >= pd.Timestamp("2026-02-16", tz="UTC")]
    for sid, grp in raw.groupby("station_id"):
        values = sorted(grp.available_bikes)
        n = len(values)
        assert got.loc[sid, "readings"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got.loc[sid, col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_coverage_counts(spark, small):
    got = history_jobs.daily_coverage_approx(spark, small).toPandas().set_index("scraped_date")
    raw = pd.read_parquet(f"{small}/station_readings.parquet")
    for day, grp in raw.groupby("scraped_date"):
        assert got.loc[day, "readings"] == len(grp)
        assert abs(got.loc[day, "stations"] - grp.station_id.nunique()) <= 0.02 * grp.station_id.nunique()
        assert got.loc[day, "bikes_mean"] == pytest.approx(grp.available_bikes.mean())


def test_station_documents(spark, small, scratch):
    import json

    from pedalcast.plans import dashboard

    docs = dashboard.current_stations_json(spark, small, out_dir=f"{scratch}/json").toPandas()
    snap = pd.read_parquet(f"{small}/station_snapshot.parquet").set_index("station_id")
    keys = {"station_id", "name", "address", "latitude", "longitude", "available_bikes", "available_stands", "capacity", "status", "scraped_at"}
    for r in docs.itertuples():
        d = json.loads(r.doc)
        assert set(d) == keys
        row = snap.loc[r.station_id]
        assert d["name"] == (None if pd.isna(row["name"]) else row["name"])
        assert d["scraped_at"] == row["scraped_at"].strftime("%Y-%m-%dT%H:%M:%SZ")
        assert (d["latitude"] is None) == pd.isna(row["latitude"])
    written = {x["station_id"]: x for x in (json.loads(r.value) for r in spark.read.text(f"{scratch}/json").collect())}
    assert written == {r.station_id: json.loads(r.doc) for r in docs.itertuples()}


def test_a_large_day_is_written_as_several_files(spark, scratch):
    from pedalcast.sources.store import write_partitioned

    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(100_000, numPartitions=8).selectExpr("id", "uuid() AS note", "date '2026-02-22' AS day")
        write_partitioned(rows, f"{scratch}/days", "day")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    stored = spark.read.parquet(f"{scratch}/days")
    assert stored.count() == 100_000
    assert len(stored.inputFiles()) > 1

