"""Streaming jobs equal their batch counterparts for any batch split and across restarts."""

from __future__ import annotations

import os

import pandas as pd
import pytest
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from pedalcast.plans import history
from pedalcast.streaming import live, runner
from tests.conftest import assert_frames_match


def _split_table(src_dir: str, dst_dir: str, name: str, parts: int, order: str | None = None) -> list[tuple[str, pa.Table]]:
    """Cut ``name`` into ``parts`` files of a folder table; returns (path, rows) to be written by the test."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    if order:
        table = table.sort_by(order)
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    return [(f"{folder}/part-{i:03d}.parquet", table.slice(i * step, step)) for i in range(parts)]


def _land(chunks: list[tuple[str, pa.Table]]) -> None:
    """Land files in the stream's folder."""
    for path, rows in chunks:
        pq.write_table(rows, path)


def _link_others(src_dir: str, dst_dir: str, skip: set[str]) -> None:
    for f in os.listdir(src_dir):
        if f.endswith(".parquet") and f[: -len(".parquet")] not in skip and not os.path.exists(f"{dst_dir}/{f}"):
            os.symlink(f"{src_dir}/{f}", f"{dst_dir}/{f}")


def _readings_folder(small: str, scratch: str, parts: int) -> tuple[str, list[tuple[str, pa.Table]]]:
    data = f"{scratch}/data"
    os.makedirs(data)
    files = _split_table(small, data, "station_readings", parts)
    _link_others(small, data, {"station_readings"})
    return data, files


def test_live_status_ignores_late_rows_and_resumes(spark, small, scratch):
    data, files = _readings_folder(small, scratch, 6)
    _land(files[:2])
    work = f"{scratch}/work"
    live.live_station_status(spark, data, work_dir=work, max_files_per_trigger=1)
    _land(files[2:])
    got = live.live_station_status(spark, data, work_dir=work, max_files_per_trigger=1).toPandas()
    raw = pd.read_parquet(f"{small}/station_readings.parquet")
    raw["status_key"] = raw.status.fillna("")
    raw["has_status"] = raw.status.notna()
    best = raw.sort_values(["scraped_at", "available_bikes", "available_stands", "has_status", "status_key", "capacity"]).groupby("station_id").tail(1)
    assert len(got) == len(best)
    merged = got.merge(best, on="station_id")
    assert (merged.bikes == merged.available_bikes).all()
    assert (merged.stands == merged.available_stands).all()


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_live_weather_card_equals_batch(spark, folder, scratch):
    small = folder
    data = f"{scratch}/data"
    os.makedirs(data)
    files = _split_table(small, data, "weather_observations", 3)
    _link_others(small, data, {"weather_observations"})
    _land(files[:1])
    work = f"{scratch}/work"
    live.live_weather_card(spark, data, work_dir=work, max_files_per_trigger=1)
    _land(files[1:])
    got = live.live_weather_card(spark, data, work_dir=work).toPandas()
    assert_frames_match(got, history.weather_card(spark, small).toPandas())


def test_profile_stream_equals_batch_with_replayed_rows(spark, small, scratch):
    data, files = _readings_folder(small, scratch, 4)
    _land(files)
    # Land one file a second time: its exact repeats must not be counted again.
    _land([(files[0][0].replace("part-000", "part-900"), files[0][1])])
    work = f"{scratch}/work"
    got = live.weekly_profile_stream(spark, data, start="2026-02-16 00:00:00", work_dir=work, max_files_per_trigger=2).toPandas()
    batch = history.weekly_profile(spark, small, as_of="2026-02-23 00:00:00", lookback_days=7).toPandas()
    assert_frames_match(got, batch)


def test_hourly_stream_equals_brute_force(spark, folder, scratch):
    small = folder
    data, files = _readings_folder(small, scratch, 3)
    _land(files[:1])
    work = f"{scratch}/work"
    live.hourly_availability_stream(spark, data, work_dir=work, max_files_per_trigger=1)
    _land(files[1:])
    got = live.hourly_availability_stream(spark, data, work_dir=work, max_files_per_trigger=1).toPandas()
    raw = pd.read_parquet(f"{small}/station_readings.parquet").drop_duplicates()
    raw["hour_ts"] = raw.scraped_at.dt.floor("h")
    exp = raw.groupby(["station_id", "hour_ts"]).available_bikes.agg(["mean", "count"]).reset_index()
    exp.columns = ["station_id", "hour_ts", "y_available_bikes", "readings"]
    assert_frames_match(got, exp)


def test_rows_seen_are_kept_on_disk(spark, small, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    live.hourly_availability_stream(spark, small, work_dir=scratch)
    with open(f"{scratch}/checkpoint/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(provider) == before


def test_update_log_is_summed_up(spark, scratch, monkeypatch):
    monkeypatch.setattr(runner, "SUMMARY_BATCHES", 3)
    path, schema = f"{scratch}/log", StructType().add("k", "integer").add("v", "integer")
    assert runner.latest_updates(spark, path, ["k"], schema).count() == 0
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7]:
        rows = [(k, batch_id) for k in range(5) if (k + batch_id) % 2 == 0]
        runner.publish_updates(spark.createDataFrame(rows, schema), batch_id, path, ["k"])
    assert sorted(map(tuple, runner.latest_updates(spark, path, ["k"], schema).collect())) == [(0, 6), (1, 7), (2, 6), (3, 7), (4, 6)]
    assert runner._current_log(spark, path, ["k"], schema).count() == 7  # five keys and the last batch


def test_live_views_start_without_landed_files(spark, small, scratch):
    os.makedirs(f"{scratch}/station_readings.parquet")
    os.makedirs(f"{scratch}/weather_observations.parquet")
    views = (live.live_station_status, live.live_weather_card, live.weekly_profile_stream, live.hourly_availability_stream)
    assert [view(spark, scratch).count() for view in views] == [0, 0, 0, 0]
