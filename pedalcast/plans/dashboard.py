"""Dashboard jobs: station views, forecast lookups and the journey planner.

Each job reads the stored tables from a folder and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over the tables, for the test suite's independent DuckDB check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcast.functions.calendar import TimeLike
from pedalcast.operators import outlook, views
from pedalcast.plans import defaults as D
from pedalcast.session import run_dir, use_utc
from pedalcast.sources.tables import read_table


def station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted ids of the stations to forecast: the snapshot's, else history's."""
    use_utc(spark)
    return views.station_ids(read_table(spark, data_dir, "station_snapshot"), read_table(spark, data_dir, "station_readings"))


STATION_IDS_SQL = """
SELECT DISTINCT station_id FROM station_snapshot WHERE station_id IS NOT NULL ORDER BY station_id
"""


def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's latest state from the snapshot, ordered by station."""
    use_utc(spark)
    return views.current_stations(read_table(spark, data_dir, "station_snapshot"))


CURRENT_STATIONS_SQL = """
SELECT station_id, name, address, latitude, longitude, available_bikes, available_stands,
       capacity, status, scraped_at
FROM station_snapshot ORDER BY station_id
"""


def current_stations_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stations endpoint as JSON documents, also written as JSON lines to a folder."""
    use_utc(spark)
    docs = views.stations_json(read_table(spark, data_dir, "station_snapshot"))
    path = out_dir or f"{run_dir(spark, 'stations_json')}/stations"
    docs.select("doc").write.mode("errorifexists").text(path)
    return docs


def station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map status per station."""
    use_utc(spark)
    return views.station_status(read_table(spark, data_dir, "station_snapshot"))


STATION_STATUS_SQL = """
WITH s AS (
  SELECT *, coalesce(available_bikes, 0) AS b, coalesce(capacity, 1) AS c FROM station_snapshot)
SELECT station_id,
       CASE WHEN name IS NULL OR name = '' THEN 'Station ' || station_id::VARCHAR ELSE name END AS display_name,
       CASE WHEN upper(status) = 'OPEN' THEN 'Open' ELSE 'Closed' END AS state,
       b::INTEGER AS bikes,
       coalesce(available_stands, c - b)::INTEGER AS stands,
       CASE WHEN c = 0 THEN NULL ELSE least(100, floor(100.0 * b / c + 0.5))::INTEGER END AS fill_percent,
       CASE WHEN coalesce(upper(status) = 'OPEN', false) AND capacity IS NOT NULL AND capacity <> 0 THEN
              CASE WHEN b / capacity >= 0.5 THEN 'ok' WHEN b / capacity >= 0.2 THEN 'mid' ELSE 'low' END
            ELSE 'off' END AS availability
FROM s
"""


def network_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stations, total bikes and total free stands."""
    use_utc(spark)
    return views.network_totals(read_table(spark, data_dir, "station_snapshot"))


NETWORK_TOTALS_SQL = """
SELECT count(*) AS stations, coalesce(sum(coalesce(available_bikes, 0)), 0)::BIGINT AS bikes,
       coalesce(sum(coalesce(available_stands, 0)), 0)::BIGINT AS stands
FROM station_snapshot
"""


def station_forecast_window(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = D.AS_OF,
    hours: int = D.FORECAST_HOURS,
    station_id: int | None = None,
) -> DataFrame:
    """Stored forecasts in [as_of, as_of + hours), hours clamped to 1..168."""
    use_utc(spark)
    return views.station_forecast_window(read_table(spark, data_dir, "forecast_store"), as_of, hours, station_id)


STATION_FORECAST_WINDOW_SQL = """
SELECT station_id, forecast_time, available_bike FROM forecast_store
WHERE forecast_time >= TIMESTAMPTZ '2026-02-23 00:00:00+00'
  AND forecast_time < TIMESTAMPTZ '2026-02-23 00:00:00+00' + INTERVAL 24 HOUR
ORDER BY station_id, forecast_time
"""


def station_forecast_window_closed(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = D.AS_OF,
    hours: int = D.FORECAST_HOURS,
    station_id: int | None = None,
) -> DataFrame:
    """Stored forecasts in [as_of, as_of + hours], unclamped, value column ``available_bikes``."""
    use_utc(spark)
    return views.station_forecast_window(read_table(spark, data_dir, "forecast_store"), as_of, hours, station_id, closed=True)


STATION_FORECAST_WINDOW_CLOSED_SQL = """
SELECT station_id, forecast_time, available_bike AS available_bikes FROM forecast_store
WHERE forecast_time >= TIMESTAMPTZ '2026-02-23 00:00:00+00'
  AND forecast_time <= TIMESTAMPTZ '2026-02-23 00:00:00+00' + INTERVAL 24 HOUR
ORDER BY station_id, forecast_time
"""


def forecast_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first stored forecast at or after each request's time, for its station."""
    use_utc(spark)
    return views.forecast_at(read_table(spark, data_dir, "forecast_requests"), read_table(spark, data_dir, "forecast_store"))


FORECAST_AT_SQL = """
SELECT r.request_id, r.station_id, r.target_time, s.forecast_time,
       CAST(trunc(s.available_bike) AS INTEGER) AS available_bikes
FROM forecast_requests r
ASOF LEFT JOIN forecast_store s
  ON r.station_id = s.station_id AND s.forecast_time >= r.target_time
"""


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end names and positions, a label, distance in km and cycling minutes per journey."""
    use_utc(spark)
    return views.journey_summary(read_table(spark, data_dir, "journeys"), read_table(spark, data_dir, "station_snapshot"))


JOURNEY_SUMMARY_SQL = """
WITH j AS (SELECT *, floor(distance_m / 100.0 + 0.5) / 10.0 AS km FROM journeys)
SELECT j.journey_id, a.name AS start_name, a.latitude AS start_latitude, a.longitude AS start_longitude,
       b.name AS end_name, b.latitude AS end_latitude, b.longitude AS end_longitude,
       a.name || ' → ' || b.name AS label, j.km AS distance_km,
       CASE WHEN j.km IS NULL THEN NULL ELSE greatest(3, floor(j.km / 0.25 + 0.5))::INTEGER END AS minutes
FROM j
LEFT JOIN station_snapshot a ON a.station_id = j.start_station_id
LEFT JOIN station_snapshot b ON b.station_id = j.end_station_id
"""


def station_profile_lookup(spark: SparkSession, data_dir: str, station_id: int | None = None) -> DataFrame:
    """The stored weekday-by-hour profile of a station (all stations by default), as it was saved."""
    use_utc(spark)
    return outlook.profile_cells(read_table(spark, data_dir, "profile_store"), station_id)


STATION_PROFILE_LOOKUP_SQL = """
SELECT station_id, day, hour, average FROM profile_store
ORDER BY station_id, list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day), hour
"""


def forecast_vs_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts per hour beside the usual availability, with the unusual hours flagged."""
    use_utc(spark)
    tables = [read_table(spark, data_dir, name) for name in ("forecast_store", "profile_store", "station_snapshot")]
    return outlook.forecast_vs_profile(*tables)


FORECAST_VS_PROFILE_SQL = """
WITH f AS (
  SELECT station_id, date_trunc('hour', forecast_time) AS hour_ts, avg(available_bike) AS forecast
  FROM forecast_store GROUP BY 1, 2),
j AS (
  SELECT f.*, p.average AS usual, nullif(s.capacity, 0) AS c
  FROM f
  LEFT JOIN profile_store p ON p.station_id = f.station_id AND p.day = dayname(hour_ts) AND p.hour = hour(hour_ts)
  LEFT JOIN station_snapshot s ON s.station_id = f.station_id),
k AS (
  SELECT *,
         CASE WHEN forecast / c >= 0.5 THEN 'ok' WHEN forecast / c >= 0.2 THEN 'mid' WHEN forecast / c IS NOT NULL THEN 'low' END AS forecast_class,
         CASE WHEN usual / c >= 0.5 THEN 'ok' WHEN usual / c >= 0.2 THEN 'mid' WHEN usual / c IS NOT NULL THEN 'low' END AS usual_class
  FROM j)
SELECT station_id, hour_ts, forecast, usual, forecast - usual AS difference, forecast_class, usual_class,
       forecast_class <> usual_class AS unusual
FROM k
"""


def journey_outlook(spark: SparkSession, data_dir: str, depart: TimeLike = D.AS_OF) -> DataFrame:
    """Whether each planned ride will find a bike at its start and a free stand at its end."""
    use_utc(spark)
    tables = [read_table(spark, data_dir, name) for name in ("journeys", "forecast_store", "station_snapshot")]
    return outlook.journey_outlook(*tables, depart)


JOURNEY_OUTLOOK_SQL = """
WITH j AS (
  SELECT *, greatest(3, floor(floor(distance_m / 100.0 + 0.5) / 10.0 / 0.25 + 0.5))::INTEGER AS m FROM journeys),
t AS (
  SELECT journey_id, start_station_id, end_station_id, CASE WHEN distance_m IS NOT NULL THEN m END AS minutes,
         TIMESTAMPTZ '2026-02-23 00:00:00+00' AS depart_at,
         CASE WHEN distance_m IS NOT NULL THEN TIMESTAMPTZ '2026-02-23 00:00:00+00' + to_minutes(m) END AS arrive_at
  FROM j),
r AS (
  SELECT t.*, CAST(trunc(a.available_bike) AS INTEGER) AS bikes_at_start,
         CASE WHEN s.capacity IS NOT NULL AND b.available_bike IS NOT NULL
              THEN greatest(s.capacity - CAST(trunc(b.available_bike) AS INTEGER), 0) END AS stands_at_end
  FROM t
  ASOF LEFT JOIN forecast_store a ON a.station_id = t.start_station_id AND a.forecast_time >= t.depart_at
  ASOF LEFT JOIN forecast_store b ON b.station_id = t.end_station_id AND b.forecast_time >= t.arrive_at
  LEFT JOIN station_snapshot s ON s.station_id = t.end_station_id)
SELECT journey_id, start_station_id, end_station_id, minutes, arrive_at, bikes_at_start, stands_at_end,
       CASE WHEN bikes_at_start IS NOT NULL AND stands_at_end IS NOT NULL
            THEN bikes_at_start >= 1 AND stands_at_end >= 1 END AS possible
FROM r
"""
