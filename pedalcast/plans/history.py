"""Jobs over stored history and weather: profiles, hourly series, checks and audits.

Each job takes a session and the folder holding the stored tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results
in plain SQL over the tables (registered as views under their names); the
test suite runs them on DuckDB as an independent check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pedalcast.functions.calendar import TimeLike, hours_after
from pedalcast.operators import history as hist
from pedalcast.operators import weather as wx
from pedalcast.plans import defaults as D
from pedalcast.plans.ingest import drop_expired_days
from pedalcast.session import run_dir, use_utc
from pedalcast.sources.lasting import DATE_COLUMNS, StoredTables
from pedalcast.sources.store import write_partitioned
from pedalcast.sources.tables import read_table


def weekly_profile(spark: SparkSession, data_dir: str, as_of: TimeLike = D.AS_OF, lookback_days: int = D.LOOKBACK_DAYS) -> DataFrame:
    """How many bikes each station usually has, by weekday and hour of day."""
    use_utc(spark)
    return hist.weekly_profile(read_table(spark, data_dir, "station_readings"), as_of, lookback_days)


WEEKLY_PROFILE_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM station_readings
  WHERE scraped_at >= TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 7 DAY)
SELECT station_id, dayname(scraped_at) AS day, CAST(hour(scraped_at) AS TINYINT) AS hour,
       avg(available_bikes)::DOUBLE AS average, count(*) AS readings
FROM r GROUP BY station_id, dayname(scraped_at), hour(scraped_at)
"""


def hourly_availability(spark: SparkSession, data_dir: str, as_of: TimeLike = D.AS_OF, lookback_days: int = D.LOOKBACK_DAYS) -> DataFrame:
    """Mean bikes per station and clock hour over the lookback."""
    use_utc(spark)
    return hist.hourly_availability(read_table(spark, data_dir, "station_readings"), as_of, lookback_days)


HOURLY_AVAILABILITY_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM station_readings
  WHERE scraped_at >= TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 7 DAY)
SELECT station_id, date_trunc('hour', scraped_at) AS hour_ts,
       avg(available_bikes)::DOUBLE AS y_available_bikes, count(*) AS readings
FROM r GROUP BY 1, 2
"""


def hourly_weather(spark: SparkSession, data_dir: str, as_of: TimeLike = D.AS_OF, lookback_days: int = D.LOOKBACK_DAYS) -> DataFrame:
    """Hourly mean wind and temperature and the greatest condition, all locations pooled."""
    use_utc(spark)
    return wx.hourly_weather(read_table(spark, data_dir, "weather_observations"), as_of, lookback_days)


HOURLY_WEATHER_SQL = """
WITH o AS (
  SELECT DISTINCT * FROM weather_observations
  WHERE observed_at >= TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 7 DAY)
SELECT date_trunc('hour', observed_at) AS hour_ts, avg(wind_speed) AS wind_speed,
       avg(temperature) AS temperature,
       arg_max(weather_main, lower(strip_accents(weather_main))) AS weather_main
FROM o GROUP BY 1
"""


def hourly_weather_forecast(spark: SparkSession, data_dir: str, start: TimeLike = D.AS_OF, end: TimeLike | None = None) -> DataFrame:
    """Hourly forecast weather over [start, end) from the newest revisions (end defaults to start + 24 h)."""
    use_utc(spark)
    stop = end if end is not None else hours_after(start, 24)
    return wx.hourly_weather_forecast(read_table(spark, data_dir, "weather_forecasts"), start, stop)


HOURLY_WEATHER_FORECAST_SQL = """
WITH one AS (
  SELECT * FROM (SELECT DISTINCT * FROM weather_forecasts)
  QUALIFY row_number() OVER (
    PARTITION BY location_key, forecast_time
    ORDER BY generated_at DESC, timezone_offset_seconds DESC NULLS LAST, temperature DESC NULLS LAST,
             feels_like DESC NULLS LAST, humidity DESC NULLS LAST, pressure DESC NULLS LAST,
             wind_speed DESC NULLS LAST, wind_deg DESC NULLS LAST, clouds DESC NULLS LAST,
             weather_main DESC NULLS LAST, weather_description DESC NULLS LAST, pop DESC NULLS LAST) = 1)
SELECT date_trunc('hour', forecast_time) AS hour_ts, avg(wind_speed) AS wind_speed,
       avg(temperature) AS temperature,
       arg_max(weather_main, lower(strip_accents(weather_main))) AS weather_main
FROM one
WHERE forecast_time >= TIMESTAMPTZ '2026-02-23 00:00:00+00'
  AND forecast_time < TIMESTAMPTZ '2026-02-24 00:00:00+00'
GROUP BY 1
"""

LATEST_WEATHER_FORECAST_SQL = """
SELECT location_key, forecast_time, forecast_time::DATE AS forecast_date, generated_at,
       timezone_offset_seconds, temperature, feels_like, humidity, pressure, wind_speed, wind_deg,
       clouds, weather_main, weather_description, pop
FROM (SELECT DISTINCT * FROM weather_forecasts)
QUALIFY row_number() OVER (
  PARTITION BY location_key, forecast_time
  ORDER BY generated_at DESC, timezone_offset_seconds DESC NULLS LAST, temperature DESC NULLS LAST,
           feels_like DESC NULLS LAST, humidity DESC NULLS LAST, pressure DESC NULLS LAST,
           wind_speed DESC NULLS LAST, wind_deg DESC NULLS LAST, clouds DESC NULLS LAST,
           weather_main DESC NULLS LAST, weather_description DESC NULLS LAST, pop DESC NULLS LAST) = 1
"""

WEATHER_FORECAST_WINDOW_SQL = """
SELECT location_key, forecast_time, temperature, feels_like, humidity, pressure, wind_speed, wind_deg,
       clouds, pop, weather_main, weather_description
FROM (SELECT DISTINCT * FROM weather_forecasts
      WHERE forecast_time >= TIMESTAMPTZ '2026-02-23 00:00:00+00'
        AND forecast_time < TIMESTAMPTZ '2026-02-23 00:00:00+00' + INTERVAL 72 HOUR)
QUALIFY row_number() OVER (
  PARTITION BY location_key, forecast_time
  ORDER BY generated_at DESC, timezone_offset_seconds DESC NULLS LAST, temperature DESC NULLS LAST,
           feels_like DESC NULLS LAST, humidity DESC NULLS LAST, pressure DESC NULLS LAST,
           wind_speed DESC NULLS LAST, wind_deg DESC NULLS LAST, clouds DESC NULLS LAST,
           weather_main DESC NULLS LAST, weather_description DESC NULLS LAST, pop DESC NULLS LAST) = 1
ORDER BY forecast_time, location_key
"""


def latest_weather_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reduce forecast revisions to the newest per location and target hour, stored by forecast date.

    The result is written partitioned by ``forecast_date``; only the dates
    present in the result are (re)written.  Returns the written table.
    """
    use_utc(spark)
    current = wx.latest_revisions(read_table(spark, data_dir, "weather_forecasts"))
    path = out_dir or f"{run_dir(spark, 'weather_forecast')}/weather_forecasts"
    write_partitioned(current, path, "forecast_date")
    return spark.read.parquet(path).select(*current.columns)


def weather_forecast_window(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = D.AS_OF,
    hours: int = D.WEATHER_WINDOW_HOURS,
    location_key: str | None = None,
) -> DataFrame:
    """The current weather forecast for the next hours, ordered by time."""
    use_utc(spark)
    return wx.weather_forecast_window(read_table(spark, data_dir, "weather_forecasts"), as_of, hours, location_key)


def latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest observation over all locations."""
    use_utc(spark)
    return wx.latest_weather(read_table(spark, data_dir, "weather_observations"))


LATEST_WEATHER_SQL = """
SELECT observed_at, timezone_offset_seconds, temperature, feels_like, humidity, pressure,
       wind_speed, wind_deg, clouds, weather_main, weather_description
FROM weather_observations ORDER BY observed_at DESC, location_key ASC LIMIT 1
"""


def weather_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather card per location from its newest observation."""
    use_utc(spark)
    return wx.weather_card(read_table(spark, data_dir, "weather_observations"))


WEATHER_CARD_SQL = """
WITH cur AS (
  SELECT * FROM weather_observations
  QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY observed_at DESC) = 1)
SELECT location_key, observed_at,
       floor(temperature * 10 + 0.5) / 10 AS temperature,
       floor(wind_speed * 10 + 0.5) / 10 AS wind_speed,
       humidity,
       coalesce(nullif(weather_description, ''), nullif(weather_main, ''), '—') AS description,
       CASE WHEN lower(weather_main) LIKE '%clear%' THEN 'clear'
            WHEN lower(weather_main) LIKE '%cloud%' THEN 'cloud'
            WHEN lower(weather_main) LIKE '%rain%' THEN 'rain'
            WHEN lower(weather_main) LIKE '%drizzle%' THEN 'drizzle'
            WHEN lower(weather_main) LIKE '%snow%' THEN 'snow'
            WHEN lower(weather_main) LIKE '%thunder%' THEN 'thunder'
            WHEN lower(weather_main) LIKE '%mist%' OR lower(weather_main) LIKE '%fog%' THEN 'fog'
            ELSE 'other' END AS category
FROM cur
"""


def rain_alert(spark: SparkSession, data_dir: str, as_of: TimeLike = D.AS_OF) -> DataFrame:
    """Per location: does any of the next eight current forecast rows mention rain?"""
    use_utc(spark)
    return wx.rain_alert(read_table(spark, data_dir, "weather_forecasts"), as_of)


RAIN_ALERT_SQL = """
WITH w AS (
  SELECT * FROM weather_forecasts
  WHERE forecast_time >= TIMESTAMPTZ '2026-02-23 00:00:00+00'
    AND forecast_time < TIMESTAMPTZ '2026-02-23 00:00:00+00' + INTERVAL 72 HOUR),
cur AS (
  SELECT location_key, forecast_time,
         bool_or(coalesce(lower(weather_main) LIKE '%rain%', false)) AS rain
  FROM w
  WHERE (location_key, forecast_time, generated_at) IN (
    SELECT location_key, forecast_time, max(generated_at) FROM w GROUP BY 1, 2)
  GROUP BY 1, 2),
firsts AS (
  SELECT * FROM cur
  QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY forecast_time) <= 8)
SELECT location_key, bool_or(rain) AS rain FROM firsts GROUP BY 1
"""


def snapshot_changes(spark: SparkSession, data_dir: str, t1: TimeLike = D.CHANGE_T1, t2: TimeLike = D.CHANGE_T2) -> DataFrame:
    """Stations added, removed or moved to another availability class between t1 and t2."""
    use_utc(spark)
    return hist.snapshot_changes(read_table(spark, data_dir, "station_readings"), t1, t2)


SNAPSHOT_CHANGES_SQL = """
WITH s AS (
  SELECT *, CASE WHEN upper(status) = 'OPEN' AND capacity <> 0 THEN
              CASE WHEN available_bikes / capacity >= 0.5 THEN 'ok'
                   WHEN available_bikes / capacity >= 0.2 THEN 'mid' ELSE 'low' END
            ELSE 'off' END AS cls
  FROM station_readings),
a AS (
  SELECT station_id, cls FROM s
  WHERE scraped_at > TIMESTAMPTZ '2026-02-22 12:00:00+00' - INTERVAL 15 MINUTE
    AND scraped_at <= TIMESTAMPTZ '2026-02-22 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY scraped_at DESC, available_bikes DESC,
                             available_stands DESC, capacity DESC, status DESC NULLS LAST) = 1),
b AS (
  SELECT station_id, cls FROM s
  WHERE scraped_at > TIMESTAMPTZ '2026-02-22 18:00:00+00' - INTERVAL 15 MINUTE
    AND scraped_at <= TIMESTAMPTZ '2026-02-22 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY scraped_at DESC, available_bikes DESC,
                             available_stands DESC, capacity DESC, status DESC NULLS LAST) = 1)
SELECT coalesce(a.station_id, b.station_id) AS station_id,
       CASE WHEN a.station_id IS NULL THEN 'added' WHEN b.station_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.cls AS old_class, b.cls AS new_class
FROM a FULL OUTER JOIN b ON a.station_id = b.station_id
WHERE a.station_id IS NULL OR b.station_id IS NULL OR a.cls <> b.cls
"""


def daily_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per day (exact) and reporting stations per day (approximate)."""
    use_utc(spark)
    return hist.daily_coverage(read_table(spark, data_dir, "station_readings"))


def availability_quantiles(spark: SparkSession, data_dir: str, as_of: TimeLike = D.AS_OF, lookback_days: int = D.LOOKBACK_DAYS) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of bikes per station over the lookback."""
    use_utc(spark)
    return hist.availability_quantiles(read_table(spark, data_dir, "station_readings"), as_of, lookback_days)


def history_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated history keys, telling exact replays from conflicting values."""
    use_utc(spark)
    return hist.history_key_conflicts(read_table(spark, data_dir, "station_readings"))


HISTORY_KEY_CONFLICTS_SQL = """
WITH v AS (
  SELECT station_id, scraped_at, count(*) AS copies FROM station_readings
  GROUP BY station_id, scraped_at, scraped_date, available_bikes, available_stands, capacity, status)
SELECT station_id, scraped_at, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       count(*) > 1 AS conflict
FROM v GROUP BY 1, 2 HAVING sum(copies) > 1
"""


def data_sufficiency(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = D.AS_OF,
    min_rows: int = D.MIN_ROWS,
    max_age_hours: float = D.MAX_AGE_HOURS,
    min_lookback_days: int = D.LOOKBACK_DAYS,
) -> DataFrame:
    """The training gate's verdict on stored history."""
    use_utc(spark)
    return hist.data_sufficiency(read_table(spark, data_dir, "station_readings"), as_of, min_rows, max_age_hours, min_lookback_days)


DATA_SUFFICIENCY_SQL = """
WITH a AS (
  SELECT count(*) FILTER (WHERE scraped_at >= TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 7 DAY) AS rows_in_window,
         max(scraped_at) AS newest_at, min(scraped_at) AS oldest_at
  FROM station_readings)
SELECT NOT (rows_in_window < 5000
            OR newest_at IS NULL OR newest_at < TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 48 HOUR
            OR oldest_at IS NULL OR oldest_at > TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 7 DAY) AS ok,
       CASE WHEN rows_in_window < 5000 THEN 'too few rows in the last 7 days: ' || rows_in_window || ' < 5000'
            WHEN newest_at IS NULL OR newest_at < TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 48 HOUR
              THEN 'newest reading is more than 48 hours old'
            WHEN oldest_at IS NULL OR oldest_at > TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 7 DAY
              THEN 'history spans less than 7 days'
            ELSE 'data is sufficient' END AS reason,
       rows_in_window, newest_at, oldest_at
FROM a
"""


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, stations, time ranges and mean bikes of history and weather."""
    use_utc(spark)
    return hist.data_quality_summary(
        read_table(spark, data_dir, "station_readings"),
        read_table(spark, data_dir, "weather_observations"),
    )


DATA_QUALITY_SUMMARY_SQL = """
WITH b AS (
  SELECT count(*) AS bike_rows, count(DISTINCT station_id) AS unique_stations,
         min(scraped_at) AS bike_earliest, max(scraped_at) AS bike_latest,
         sum(available_bikes)::HUGEINT AS s, count(available_bikes) AS n
  FROM station_readings),
w AS (
  SELECT count(*) AS weather_rows, min(observed_at) AS weather_earliest, max(observed_at) AS weather_latest
  FROM weather_observations)
SELECT bike_rows, unique_stations, bike_earliest, bike_latest,
       CASE WHEN n = 0 THEN 0.0
            ELSE sign(s) * ((abs(s) * 200 + n) // (2 * n))::DOUBLE / 100.0 END AS avg_bikes,
       weather_rows, weather_earliest, weather_latest
FROM b, w
"""


def table_audit(spark: SparkSession, data_dir: str, as_of: TimeLike = D.AS_OF) -> DataFrame:
    """Row counts of the stored tables and whether the newest forecast lies in the future."""
    use_utc(spark)
    return hist.table_audit(
        read_table(spark, data_dir, "station_snapshot"),
        read_table(spark, data_dir, "weather_observations"),
        read_table(spark, data_dir, "profile_store"),
        read_table(spark, data_dir, "forecast_store"),
        as_of,
    )


TABLE_AUDIT_SQL = """
SELECT 'station_snapshot' AS table_name, count(*) AS row_count, NULL::TIMESTAMPTZ AS newest,
       NULL::BOOLEAN AS forecast_in_future FROM station_snapshot
UNION ALL
SELECT 'weather_current', count(DISTINCT location_key), NULL, NULL FROM weather_observations
UNION ALL
SELECT 'profile_store', count(*), NULL, NULL FROM profile_store
UNION ALL
SELECT 'forecast_store', count(*), max(forecast_time),
       max(forecast_time) > TIMESTAMPTZ '2026-02-23 00:00:00+00' FROM forecast_store
"""


def empty_full_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and how long each station was without bikes or without free stands, over the stored history."""
    use_utc(spark)
    return hist.empty_full_spells(read_table(spark, data_dir, "station_readings"))


EMPTY_FULL_SPELLS_SQL = """
WITH r AS (
  SELECT station_id, scraped_at,
         CASE WHEN available_bikes = 0 THEN 'empty' WHEN available_stands = 0 THEN 'full' ELSE '' END AS state
  FROM station_readings WHERE upper(status) = 'OPEN' AND capacity <> 0
  QUALIFY row_number() OVER (PARTITION BY station_id, scraped_at ORDER BY available_bikes DESC, available_stands DESC) = 1),
n AS (
  SELECT *, lead(scraped_at) OVER w AS next_at,
         row_number() OVER w - row_number() OVER (PARTITION BY station_id, state ORDER BY scraped_at) AS spell
  FROM r WINDOW w AS (PARTITION BY station_id ORDER BY scraped_at))
SELECT station_id, state, min(scraped_at) AS started_at, arg_max(struct_pack(x := next_at), scraped_at).x AS ended_at, count(*) AS readings
FROM n WHERE state <> '' GROUP BY station_id, state, spell
"""


def retention_sweep(spark: SparkSession, data_dir: str, as_of: TimeLike = D.AS_OF, tables: StoredTables | None = None) -> DataFrame:
    """Take whole days older than each table's retention out of ``tables`` and report what each keeps."""
    use_utc(spark)
    tables = (tables or StoredTables.fresh(spark, "retention")).load(data_dir, D.RETENTION_DAYS)
    drop_expired_days(tables, as_of)
    reports = [hist.rows_per_day(tables.read(name), DATE_COLUMNS[name], name) for name in D.RETENTION_DAYS]
    return reduce(DataFrame.unionByName, reports)


RETENTION_SWEEP_SQL = """
SELECT 'station_readings' AS table_name, scraped_date AS day, count(*) AS row_count
FROM station_readings WHERE scraped_date >= DATE '2026-02-23' - INTERVAL 7 DAY GROUP BY 2
UNION ALL
SELECT 'weather_observations', obs_date, count(*)
FROM weather_observations WHERE obs_date >= DATE '2026-02-23' - INTERVAL 7 DAY GROUP BY 2
UNION ALL
SELECT 'weather_forecasts', forecast_date, count(*)
FROM weather_forecasts WHERE forecast_date >= DATE '2026-02-23' - INTERVAL 3 DAY GROUP BY 2
"""

