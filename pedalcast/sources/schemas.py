"""Declared schemas of the stored tables, the landed feeds and the research file.

Tables are always read with these schemas, never inferred, so a reader
fails fast on drift and the Parquet scan reads only the declared columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Weather measurement columns shared by observations and forecasts.
WEATHER_MEASURES = (
    ("timezone_offset_seconds", IntegerType()),
    ("temperature", DoubleType()),
    ("feels_like", DoubleType()),
    ("humidity", IntegerType()),
    ("pressure", IntegerType()),
    ("wind_speed", DoubleType()),
    ("wind_deg", IntegerType()),
    ("clouds", IntegerType()),
    ("weather_main", StringType()),
    ("weather_description", StringType()),
)

STATION_READINGS = _schema(
    ("station_id", LongType()),
    ("scraped_at", TimestampType()),
    ("scraped_date", DateType()),
    ("available_bikes", IntegerType()),
    ("available_stands", IntegerType()),
    ("capacity", IntegerType()),
    ("status", StringType()),
)

STATION_SNAPSHOT = _schema(
    ("station_id", LongType()),
    ("name", StringType()),
    ("address", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("banking", ByteType()),
    ("bonus", ByteType()),
    ("available_bikes", IntegerType()),
    ("available_stands", IntegerType()),
    ("capacity", IntegerType()),
    ("status", StringType()),
    ("scraped_at", TimestampType()),
    ("updated_at", TimestampType()),
)

STATION_PAYLOADS = _schema(
    ("landing_id", LongType()),
    ("fetched_at", TimestampType()),
    ("payload", StringType()),
)

WEATHER_OBSERVATIONS = _schema(
    ("location_key", StringType()),
    ("observed_at", TimestampType()),
    ("obs_date", DateType()),
    *WEATHER_MEASURES,
    ("visibility", IntegerType()),
)

WEATHER_FORECASTS = _schema(
    ("location_key", StringType()),
    ("forecast_time", TimestampType()),
    ("forecast_date", DateType()),
    ("generated_at", TimestampType()),
    *WEATHER_MEASURES,
    ("pop", DoubleType()),
)

WEATHER_PAYLOADS = _schema(
    ("landing_id", LongType()),
    ("fetched_at", TimestampType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("payload", StringType()),
)

# Current weather: one row per location, replaced when a newer observation lands.
WEATHER_CURRENT = _schema(
    ("location_key", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("observed_at", TimestampType()),
    ("timezone_offset_seconds", IntegerType()),
    ("temperature", DoubleType()),
    ("feels_like", DoubleType()),
    ("humidity", IntegerType()),
    ("pressure", IntegerType()),
    ("wind_speed", DoubleType()),
    ("wind_deg", IntegerType()),
    ("clouds", IntegerType()),
    ("visibility", IntegerType()),
    ("weather_main", StringType()),
    ("weather_description", StringType()),
    ("updated_at", TimestampType()),
)

FORECAST_STORE = _schema(
    ("station_id", LongType()),
    ("forecast_time", TimestampType()),
    ("available_bike", DoubleType()),
    ("updated_at", TimestampType()),
)

PROFILE_STORE = _schema(
    ("station_id", LongType()),
    ("day", StringType()),
    ("hour", ByteType()),
    ("average", DoubleType()),
    ("updated_at", TimestampType()),
)

RESEARCH_READINGS = _schema(
    ("last_reported", StringType()),
    ("station_id", LongType()),
    ("num_bikes_available", IntegerType()),
    ("max_air_temperature_celsius", DoubleType()),
    ("min_air_temperature_celsius", DoubleType()),
    ("max_relative_humidity_percent", DoubleType()),
    ("min_relative_humidity_percent", DoubleType()),
    ("max_barometric_pressure_hpa", DoubleType()),
    ("min_barometric_pressure_hpa", DoubleType()),
)

FORECAST_REQUESTS = _schema(
    ("request_id", LongType()),
    ("station_id", LongType()),
    ("target_time", TimestampType()),
)

JOURNEYS = _schema(
    ("journey_id", LongType()),
    ("start_station_id", LongType()),
    ("end_station_id", LongType()),
    ("distance_m", DoubleType()),
)

# Hourly training rows: the shape of the training set and of the stand-in rows.
HOURLY_TRAINING = _schema(
    ("station_id", LongType()),
    ("hour_ts", TimestampType()),
    ("y_available_bikes", DoubleType()),
    ("wind_speed", DoubleType()),
    ("temperature", DoubleType()),
    ("weather_main", StringType()),
    ("lag_1h", DoubleType()),
)

TABLES: dict[str, StructType] = {
    "station_readings": STATION_READINGS,
    "station_snapshot": STATION_SNAPSHOT,
    "station_payloads": STATION_PAYLOADS,
    "weather_observations": WEATHER_OBSERVATIONS,
    "weather_forecasts": WEATHER_FORECASTS,
    "weather_payloads": WEATHER_PAYLOADS,
    "forecast_store": FORECAST_STORE,
    "profile_store": PROFILE_STORE,
    "research_readings": RESEARCH_READINGS,
    "forecast_requests": FORECAST_REQUESTS,
    "journeys": JOURNEYS,
    "fallback_hourly": HOURLY_TRAINING,
}
