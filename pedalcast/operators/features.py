"""Training rows and model features for the station forecast.

The training set joins hourly station availability to hourly weather.
Weather is aggregated to one row per clock hour *before* the join, so the
weather side has at most 24 rows per lookback day whatever the data size;
that bound is what makes broadcasting it safe.  The lag is a window per
station over hourly rows: a station contributes at most 24 rows per day,
so even a hub that reports every few seconds has a short window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.calendar import TimeLike, cyclic_hour, hour_of_day, weekday_index
from pedalcast.functions.conditions import is_rain
from pedalcast.operators.history import hourly_availability
from pedalcast.operators.weather import hourly_weather

# Model features, in the order of the coefficient vector.
FEATURES = (
    "lag_1h",
    "wind_speed",
    "temp",
    "temp2",
    "rain",
    "sin_hour",
    "cos_hour",
    "wd_1",
    "wd_2",
    "wd_3",
    "wd_4",
    "wd_5",
    "wd_6",
)
TRAINING_COLUMNS = ("station_id", "hour_ts", "y_available_bikes", "wind_speed", "temperature", "weather_main", "lag_1h")


def join_hourly_weather(hourly_bikes: DataFrame, hourly_wx: DataFrame) -> DataFrame:
    """Inner join on the hour; hours whose mean wind or temperature is NULL are dropped.

    The weather side is one row per hour of a bounded window, so it is
    broadcast and the station side is never shuffled for the join.
    """
    wx = hourly_wx.where(F.col("wind_speed").isNotNull() & F.col("temperature").isNotNull())
    return hourly_bikes.join(F.broadcast(wx), "hour_ts", "inner")


def previous_row_lag(df: DataFrame, value: str = "y_available_bikes", out: str = "lag_1h") -> DataFrame:
    """Previous row's value per station in hour order; each station's first row is dropped."""
    w = Window.partitionBy("station_id").orderBy("hour_ts")
    return df.withColumn(out, F.lag(F.col(value)).over(w)).where(F.col(out).isNotNull())


def training_set(
    readings: DataFrame, observations: DataFrame, as_of: TimeLike, lookback_days: int = 7, hourly: DataFrame | None = None
) -> DataFrame:
    """Hourly availability joined to hourly weather, with the previous row's availability.

    ``hourly`` are the ``hourly_sums`` of the same lookback, where a job has them.
    """
    bikes = hourly_availability(readings, as_of, lookback_days, hourly).drop("readings")
    wx = hourly_weather(observations, as_of, lookback_days)
    joined = join_hourly_weather(bikes, wx)
    return previous_row_lag(joined).select(*TRAINING_COLUMNS)


def weather_terms(wind_speed, temperature, weather_main) -> dict:
    """Weather features: wind, temperature, its square and the rain flag."""
    temp = temperature.cast("double")
    return {
        "wind_speed": wind_speed.cast("double"),
        "temp": temp,
        "temp2": temp * temp,
        "rain": is_rain(weather_main),
    }


def calendar_terms(hour_ts) -> dict:
    """Hour-of-day cycle and weekday indicators (Monday is the all-zero baseline)."""
    sin_h, cos_h = cyclic_hour(hour_of_day(hour_ts))
    wd = weekday_index(hour_ts)
    terms = {"sin_hour": sin_h, "cos_hour": cos_h}
    for k in range(1, 7):
        terms[f"wd_{k}"] = F.when(wd == k, F.lit(1)).otherwise(F.lit(0))
    return terms


def design_matrix(training: DataFrame) -> DataFrame:
    """Model features per training row; station_id stays a key column."""
    terms = {
        "lag_1h": F.col("lag_1h").cast("double"),
        **weather_terms(F.col("wind_speed"), F.col("temperature"), F.col("weather_main")),
        **calendar_terms(F.col("hour_ts")),
    }
    return training.select(
        "station_id",
        "hour_ts",
        F.col("y_available_bikes").cast("double").alias("y"),
        *[terms[name].alias(name) for name in FEATURES],
    )
