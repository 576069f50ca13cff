"""Operators over weather observations and forecast revisions.

Forecasts arrive as revisions: every hourly run re-delivers the next 48
target hours.  The current forecast for a (location, target hour) is the
revision with the greatest ``generated_at``.  Picking it is a keyed
aggregate (``max`` over a struct led by ``generated_at``), so it is
map-side combined and never sorts a location's revisions in one task.
Filters on ``forecast_time`` are stated before the reduction; as they
touch only the grouping key, Catalyst keeps them under the aggregate and
pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.calendar import TimeLike, days_before, hour_bucket, hours_after, ts, utc_date
from pedalcast.functions.conditions import greatest_condition, mentions_rain
from pedalcast.functions.display import half_up, weather_category, weather_text
from pedalcast.operators.history import since

MEASURES = (
    "timezone_offset_seconds",
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_deg",
    "clouds",
    "weather_main",
    "weather_description",
)
FORECAST_VALUES = (*MEASURES, "pop")


def hourly_conditions(df: DataFrame, time_col: str) -> DataFrame:
    """Per clock hour over all locations: mean wind, mean temperature, greatest condition."""
    return df.groupBy(hour_bucket(F.col(time_col)).alias("hour_ts")).agg(
        F.avg("wind_speed").alias("wind_speed"),
        F.avg("temperature").alias("temperature"),
        greatest_condition(F.col("weather_main")).alias("weather_main"),
    )


def hourly_weather(observations: DataFrame, as_of: TimeLike, lookback_days: int = 7) -> DataFrame:
    """Hourly observed weather over the lookback, all locations pooled.

    Hours whose means are NULL are kept; the training join drops them.
    """
    needed = observations.select("location_key", "observed_at", "obs_date", "wind_speed", "temperature", "weather_main")
    recent = since(needed, "observed_at", days_before(as_of, lookback_days), "obs_date")
    # Observations that share (location_key, observed_at) are copies of one
    # reading, so de-duplicating on that key removes exactly the repeats
    # while the scan reads only the columns the hourly means need.
    return hourly_conditions(recent.dropDuplicates(["location_key", "observed_at"]), "observed_at")


def in_range(df: DataFrame, col: str, start: TimeLike | None, end: TimeLike | None, closed: bool = False) -> DataFrame:
    """Rows with start <= col < end (or <= end when closed); a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= ts(start))
    if end is not None:
        cond = cond & ((F.col(col) <= ts(end)) if closed else (F.col(col) < ts(end)))
    return df.where(cond)


def latest_revisions(forecasts: DataFrame) -> DataFrame:
    """The newest revision per (location_key, forecast_time).

    All values come from one source row.  Among different revisions with
    the same ``generated_at`` the greatest row wins, which makes the choice
    deterministic.
    """
    newest = F.max(F.struct("generated_at", *FORECAST_VALUES))
    return (
        forecasts.groupBy("location_key", "forecast_time")
        .agg(newest.alias("r"))
        .select(
            "location_key",
            "forecast_time",
            utc_date(F.col("forecast_time")).alias("forecast_date"),
            "r.generated_at",
            *[F.col(f"r.{c}").alias(c) for c in FORECAST_VALUES],
        )
    )


def forecasts_between(forecasts: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """Revisions with start <= forecast_time < end; the date is bounded too, so that other days are not read."""
    days = F.col("forecast_date").between(utc_date(ts(start)), utc_date(ts(end)))
    return in_range(forecasts.where(days), "forecast_time", start, end)


def hourly_weather_forecast(forecasts: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """Hourly forecast weather over [start, end) from the newest revisions, all locations pooled."""
    return hourly_conditions(latest_revisions(forecasts_between(forecasts, start, end)), "forecast_time")


def clamp_hours(hours: int, low: int = 1, high: int = 168) -> int:
    return max(low, min(high, int(hours)))


def weather_forecast_window(
    forecasts: DataFrame,
    as_of: TimeLike,
    hours: int = 72,
    location_key: str | None = None,
) -> DataFrame:
    """The current forecast for the next ``hours`` (clamped to 1..168), ordered by time."""
    rows = forecasts if location_key is None else forecasts.where(F.col("location_key") == F.lit(location_key))
    current = latest_revisions(forecasts_between(rows, as_of, hours_after(as_of, clamp_hours(hours))))
    return current.select(
        "location_key",
        "forecast_time",
        "temperature",
        "feels_like",
        "humidity",
        "pressure",
        "wind_speed",
        "wind_deg",
        "clouds",
        "pop",
        "weather_main",
        "weather_description",
    ).orderBy("forecast_time", "location_key")


def newest_observation(observations: DataFrame) -> DataFrame:
    """Each location's observation with the greatest observed_at."""
    cols = [c for c in ("obs_date", *MEASURES, "visibility") if c in observations.columns]
    newest = F.max(F.struct("observed_at", *cols))
    return observations.groupBy("location_key").agg(newest.alias("r")).select("location_key", "r.*")


def latest_weather(observations: DataFrame) -> DataFrame:
    """The newest observation over all locations; ties go to the smallest location_key."""
    return (
        observations.orderBy(F.col("observed_at").desc(), F.col("location_key").asc())
        .limit(1)
        .select("observed_at", *MEASURES)
    )


def weather_card(observations: DataFrame) -> DataFrame:
    """Display card per location from its newest observation."""
    return card_columns(newest_observation(observations))


def card_columns(current: DataFrame) -> DataFrame:
    """Card fields from one current observation per location."""
    return current.select(
        "location_key",
        "observed_at",
        half_up(F.col("temperature"), 1).alias("temperature"),
        half_up(F.col("wind_speed"), 1).alias("wind_speed"),
        "humidity",
        weather_text(F.col("weather_description"), F.col("weather_main")).alias("description"),
        weather_category(F.col("weather_main")).alias("category"),
    )


def rain_alert(forecasts: DataFrame, as_of: TimeLike, rows: int = 8, horizon_hours: int = 72) -> DataFrame:
    """Does any of a location's next ``rows`` current forecast rows mention rain?

    When different revisions share the newest ``generated_at``, the hour
    counts as rainy if any of them says rain.  The per-location top-``rows``
    is a ``row_number`` filter that Spark plans as a group limit, so each
    location keeps only eight rows before the final aggregate.
    """
    window_rows = forecasts_between(forecasts, as_of, hours_after(as_of, horizon_hours))
    per_hour = window_rows.groupBy("location_key", "forecast_time").agg(
        F.max(F.struct(F.col("generated_at"), mentions_rain(F.col("weather_main")).alias("rain"))).alias("r")
    )
    order = Window.partitionBy("location_key").orderBy("forecast_time")
    first = per_hour.withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows)
    return first.groupBy("location_key").agg(F.bool_or("r.rain").alias("rain"))
