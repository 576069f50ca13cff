"""What to expect at a station: forecasts against the usual level, and for planned rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.calendar import TimeLike, hour_bucket, hour_of_day, ts, weekday_name
from pedalcast.functions.display import availability_class, distance_km, ride_minutes
from pedalcast.operators.views import forecast_at

DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def profile_cells(profile: DataFrame, station_id: int | None = None) -> DataFrame:
    """Stored weekday-by-hour cells of one station, or of all, from Monday to Sunday."""
    rows = profile if station_id is None else profile.where(F.col("station_id") == F.lit(int(station_id)))
    weekday = F.array_position(F.array(*map(F.lit, DAYS)), F.col("day"))
    return rows.select("station_id", "day", "hour", "average").orderBy("station_id", weekday, "hour")


def _class(value: Column) -> Column:
    """The map's colour class whatever the status; NULL without a value or a capacity."""
    return F.when(value.isNotNull() & (F.col("capacity") != 0), availability_class(value, F.col("capacity"), F.lit("OPEN")))


def forecast_vs_profile(store: DataFrame, profile: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Hourly mean forecasts beside the usual level of that weekday and hour.

    An hour is unusual when the two fall into different classes of the map.  Forecasts are averaged
    before the joins, so those see one row per station and hour.
    """
    hourly = store.groupBy("station_id", hour_bucket(F.col("forecast_time")).alias("hour_ts")).agg(F.avg("available_bike").alias("forecast"))
    hourly = hourly.withColumn("day", weekday_name(F.col("hour_ts"))).withColumn("hour", hour_of_day(F.col("hour_ts")).cast("tinyint"))
    usual = profile.select("station_id", "day", "hour", F.col("average").alias("usual"))
    rows = hourly.join(usual, ["station_id", "day", "hour"], "left").join(snapshot.select("station_id", "capacity"), "station_id", "left")
    rows = rows.select(
        "station_id",
        "hour_ts",
        "forecast",
        "usual",
        (F.col("forecast") - F.col("usual")).alias("difference"),
        _class(F.col("forecast")).alias("forecast_class"),
        _class(F.col("usual")).alias("usual_class"),
    )
    return rows.withColumn("unusual", F.col("forecast_class") != F.col("usual_class"))


def journey_outlook(journeys: DataFrame, store: DataFrame, snapshot: DataFrame, depart: TimeLike) -> DataFrame:
    """Whether each planned ride finds a bike at its start and a free stand on arrival, by the stored forecasts.

    All rides leave at ``depart``, so the start needs one forecast per station.  Arrivals are looked up once
    per station and arrival time, not once per ride.
    """
    minutes = ride_minutes(distance_km(F.col("distance_m")))
    rides = journeys.select("journey_id", "start_station_id", "end_station_id", minutes.alias("minutes"))
    rides = rides.withColumn("arrive_at", F.timestamp_add("MINUTE", F.col("minutes"), ts(depart)))

    first = F.min(F.struct("forecast_time", "available_bike"))["available_bike"].cast("int")
    start = store.where(F.col("forecast_time") >= ts(depart)).groupBy(F.col("station_id").alias("start_station_id")).agg(first.alias("bikes_at_start"))

    arrival = rides.select(F.col("end_station_id").alias("station_id"), F.col("arrive_at").alias("target_time")).dropna().distinct()
    arrival = forecast_at(arrival.withColumn("request_id", F.struct("station_id", "target_time")), store)
    arrival = arrival.join(snapshot.select("station_id", "capacity"), "station_id")
    free = F.when(F.col("available_bikes").isNotNull() & F.col("capacity").isNotNull(), F.greatest(F.col("capacity") - F.col("available_bikes"), F.lit(0)))
    arrival = arrival.select(F.col("station_id").alias("end_station_id"), F.col("target_time").alias("arrive_at"), free.alias("stands_at_end"))

    known = F.col("bikes_at_start").isNotNull() & F.col("stands_at_end").isNotNull()
    rows = rides.join(start, "start_station_id", "left").join(arrival, ["end_station_id", "arrive_at"], "left")
    return rows.select(
        "journey_id",
        "start_station_id",
        "end_station_id",
        "minutes",
        "arrive_at",
        "bikes_at_start",
        "stands_at_end",
        F.when(known, (F.col("bikes_at_start") >= 1) & (F.col("stands_at_end") >= 1)).alias("possible"),
    )
