"""Live views kept current by streaming aggregates.

* ``live_station_status`` / ``live_weather_card``: one state row per
  station or location, the reading with the greatest event time seen so
  far.  ``max`` over a struct led by the event time is order-insensitive,
  so a late reading never replaces a newer one and the result does not
  depend on how the input was split into batches.  State is one row per
  key, bounded by the number of stations or locations; no watermark is
  needed.
* ``weekly_profile_stream`` / ``hourly_availability_stream``: exact
  repeats are removed by streaming de-duplication over the whole row
  (rows may arrive however late, so that state keeps every distinct row,
  on the executors' disks), then sums and counts per cell.

Results are published as update logs (see ``runner``): each batch appends
the keys it changed and readers take the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.calendar import TimeLike, hour_bucket, hour_of_day, ts, weekday_name
from pedalcast.functions.display import availability_class, fill_percent, open_label
from pedalcast.operators.history import READING_COLUMNS
from pedalcast.operators.weather import MEASURES, card_columns
from pedalcast.plans import defaults as D
from pedalcast.session import run_dir, use_utc
from pedalcast.streaming.runner import latest_updates, publish_updates, run_until_caught_up, state_on_disk, stream_table


def _run_keyed(spark: SparkSession, aggregated: DataFrame, work: str, keys: list[str]) -> DataFrame:
    """Bring the update log of a streaming aggregate up to date; returns its newest row per key."""
    path = f"{work}/updates"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        publish_updates(batch, batch_id, path, keys)

    run_until_caught_up(aggregated, f"{work}/checkpoint", on_batch, output_mode="update")
    return latest_updates(spark, path, keys, aggregated.schema)


def station_state(readings: DataFrame) -> DataFrame:
    """Per station the reading with the greatest scraped_at; ties by bikes, stands, status (NULL lowest)."""
    state = F.max(F.struct("scraped_at", "available_bikes", "available_stands", "status", "capacity"))
    return readings.groupBy("station_id").agg(state.alias("s"))


def status_columns(state: DataFrame) -> DataFrame:
    """Live map columns from the state row of each station."""
    bikes = F.col("s.available_bikes")
    cap = F.col("s.capacity")
    usable_cap = F.when(cap > 0, cap)
    return state.select(
        "station_id",
        F.col("s.scraped_at").alias("scraped_at"),
        bikes.alias("bikes"),
        F.col("s.available_stands").alias("stands"),
        cap.alias("capacity"),
        open_label(F.col("s.status")).alias("state"),
        fill_percent(bikes, cap).alias("fill_percent"),
        availability_class(bikes, usable_cap, F.col("s.status")).alias("availability"),
    )


def live_station_status(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every station's live status from the stream of readings, late readings ignored."""
    use_utc(spark)
    work = work_dir or run_dir(spark, "live_status")
    state = station_state(stream_table(spark, data_dir, "station_readings", max_files_per_trigger))
    return status_columns(_run_keyed(spark, state, work, ["station_id"]))


def weather_state(observations: DataFrame) -> DataFrame:
    state = F.max(F.struct("observed_at", *MEASURES, "visibility"))
    return observations.groupBy("location_key").agg(state.alias("s"))


def live_weather_card(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each location's weather card from the stream of observations, late ones ignored."""
    use_utc(spark)
    work = work_dir or run_dir(spark, "live_weather")
    state = weather_state(stream_table(spark, data_dir, "weather_observations", max_files_per_trigger))
    latest = _run_keyed(spark, state, work, ["location_key"])
    return card_columns(latest.select("location_key", "s.*"))


def _distinct_readings(stream: DataFrame) -> DataFrame:
    return stream.select(*READING_COLUMNS).dropDuplicates()


def profile_state(readings: DataFrame, start: TimeLike) -> DataFrame:
    rows = _distinct_readings(readings.where(F.col("scraped_at") >= ts(start)))
    return rows.groupBy(
        "station_id",
        weekday_name(F.col("scraped_at")).alias("day"),
        hour_of_day(F.col("scraped_at")).cast("tinyint").alias("hour"),
    ).agg(F.sum(F.col("available_bikes").cast("double")).alias("bikes"), F.count(F.lit(1)).alias("readings"))


def weekly_profile_stream(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = D.PROFILE_STREAM_START,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The weekday x hour profile maintained over a stream of readings."""
    use_utc(spark)
    work = work_dir or run_dir(spark, "profile_stream")
    state = profile_state(stream_table(spark, data_dir, "station_readings", max_files_per_trigger), start)
    with state_on_disk(spark):
        latest = _run_keyed(spark, state, work, ["station_id", "day", "hour"])
    return latest.select(
        "station_id", "day", "hour", (F.col("bikes") / F.col("readings")).alias("average"), F.col("readings").cast("bigint")
    )


def hourly_state(readings: DataFrame) -> DataFrame:
    rows = _distinct_readings(readings)
    return rows.groupBy("station_id", hour_bucket(F.col("scraped_at")).alias("hour_ts")).agg(
        F.sum(F.col("available_bikes").cast("double")).alias("bikes"), F.count(F.lit(1)).alias("readings")
    )


def hourly_availability_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Mean bikes per station and clock hour maintained over a stream with late rows."""
    use_utc(spark)
    work = work_dir or run_dir(spark, "hourly_stream")
    state = hourly_state(stream_table(spark, data_dir, "station_readings", max_files_per_trigger))
    with state_on_disk(spark):
        latest = _run_keyed(spark, state, work, ["station_id", "hour_ts"])
    return latest.select(
        "station_id", "hour_ts", (F.col("bikes") / F.col("readings")).alias("y_available_bikes"), F.col("readings").cast("bigint")
    )
