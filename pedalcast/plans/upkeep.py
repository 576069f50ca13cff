"""Jobs that keep stored tables current over many runs, each in its own set of lasting tables.

Landed responses arrive in order of ``landing_id``; a job takes them in several runs on the same tables, as
polling does.  The result does not depend on how the landings are split, and taking them again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.calendar import TimeLike, ts
from pedalcast.plans import defaults as D
from pedalcast.plans.ingest import (
    drop_expired_days,
    start_current_weather,
    take_station_landings,
    take_weather_landings,
    update_current_weather,
    weather_tables,
)
from pedalcast.plans.model import analytics
from pedalcast.session import use_utc
from pedalcast.sources import feeds
from pedalcast.sources.lasting import StoredTables
from pedalcast.sources.schemas import STATION_READINGS, WEATHER_CURRENT, WEATHER_FORECASTS
from pedalcast.sources.tables import read_table


def landing_runs(payloads: DataFrame, runs: int) -> Iterator[DataFrame]:
    """The landings in ``runs`` parts of about equal size, in order of landing_id."""
    shares = [k / runs for k in range(1, runs)]
    cuts = payloads.agg(F.percentile_approx("landing_id", shares).alias("x")).first()["x"] if shares else []
    edges = [None, *(cuts or []), None]
    for low, high in zip(edges, edges[1:]):
        part = payloads if low is None else payloads.where(F.col("landing_id") > low)
        yield part if high is None else part.where(F.col("landing_id") <= high)


def station_history_upkeep(
    spark: SparkSession, data_dir: str, as_of: TimeLike = D.AS_OF, runs: int = 2, tables: StoredTables | None = None
) -> DataFrame:
    """The lasting station history after ``runs`` ingest runs over the landed responses.

    It starts with all stored readings, repeats included, and gains each new reading once; days before the
    date of ``as_of`` minus the retention are taken out.
    """
    use_utc(spark)
    tables = (tables or StoredTables.fresh(spark, "station_history")).load(data_dir, ["station_readings"])
    for part in landing_runs(read_table(spark, data_dir, "station_payloads"), runs):
        take_station_landings(tables, part, as_of)
    return tables.read("station_readings").select(*STATION_READINGS.fieldNames())


def weather_forecast_upkeep(
    spark: SparkSession, data_dir: str, as_of: TimeLike = D.UPKEEP_AS_OF, runs: int = 2, tables: StoredTables | None = None
) -> DataFrame:
    """The lasting weather forecast after ``runs`` ingest runs: per location and hour the newest revision.

    Each run also adds new observations to the weather history and expires old days of both tables.
    """
    use_utc(spark)
    tables = weather_tables(spark, data_dir, tables or StoredTables.fresh(spark, "weather_history"))
    for part in landing_runs(read_table(spark, data_dir, "weather_payloads"), runs):
        take_weather_landings(tables, part, as_of)
    return tables.read("weather_forecasts").select(*WEATHER_FORECASTS.fieldNames())


def current_weather_refresh(spark: SparkSession, data_dir: str, runs: int = 2, tables: StoredTables | None = None) -> DataFrame:
    """Current weather as its own table: a location's row changes only when a newer observation lands."""
    use_utc(spark)
    tables = tables or StoredTables.fresh(spark, "current_weather")
    start_current_weather(tables, read_table(spark, data_dir, "weather_observations"))
    for part in landing_runs(read_table(spark, data_dir, "weather_payloads"), runs):
        update_current_weather(tables, feeds.parse_weather_payloads(part, D.LOCATION_PREFIX))
    return tables.read("weather_current").select(*WEATHER_CURRENT.fieldNames())


def full_cycle(spark: SparkSession, data_dir: str, as_of: TimeLike = D.CYCLE_AS_OF, tables: StoredTables | None = None) -> DataFrame:
    """One cycle of the service on its lasting tables; returns the stored station forecasts.

    Takes the station and weather responses fetched up to ``as_of``, expires old days, then refreshes the profile,
    the model and the station forecasts from the tables as the ingest left them.  A stage that fails stops the cycle.
    """
    use_utc(spark)
    tables = weather_tables(spark, data_dir, tables or StoredTables.fresh(spark, "full_cycle"))
    tables.load(data_dir, ["station_readings", "station_snapshot", "profile_store", "forecast_store"])
    landed = F.col("fetched_at") <= ts(as_of)
    take_station_landings(tables, read_table(spark, data_dir, "station_payloads").where(landed), as_of)
    take_weather_landings(tables, read_table(spark, data_dir, "weather_payloads").where(landed), as_of)
    drop_expired_days(tables, as_of)
    names = ("station_readings", "station_snapshot", "weather_observations", "weather_forecasts")
    return analytics(tables, *map(tables.read, names), read_table(spark, data_dir, "fallback_hourly"), as_of)
