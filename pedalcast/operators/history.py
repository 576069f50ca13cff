"""Operators over stored station history (``station_readings``).

History is appended by scrapers, so it carries replayed batches (exact
repeated rows) and keys that repeat with other counts.  Operators that
average readings remove exact repeats first; rows that share a key but
differ all count.

Scale notes: every aggregate here is a hash aggregate with a map-side
partial step, so a hub station that reports every few seconds (a large
share of all rows) is pre-aggregated in each task before the shuffle and
never lands in one task whole.  Exact-row de-duplication hashes on every
column, which spreads the hub's rows as evenly as any other station's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.calendar import (
    TimeLike,
    days_before,
    hour_bucket,
    hour_of_day,
    ts,
    utc_date,
    weekday_name,
)
from pedalcast.functions.display import is_open

READING_COLUMNS = (
    "station_id",
    "scraped_at",
    "scraped_date",
    "available_bikes",
    "available_stands",
    "capacity",
    "status",
)


def exact_distinct(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (all columns equal, NULL equal to NULL)."""
    return df.dropDuplicates()


def since(df: DataFrame, time_col: str, start: Column, date_col: str | None = None) -> DataFrame:
    """Rows with ``time_col >= start``, no upper bound.

    When the table carries a date column derived from the timestamp, the
    same bound is also stated on the date, so a date-partitioned table
    skips whole partitions instead of reading them to test the timestamp.
    """
    cond = F.col(time_col) >= start
    if date_col is not None:
        cond = cond & (F.col(date_col) >= utc_date(start))
    return df.where(cond)


def lookback(df: DataFrame, as_of: TimeLike, days: int, time_col: str = "scraped_at", date_col: str | None = "scraped_date") -> DataFrame:
    """Rows within ``days`` before ``as_of`` (inclusive start, no upper bound)."""
    return since(df, time_col, days_before(as_of, days), date_col)


def recent_readings(readings: DataFrame, as_of: TimeLike, lookback_days: int = 7) -> DataFrame:
    """Lookback window of history with exact repeats removed."""
    window = lookback(readings.select(*READING_COLUMNS), as_of, lookback_days)
    return exact_distinct(window)


def hourly_sums(readings: DataFrame, as_of: TimeLike, lookback_days: int = 7) -> DataFrame:
    """Per station and clock hour of the lookback: the sum of bikes, how many readings hold a count, and all readings.

    A job that needs both ``weekly_profile`` and ``hourly_availability`` works these sums out once and hands
    them to both, so that history is read and freed from repeats once.
    """
    bikes = F.col("available_bikes").cast("double")
    return recent_readings(readings, as_of, lookback_days).groupBy("station_id", hour_bucket(F.col("scraped_at")).alias("hour_ts")).agg(
        F.sum(bikes).alias("bikes"), F.count(bikes).alias("counted"), F.count(F.lit(1)).alias("readings")
    )


def weekly_profile(readings: DataFrame, as_of: TimeLike, lookback_days: int = 7, hourly: DataFrame | None = None) -> DataFrame:
    """Mean bikes per station, weekday name and UTC hour over the lookback.

    Closed stations count.  The first and last partial hours of the window
    fall in the same (weekday, hour) cell and are averaged together.
    ``hourly`` are the ``hourly_sums`` of the same lookback, where a job has them.
    """
    if hourly is None:
        rows, time = recent_readings(readings, as_of, lookback_days), F.col("scraped_at")
        average, count = F.avg(F.col("available_bikes").cast("double")), F.count(F.lit(1))
    else:
        rows, time = hourly, F.col("hour_ts")
        average, count = F.sum("bikes") / F.sum("counted"), F.sum("readings")
    return rows.groupBy(
        "station_id", weekday_name(time).alias("day"), hour_of_day(time).cast("tinyint").alias("hour")
    ).agg(average.alias("average"), count.alias("readings"))


def hourly_availability(readings: DataFrame, as_of: TimeLike, lookback_days: int = 7, hourly: DataFrame | None = None) -> DataFrame:
    """Mean bikes per station and clock hour over the lookback (the model target).

    ``hourly`` are the ``hourly_sums`` of the same lookback, where a job has them.
    """
    sums = hourly_sums(readings, as_of, lookback_days) if hourly is None else hourly
    return sums.select("station_id", "hour_ts", (F.col("bikes") / F.col("counted")).alias("y_available_bikes"), "readings")


def daily_coverage(readings: DataFrame, relative_sd: float = 0.0075) -> DataFrame:
    """Readings (exact) and reporting stations (HyperLogLog++) per day.

    ``relative_sd`` 0.0075 gives a sketch of 2^15 registers (standard error
    about 0.6%), so a 2% error is a 3.5-sigma event; the sketch is a few
    tens of kilobytes per day and task, and the aggregate stays map-side
    combined however many rows a day holds.
    """
    return readings.groupBy("scraped_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("station_id", rsd=relative_sd).alias("stations"),
        F.avg(F.col("available_bikes").cast("double")).alias("bikes_mean"),
    )


def availability_quantiles(
    readings: DataFrame,
    as_of: TimeLike,
    lookback_days: int = 7,
    quantiles: tuple[float, float, float] = (0.1, 0.5, 0.9),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of bikes per station.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per station whose
    rank error is at most n / accuracy, far inside one percent of the
    readings, and merges partial summaries map-side.
    """
    rows = recent_readings(readings, as_of, lookback_days)
    q = F.percentile_approx("available_bikes", list(quantiles), accuracy)
    out = rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return out.select(
        "station_id",
        "readings",
        F.col("q")[0].cast("int").alias("p10"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p90"),
    )


def history_key_conflicts(readings: DataFrame) -> DataFrame:
    """Keys (station_id, scraped_at) held by more than one row.

    n_versions counts distinct rows under the key (NULL equal to NULL);
    a key with one version is a replayed batch, more is a conflict.
    """
    versions = readings.select(*READING_COLUMNS).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    keys = versions.groupBy("station_id", "scraped_at").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return keys.where(F.col("n_rows") > 1).select(
        "station_id",
        "scraped_at",
        F.col("n_rows").cast("bigint"),
        F.col("n_versions").cast("bigint"),
        (F.col("n_versions") > 1).alias("conflict"),
    )


def latest_per_station(readings: DataFrame) -> DataFrame:
    """Newest reading per station (greatest scraped_at, then most bikes)."""
    best = F.max(
        F.struct(
            F.col("scraped_at"),
            F.col("available_bikes"),
            F.col("available_stands"),
            F.col("capacity"),
            F.col("status"),
        )
    )
    return readings.groupBy("station_id").agg(best.alias("r")).select("station_id", "r.*")


def _class(state: Column) -> Column:
    usable = is_open(state["status"]) & (state["capacity"] != 0)
    ratio = state["available_bikes"].cast("double") / state["capacity"].cast("double")
    return (
        F.when(state.isNull(), F.lit(None).cast("string"))
        .when(~usable, F.lit("off"))
        .when(ratio >= 0.5, F.lit("ok"))
        .when(ratio >= 0.2, F.lit("mid"))
        .otherwise(F.lit("low"))
    )


def snapshot_changes(readings: DataFrame, t1: TimeLike, t2: TimeLike, window_minutes: int = 15) -> DataFrame:
    """Stations added, removed or moved to another availability class between t1 and t2.

    A station's state at t is its newest reading in (t - window, t], ties to
    the most bikes.  Both states come out of one aggregation over the two
    windows, keyed by station, so no join between the two points is needed.
    """
    span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(window_minutes)))
    a, b = ts(t1), ts(t2)
    in1 = (F.col("scraped_at") > a - span) & (F.col("scraped_at") <= a)
    in2 = (F.col("scraped_at") > b - span) & (F.col("scraped_at") <= b)
    state = F.struct("scraped_at", "available_bikes", "available_stands", "capacity", "status")
    lo = F.least(a, b) - span
    hi = F.greatest(a, b)
    rows = readings.where(
        (F.col("scraped_at") > lo)
        & (F.col("scraped_at") <= hi)
        & (F.col("scraped_date") >= utc_date(lo))
        & (F.col("scraped_date") <= utc_date(hi))
    ).where(in1 | in2)
    states = rows.groupBy("station_id").agg(
        F.max(F.when(in1, state)).alias("s1"),
        F.max(F.when(in2, state)).alias("s2"),
    )
    old_c = _class(F.col("s1"))
    new_c = _class(F.col("s2"))
    change = (
        F.when(F.col("s1").isNull(), F.lit("added"))
        .when(F.col("s2").isNull(), F.lit("removed"))
        .when(old_c != new_c, F.lit("changed"))
    )
    return (
        states.select("station_id", change.alias("change"), old_c.alias("old_class"), new_c.alias("new_class"))
        .where(F.col("change").isNotNull())
    )


def empty_full_spells(readings: DataFrame, block_hours: int = 24) -> DataFrame:
    """Every longest run of successive readings of a station without bikes ('empty') or without free stands ('full').

    Closed stations and readings without capacity count as absent; of readings at the same time the one with
    most bikes, then stands, counts.  Runs are formed within blocks of time.  Only the first and the last run of
    a block can go on in its neighbours, so just those are joined over a station's blocks.
    """
    counted = readings.where("upper(status) = 'OPEN' AND capacity <> 0")
    level = F.max(F.struct("available_bikes", "available_stands")).alias("x")
    state = F.when(F.col("x.available_bikes") == 0, "empty").when(F.col("x.available_stands") == 0, "full").otherwise("")
    block = F.floor(F.unix_seconds("scraped_at") / F.lit(3600 * block_hours))
    rows = counted.groupBy("station_id", "scraped_at").agg(level).select("station_id", "scraped_at", state.alias("state"), block.alias("block"))

    in_block = Window.partitionBy("station_id", "block")
    changed = F.coalesce(F.col("state") != F.lag("state").over(in_block.orderBy("scraped_at")), F.lit(True))
    rows = rows.withColumn("run", F.sum(changed.cast("int")).over(in_block.orderBy("scraped_at")))
    runs = rows.groupBy("station_id", "block", "run", "state").agg(F.min("scraped_at").alias("started_at"), F.count("*").alias("readings"))
    runs = runs.withColumn("ended_at", F.lead("started_at").over(in_block.orderBy("run")))

    at_edge = (F.col("run") == 1) | F.col("ended_at").isNull()
    over_blocks = Window.partitionBy("station_id").orderBy("started_at")
    goes_on = F.coalesce((F.col("run") == 1) & (F.lag("state").over(over_blocks) == F.col("state")), F.lit(False))
    edges = runs.where(at_edge).select(
        "station_id",
        "state",
        "started_at",
        F.coalesce("ended_at", F.lead("started_at").over(over_blocks)).alias("ended_at"),
        "readings",
        F.sum((~goes_on).cast("int")).over(over_blocks).alias("spell"),
    )
    joined = edges.groupBy("station_id", "state", "spell").agg(
        F.min("started_at").alias("started_at"), F.max_by("ended_at", "started_at").alias("ended_at"), F.sum("readings").alias("readings")
    )
    return joined.drop("spell").unionByName(runs.where(~at_edge).drop("block", "run")).where("state <> ''")


def data_sufficiency(
    readings: DataFrame,
    as_of: TimeLike,
    min_rows: int = 5000,
    max_age_hours: float = 48,
    min_lookback_days: int = 7,
) -> DataFrame:
    """Is there enough recent, fresh and long-enough history to train on?

    One aggregate over the whole table: rows in the window (repeats count),
    newest and oldest reading.  Checks run in order and the first failure
    names the reason.  Exactly ``min_rows`` rows, or a newest reading exactly
    ``max_age_hours`` old, passes.
    """
    start = days_before(as_of, min_lookback_days)
    stale = ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(max_age_hours) * 3600.0))
    agg = readings.agg(
        F.count_if(F.col("scraped_at") >= start).alias("rows_in_window"),
        F.max("scraped_at").alias("newest_at"),
        F.min("scraped_at").alias("oldest_at"),
    )
    few = F.col("rows_in_window") < F.lit(int(min_rows))
    old = F.col("newest_at").isNull() | (F.col("newest_at") < stale)
    short = F.col("oldest_at").isNull() | (F.col("oldest_at") > start)
    reason = (
        F.when(few, F.format_string(f"too few rows in the last {min_lookback_days} days: %d < {int(min_rows)}", F.col("rows_in_window")))
        .when(old, F.lit(f"newest reading is more than {max_age_hours:g} hours old"))
        .when(short, F.lit(f"history spans less than {min_lookback_days} days"))
        .otherwise(F.lit("data is sufficient"))
    )
    return agg.select(
        (~(few | old | short)).alias("ok"),
        reason.alias("reason"),
        F.col("rows_in_window").cast("bigint"),
        "newest_at",
        "oldest_at",
    )


def data_quality_summary(readings: DataFrame, observations: DataFrame) -> DataFrame:
    """Row counts, stations, time ranges and mean bikes of history and weather.

    Both tables are stacked into one narrow frame and summarised by a
    single aggregation.  The mean is rounded half away from zero from the
    exact integer sum and count, so no binary fraction decides a tie.
    """
    bikes = readings.select(
        F.lit(True).alias("is_bike"),
        F.col("station_id"),
        F.col("scraped_at").alias("t"),
        F.col("available_bikes").cast("bigint").alias("bikes"),
    )
    weather = observations.select(
        F.lit(False).alias("is_bike"),
        F.lit(None).cast("bigint").alias("station_id"),
        F.col("observed_at").alias("t"),
        F.lit(None).cast("bigint").alias("bikes"),
    )
    stacked = bikes.unionByName(weather)
    agg = stacked.agg(
        F.count_if(F.col("is_bike")).alias("bike_rows"),
        F.count_distinct("station_id").alias("unique_stations"),
        F.min(F.when(F.col("is_bike"), F.col("t"))).alias("bike_earliest"),
        F.max(F.when(F.col("is_bike"), F.col("t"))).alias("bike_latest"),
        F.sum("bikes").alias("bike_sum"),
        F.count("bikes").alias("bike_n"),
        F.count_if(~F.col("is_bike")).alias("weather_rows"),
        F.min(F.when(~F.col("is_bike"), F.col("t"))).alias("weather_earliest"),
        F.max(F.when(~F.col("is_bike"), F.col("t"))).alias("weather_latest"),
    )
    s, n = F.col("bike_sum"), F.col("bike_n")
    hundredths = F.expr("(abs(bike_sum) * 200 + bike_n) div (2 * bike_n)")
    avg2 = F.when(n == 0, F.lit(0.0)).otherwise(F.signum(s) * hundredths.cast("double") / F.lit(100.0))
    return agg.select(
        F.col("bike_rows").cast("bigint"),
        F.col("unique_stations").cast("bigint"),
        "bike_earliest",
        "bike_latest",
        avg2.alias("avg_bikes"),
        F.col("weather_rows").cast("bigint"),
        "weather_earliest",
        "weather_latest",
    )


def rows_per_day(df: DataFrame, date_col: str, table_name: str) -> DataFrame:
    """Row count per date of a table, repeats included."""
    return df.groupBy(F.col(date_col).alias("day")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "day", "row_count"
    )


def table_audit(snapshot: DataFrame, observations: DataFrame, profile: DataFrame, store: DataFrame, as_of: TimeLike) -> DataFrame:
    """Row counts per stored table; for forecasts also the newest time and whether it is after ``as_of``.

    Current weather is one row per location, so its count is the number of
    distinct locations in the observations.
    """
    none_ts = F.lit(None).cast("timestamp")
    none_b = F.lit(None).cast("boolean")

    def plain(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", none_ts.alias("newest"), none_b.alias("forecast_in_future")
        )

    weather = observations.agg(F.count_distinct("location_key").alias("row_count")).select(
        F.lit("weather_current").alias("table_name"), "row_count", none_ts.alias("newest"), none_b.alias("forecast_in_future")
    )
    fc = store.agg(F.count(F.lit(1)).alias("row_count"), F.max("forecast_time").alias("newest")).select(
        F.lit("forecast_store").alias("table_name"),
        "row_count",
        "newest",
        (F.col("newest") > ts(as_of)).alias("forecast_in_future"),
    )
    return plain(snapshot, "station_snapshot").unionByName(weather).unionByName(plain(profile, "profile_store")).unionByName(fc)
