"""Dashboard views over the snapshot and the stored forecasts.

Each function returns a lazy DataFrame shaped like what the map, the
weather card and the forecast chart show; nothing here is served.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.calendar import TimeLike, hours_after, iso_utc
from pedalcast.functions.display import (
    availability_class,
    display_name,
    distance_km,
    fill_percent,
    open_label,
    ride_minutes,
)
from pedalcast.operators.weather import clamp_hours, in_range

STATION_COLUMNS = (
    "station_id",
    "name",
    "address",
    "latitude",
    "longitude",
    "available_bikes",
    "available_stands",
    "capacity",
    "status",
    "scraped_at",
)


def station_ids(snapshot: DataFrame, readings: DataFrame) -> DataFrame:
    """Sorted distinct station ids of the snapshot, or of history when the snapshot is empty."""
    source = snapshot if not snapshot.isEmpty() else readings
    return source.select("station_id").where(F.col("station_id").isNotNull()).distinct().orderBy("station_id")


def preview(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``keys``: a reproducible look at a table (a top-n, not a sample)."""
    return df.orderBy(*keys).limit(int(n))


def current_stations(snapshot: DataFrame) -> DataFrame:
    """Every station's latest state, without banking, bonus and update time."""
    return snapshot.select(*STATION_COLUMNS).orderBy("station_id")


def stations_json(snapshot: DataFrame) -> DataFrame:
    """One JSON document per station, NULLs written as JSON null, times as ISO UTC with Z."""
    fields = [F.col(c) for c in STATION_COLUMNS if c != "scraped_at"]
    doc = F.to_json(F.struct(*fields, iso_utc(F.col("scraped_at")).alias("scraped_at")), {"ignoreNullFields": "false"})
    return snapshot.select("station_id", doc.alias("doc"))


def station_status(snapshot: DataFrame) -> DataFrame:
    """Map status per station: name, open or closed, free stands, fill percent, colour class."""
    bikes = F.coalesce(F.col("available_bikes"), F.lit(0))
    cap = F.coalesce(F.col("capacity"), F.lit(1))
    stands = F.coalesce(F.col("available_stands"), cap - bikes)
    return snapshot.select(
        "station_id",
        display_name(F.col("name"), F.col("station_id")).alias("display_name"),
        open_label(F.col("status")).alias("state"),
        bikes.cast("int").alias("bikes"),
        stands.cast("int").alias("stands"),
        fill_percent(bikes, cap).alias("fill_percent"),
        availability_class(bikes, F.col("capacity"), F.col("status")).alias("availability"),
    )


def network_totals(snapshot: DataFrame) -> DataFrame:
    """Station count and total bikes and free stands; NULL counts as 0."""
    return snapshot.agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum(F.coalesce(F.col("available_bikes"), F.lit(0)).cast("bigint")), F.lit(0).cast("bigint")).alias("bikes"),
        F.coalesce(F.sum(F.coalesce(F.col("available_stands"), F.lit(0)).cast("bigint")), F.lit(0).cast("bigint")).alias("stands"),
    )


def station_forecast_window(
    store: DataFrame,
    as_of: TimeLike,
    hours: int = 24,
    station_id: int | None = None,
    closed: bool = False,
) -> DataFrame:
    """Stored forecasts for the next hours, ordered by station and time.

    The default window is [as_of, as_of + hours) with hours clamped to
    1..168.  ``closed=True`` is the second lookup: [as_of, as_of + hours],
    hours unclamped, and the value column named ``available_bikes``.
    """
    h = int(hours) if closed else clamp_hours(hours)
    rows = store if station_id is None else store.where(F.col("station_id") == F.lit(int(station_id)))
    rows = in_range(rows, "forecast_time", as_of, hours_after(as_of, h), closed=closed)
    value = "available_bikes" if closed else "available_bike"
    return rows.select("station_id", "forecast_time", F.col("available_bike").alias(value)).orderBy("station_id", "forecast_time")


def forecast_at(requests: DataFrame, store: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Forward as-of lookup: the first stored forecast at or after each request's time.

    Spark has no as-of join, and a window over every station's forecasts
    and requests would put a busy station in one task.  Instead time is cut
    into buckets:

    1. A request's answer is either a forecast in its own bucket (an
       equi-join on station and bucket; a bucket holds a bounded number of
       forecasts), or
    2. the first forecast of the nearest later bucket that has one.  That
       comes from a window over bucket summaries (one row per station and
       bucket, not per row), keyed by station.

    Requests for a hot station share few buckets, so step 2 sees them once
    per bucket; the joins are equi-joins that adaptive execution can split
    when one key is skewed.
    """
    width = int(bucket_minutes) * 60

    def bucket(c):
        return F.floor(F.unix_seconds(c) / F.lit(width)).cast("bigint")

    fc = store.select("station_id", "forecast_time", "available_bike").withColumn("b", bucket(F.col("forecast_time")))
    req = requests.select("request_id", "station_id", "target_time").withColumn("b", bucket(F.col("target_time")))

    first_in_bucket = fc.groupBy("station_id", "b").agg(
        F.min(F.struct("forecast_time", "available_bike")).alias("first")
    )
    wanted = req.where(F.col("b").isNotNull()).select("station_id", "b").distinct()
    marks = first_in_bucket.unionByName(
        wanted.select("station_id", "b", F.lit(None).cast(first_in_bucket.schema["first"].dataType).alias("first"))
    )
    # From the latest bucket down, so that the frame only grows and each row costs the same.
    strictly_later = Window.partitionBy("station_id").orderBy(F.desc("b")).rangeBetween(Window.unboundedPreceding, -1)
    next_bucket = (
        marks.withColumn("later", F.min("first").over(strictly_later))
        .where(F.col("first").isNull())
        .select("station_id", "b", "later")
    )

    same = (
        req.alias("r")
        .join(fc.alias("f"), (F.col("r.station_id") == F.col("f.station_id")) & (F.col("r.b") == F.col("f.b")))
        .where(F.col("f.forecast_time") >= F.col("r.target_time"))
        .groupBy(F.col("r.request_id").alias("request_id"))
        .agg(F.min(F.struct(F.col("f.forecast_time"), F.col("f.available_bike"))).alias("same"))
    )
    out = (
        req.join(same, "request_id", "left")
        .join(next_bucket, ["station_id", "b"], "left")
        .withColumn("hit", F.coalesce(F.col("same"), F.col("later")))
    )
    return out.select(
        "request_id",
        "station_id",
        "target_time",
        F.col("hit.forecast_time").alias("forecast_time"),
        F.col("hit.available_bike").cast("int").alias("available_bikes"),
    )


def journey_summary(journeys: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Start and end station names and positions, an 'A → B' label, km and minutes.

    The snapshot has one row per station; both lookups are equi-joins and
    the planner broadcasts the snapshot when its measured size allows.
    """
    st = snapshot.select("station_id", "name", "latitude", "longitude")
    start = st.select(
        F.col("station_id").alias("start_station_id"),
        F.col("name").alias("start_name"),
        F.col("latitude").alias("start_latitude"),
        F.col("longitude").alias("start_longitude"),
    )
    end = st.select(
        F.col("station_id").alias("end_station_id"),
        F.col("name").alias("end_name"),
        F.col("latitude").alias("end_latitude"),
        F.col("longitude").alias("end_longitude"),
    )
    km = distance_km(F.col("distance_m"))
    rows = journeys.join(start, "start_station_id", "left").join(end, "end_station_id", "left")
    return rows.select(
        "journey_id",
        "start_name",
        "start_latitude",
        "start_longitude",
        "end_name",
        "end_latitude",
        "end_longitude",
        F.concat(F.col("start_name"), F.lit(" → "), F.col("end_name")).alias("label"),
        km.alias("distance_km"),
        ride_minutes(km).alias("minutes"),
    )
