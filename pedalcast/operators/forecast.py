"""Recursive station forecasts, the 5-minute grid, and forecast scoring.

The forecast for hour t is ``p_t = b + beta_lag * p_(t-1) + c_t + gamma_s``,
floored at 0, where ``c_t`` collects every weather and calendar term.  The
floor rules out a closed-form window sum, so each station folds over the
hours with ``aggregate`` on an array.  ``c_t`` is the same for every
station and the horizon has at most a few hundred hours, so the hourly
terms are computed by Spark, collected (their count is bounded by the
horizon, checked below) and embedded as a literal array; every station row
then folds locally, with no join or shuffle for the recursion.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.calendar import TimeLike, hour_bucket, ts
from pedalcast.operators.features import calendar_terms, weather_terms
from pedalcast.operators.history import exact_distinct

LAG = "lag_1h"


def floor_to_hour(t: TimeLike) -> Column:
    """Start times are floored to the clock hour, where hourly weather is keyed."""
    return hour_bucket(ts(t))


def hourly_terms(hourly_wx: DataFrame, intercept: float, betas: dict[str, float]) -> DataFrame:
    """Per forecast hour: ``c = intercept + sum(beta * feature)`` over all non-lag features.

    Hours whose wind or temperature is NULL are skipped: the previous level
    carries over them and the 5-minute fill covers the gap.
    """
    wx = hourly_wx.where(F.col("wind_speed").isNotNull() & F.col("temperature").isNotNull())
    terms = {
        **weather_terms(F.col("wind_speed"), F.col("temperature"), F.col("weather_main")),
        **calendar_terms(F.col("hour_ts")),
    }
    c = F.lit(float(intercept))
    for name, beta in betas.items():
        if name == LAG:
            continue
        c = c + terms[name].cast("double") * F.lit(float(beta))
    return wx.select("hour_ts", c.alias("c"))


def recursive_forecast(
    stations: DataFrame,
    hourly_wx: DataFrame,
    intercept: float,
    betas: dict[str, float],
    max_hours: int,
    clamp: bool = True,
) -> DataFrame:
    """Hourly forecast per station, feeding each prediction back as the next lag.

    ``stations`` has ``station_id``, ``p0`` (starting level) and ``gamma``
    (station effect).  ``hourly_wx`` has one row per forecast hour with
    ``wind_speed``, ``temperature`` and ``weather_main``.  Raises
    ``ValueError`` when no hour has usable weather.
    """
    rows = (
        hourly_terms(hourly_wx, intercept, betas)
        .select(F.unix_seconds("hour_ts").alias("s"), "c")
        .orderBy("s")
        .limit(int(max_hours) + 1)
        .collect()
    )
    if len(rows) > int(max_hours):
        raise ValueError(f"more forecast hours than the horizon of {max_hours}")
    if not rows:
        raise ValueError("no forecast weather for the horizon")
    hours = F.array(
        *[F.struct(F.lit(int(r["s"])).alias("s"), F.lit(float(r["c"])).alias("c")) for r in rows]
    )
    beta_lag = float(betas.get(LAG, 0.0))
    out_type = "array<struct<s:bigint,p:double>>"
    start = F.struct(F.col("p0").cast("double").alias("prev"), F.array().cast(out_type).alias("out"))

    def step(acc, x):
        p = F.lit(beta_lag) * acc["prev"] + x["c"] + F.coalesce(F.col("gamma").cast("double"), F.lit(0.0))
        if clamp:
            p = F.greatest(p, F.lit(0.0))
        return F.struct(
            p.alias("prev"),
            F.array_append(acc["out"], F.struct(x["s"].alias("s"), p.alias("p"))).alias("out"),
        )

    folded = stations.select("station_id", F.aggregate(hours, start, step)["out"].alias("out"))
    return folded.select("station_id", F.inline("out")).select(
        "station_id",
        F.timestamp_seconds(F.col("s")).alias("forecast_time"),
        F.col("p").alias("available_bike"),
    )


def upsample_forecast(hourly: DataFrame, start: TimeLike, hours: int, step_minutes: int = 5) -> DataFrame:
    """Carry each station's hourly values forward onto the step grid.

    Grid slots are ``start + k * step`` before ``start + hours``.  A slot
    takes the value of the station's latest input row at or before it;
    slots before a station's first row are omitted.  The ``lead`` window is
    per station over hourly rows, at most the horizon long.
    """
    step_s = int(step_minutes) * 60
    n_slots = math.ceil(int(hours) * 3600 / step_s)
    s0 = F.unix_seconds(ts(start))
    nxt = F.lead("forecast_time").over(Window.partitionBy("station_id").orderBy("forecast_time"))
    rows = hourly.select("station_id", "forecast_time", "available_bike").withColumn("next_time", nxt)
    lo = F.greatest(F.lit(0).cast("bigint"), F.ceil((F.unix_seconds("forecast_time") - s0) / F.lit(step_s)).cast("bigint"))
    hi_excl = F.coalesce(F.ceil((F.unix_seconds("next_time") - s0) / F.lit(step_s)).cast("bigint"), F.lit(n_slots).cast("bigint"))
    hi = F.least(F.lit(n_slots).cast("bigint"), hi_excl) - F.lit(1)
    ks = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    return rows.select("station_id", "available_bike", F.explode(ks).alias("k")).select(
        "station_id",
        F.timestamp_seconds(s0 + F.col("k") * F.lit(step_s)).alias("forecast_time"),
        "available_bike",
    )


def observed_pairs(forecasts: DataFrame, readings: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Pair each forecast row with the mean bikes observed in [forecast_time, + slot).

    A range join made an equi-join: readings within the forecasts' time span
    (two bounds collected from the forecasts) are reduced to one row per
    (station, instant) after removing exact repeats, then bucketed by slot
    width; each forecast looks only at the (at most two) buckets its
    interval touches.  A busy station's readings spread over many buckets,
    so no join key holds more than a slot's worth of rows.
    """
    width = int(slot_minutes) * 60
    span = forecasts.agg(
        F.min(F.unix_micros("forecast_time")).alias("lo"), F.max(F.unix_micros("forecast_time")).alias("hi")
    ).first()
    cols = ("station_id", "scraped_at", "scraped_date", "available_bikes", "available_stands", "capacity", "status")
    if span["lo"] is None:
        return forecasts.select("station_id", "forecast_time", "available_bike", F.lit(None).cast("double").alias("actual")).limit(0)
    # Only readings inside the forecasts' time span can pair; the bound on the
    # date column lets a date-partitioned history skip every other day.
    lo = F.timestamp_micros(F.lit(int(span["lo"])))
    hi = F.timestamp_micros(F.lit(int(span["hi"]) + width * 1_000_000))
    window = readings.select(*cols).where(
        (F.col("scraped_at") >= lo) & (F.col("scraped_at") < hi) & (F.col("scraped_date") >= F.to_date(lo)) & (F.col("scraped_date") <= F.to_date(hi))
    )
    r = exact_distinct(window)
    inst = r.groupBy("station_id", "scraped_at").agg(
        F.sum(F.col("available_bikes").cast("double")).alias("s"),
        F.count(F.lit(1)).alias("n"),
    ).withColumn("b", F.floor(F.unix_seconds("scraped_at") / F.lit(width)).cast("bigint"))
    t0 = F.unix_seconds("forecast_time")
    b0 = F.floor(t0 / F.lit(width)).cast("bigint")
    b1 = F.floor((t0 + F.lit(width - 1)) / F.lit(width)).cast("bigint")
    fc = forecasts.select("station_id", "forecast_time", "available_bike").withColumn("b", F.explode(F.array_distinct(F.array(b0, b1))))
    joined = fc.join(inst, ["station_id", "b"]).where(
        (F.col("scraped_at") >= F.col("forecast_time"))
        & (F.unix_seconds("scraped_at") < F.unix_seconds("forecast_time") + F.lit(width))
    )
    return joined.groupBy("station_id", "forecast_time").agg(
        F.first("available_bike").alias("available_bike"),
        (F.sum("s") / F.sum("n")).alias("actual"),
    )


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Accuracy per station and overall (station_id NULL) in one rolled-up aggregate."""
    e = F.col("available_bike") - F.col("actual")
    agg = pairs.rollup("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e).alias("bias"),
        F.sum(e * e).alias("sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("sst"),
    )
    r2 = F.when(F.col("sst") == 0, F.lit(None).cast("double")).otherwise(F.lit(1.0) - F.col("sse") / F.col("sst"))
    return agg.select(
        F.col("station_id").cast("bigint"),
        F.col("n").cast("bigint"),
        "mae",
        "rmse",
        "bias",
        r2.alias("r2"),
    )


def forecast_accuracy(forecasts: DataFrame, readings: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Score forecasts against the bikes later observed, per station and overall."""
    return score_pairs(observed_pairs(forecasts, readings, slot_minutes))
