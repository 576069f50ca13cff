"""Forecast model jobs: training rows, the fit, recursive forecasts and the analytics batch.

Stage order of the batch (``analytics_run``):

1. ``profile_refresh``  -- recompute the weekday x hour profile, merge it into the store;
2. ``training_refresh`` -- gate the data, pick real or stand-in rows, fit, save the model;
3. ``forecast_refresh`` -- load the model, forecast every station, upsert the store.

Each stage writes its output to the run folder before the next starts, so
a failure stops the batch with the earlier results intact and every later
stage reads a written table rather than a long lineage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.calendar import TimeLike, hours_after, ts, utc_date
from pedalcast.operators import features as feat
from pedalcast.operators import forecast as fc
from pedalcast.operators import history as hist
from pedalcast.operators import weather as wx
from pedalcast.operators.ridge import fit_ridge as ridge_fit
from pedalcast.plans import defaults as D
from pedalcast.session import materialize, run_dir, use_utc
from pedalcast.sources.lasting import StoredTables
from pedalcast.sources.models import load_model, save_model
from pedalcast.sources.schemas import FORECAST_STORE, PROFILE_STORE
from pedalcast.sources.store import merge_by_key, write_table
from pedalcast.sources.tables import read_table

log = logging.getLogger(__name__)

# Fixed coefficients of the stand-alone recursive forecast: a documented
# check model that exercises the recursion without a fit.
FIXED_INTERCEPT = 2.0
FIXED_BETAS = {
    "lag_1h": 0.8,
    "wind_speed": -0.05,
    "temp": 0.1,
    "temp2": 0.0,
    "rain": -1.0,
    "sin_hour": 0.5,
    "cos_hour": 0.5,
    "wd_1": 0.0,
    "wd_2": 0.0,
    "wd_3": 0.0,
    "wd_4": 0.0,
    "wd_5": 0.0,
    "wd_6": 0.0,
}


def training_set(spark: SparkSession, data_dir: str, as_of: TimeLike = D.AS_OF, lookback_days: int = D.LOOKBACK_DAYS) -> DataFrame:
    """Hourly availability joined to hourly weather with the previous row's availability."""
    use_utc(spark)
    return feat.training_set(
        read_table(spark, data_dir, "station_readings"),
        read_table(spark, data_dir, "weather_observations"),
        as_of,
        lookback_days,
    )


TRAINING_SET_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM station_readings
  WHERE scraped_at >= TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 7 DAY),
b AS (
  SELECT station_id, date_trunc('hour', scraped_at) AS hour_ts, avg(available_bikes)::DOUBLE AS y_available_bikes
  FROM r GROUP BY 1, 2),
o AS (
  SELECT DISTINCT * FROM weather_observations
  WHERE observed_at >= TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 7 DAY),
w AS (
  SELECT date_trunc('hour', observed_at) AS hour_ts, avg(wind_speed) AS wind_speed,
         avg(temperature) AS temperature,
         arg_max(weather_main, lower(strip_accents(weather_main))) AS weather_main
  FROM o GROUP BY 1),
j AS (
  SELECT b.*, w.wind_speed, w.temperature, w.weather_main,
         lag(b.y_available_bikes) OVER (PARTITION BY b.station_id ORDER BY b.hour_ts) AS lag_1h
  FROM b JOIN w USING (hour_ts)
  WHERE w.wind_speed IS NOT NULL AND w.temperature IS NOT NULL)
SELECT station_id, hour_ts, y_available_bikes, wind_speed, temperature, weather_main, lag_1h
FROM j WHERE lag_1h IS NOT NULL
"""


def design_matrix(spark: SparkSession, data_dir: str, as_of: TimeLike = D.AS_OF, lookback_days: int = D.LOOKBACK_DAYS) -> DataFrame:
    """Model features per training row."""
    return feat.design_matrix(training_set(spark, data_dir, as_of, lookback_days))


DESIGN_MATRIX_SQL = (
    "WITH t AS ("
    + TRAINING_SET_SQL
    + """)
SELECT station_id, hour_ts, y_available_bikes AS y, lag_1h, wind_speed, temperature AS temp,
       temperature * temperature AS temp2,
       CASE WHEN lower(weather_main) = 'rain' THEN 1 ELSE 0 END AS rain,
       sin(2 * pi() * hour(hour_ts) / 24) AS sin_hour, cos(2 * pi() * hour(hour_ts) / 24) AS cos_hour,
       CASE WHEN isodow(hour_ts) = 2 THEN 1 ELSE 0 END AS wd_1,
       CASE WHEN isodow(hour_ts) = 3 THEN 1 ELSE 0 END AS wd_2,
       CASE WHEN isodow(hour_ts) = 4 THEN 1 ELSE 0 END AS wd_3,
       CASE WHEN isodow(hour_ts) = 5 THEN 1 ELSE 0 END AS wd_4,
       CASE WHEN isodow(hour_ts) = 6 THEN 1 ELSE 0 END AS wd_5,
       CASE WHEN isodow(hour_ts) = 7 THEN 1 ELSE 0 END AS wd_6
FROM t
"""
)


def fit_ridge(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = D.AS_OF,
    lookback_days: int = D.LOOKBACK_DAYS,
    alpha: float = D.ALPHA,
    include_station_fe: bool = True,
) -> DataFrame:
    """Ridge coefficients with penalised station effects on the real training rows."""
    return ridge_fit(design_matrix(spark, data_dir, as_of, lookback_days), alpha, include_station_fe)


def _select_source(
    readings: DataFrame,
    observations: DataFrame,
    fallback: DataFrame,
    as_of: TimeLike,
    lookback_days: int,
    min_rows: int,
    max_age_hours: float,
    use_fallback: bool,
    hourly: DataFrame | None = None,
) -> tuple[DataFrame, str]:
    """The chosen training rows (checkpointed, with a ``source`` column) and their source."""
    real = feat.training_set(readings, observations, as_of, lookback_days, hourly)
    if not use_fallback:
        return materialize(real.withColumn("source", F.lit("real"))), "real"
    verdict = hist.data_sufficiency(readings, as_of, min_rows, max_age_hours, lookback_days).first()
    if verdict["ok"]:
        chosen = materialize(real.withColumn("source", F.lit("real")))
        if not chosen.isEmpty():
            return chosen, "real"
    stand_in = fallback.select(*feat.TRAINING_COLUMNS).na.drop()
    return materialize(stand_in.withColumn("source", F.lit("fallback"))), "fallback"


def select_training_source(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = D.AS_OF,
    lookback_days: int = D.LOOKBACK_DAYS,
    min_rows: int = D.MIN_ROWS,
    max_age_hours: float = D.MAX_AGE_HOURS,
    use_fallback: bool = True,
) -> DataFrame:
    """Real hourly history when the data gate passes, else the supplied stand-in rows, labelled."""
    use_utc(spark)
    rows, _ = _select_source(
        read_table(spark, data_dir, "station_readings"),
        read_table(spark, data_dir, "weather_observations"),
        read_table(spark, data_dir, "fallback_hourly"),
        as_of,
        lookback_days,
        min_rows,
        max_age_hours,
        use_fallback,
    )
    return rows


SELECT_TRAINING_SOURCE_SQL = (
    "WITH t AS ("
    + TRAINING_SET_SQL
    + """),
g AS (
  SELECT count(*) FILTER (WHERE scraped_at >= TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 7 DAY) >= 5000
         AND max(scraped_at) >= TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 48 HOUR
         AND min(scraped_at) <= TIMESTAMPTZ '2026-02-23 00:00:00+00' - INTERVAL 7 DAY AS ok
  FROM station_readings),
choice AS (SELECT coalesce((SELECT ok FROM g), false) AND (SELECT count(*) FROM t) > 0 AS use_real)
SELECT t.*, 'real' AS source FROM t WHERE (SELECT use_real FROM choice)
UNION ALL
SELECT station_id, hour_ts, y_available_bikes, wind_speed, temperature, weather_main, lag_1h, 'fallback'
FROM fallback_hourly
WHERE NOT (SELECT use_real FROM choice)
  AND station_id IS NOT NULL AND hour_ts IS NOT NULL AND y_available_bikes IS NOT NULL
  AND wind_speed IS NOT NULL AND temperature IS NOT NULL AND weather_main IS NOT NULL AND lag_1h IS NOT NULL
"""
)


@dataclass
class TrainingResult:
    coefficients: DataFrame
    model_path: str
    source: str
    n_rows: int


def train_model(
    readings: DataFrame,
    observations: DataFrame,
    fallback: DataFrame,
    model_path: str,
    as_of: TimeLike = D.AS_OF,
    lookback_days: int = D.LOOKBACK_DAYS,
    alpha: float = D.ALPHA,
    include_station_fe: bool = True,
    use_fallback: bool = True,
    min_rows: int = D.MIN_ROWS,
    max_age_hours: float = D.MAX_AGE_HOURS,
    hourly: DataFrame | None = None,
) -> TrainingResult:
    """Gate, choose rows, build features, fit and save the model under ``model_path``.

    ``hourly`` are the ``hourly_sums`` of ``readings`` over the same lookback, where a job has them.
    """
    rows, source = _select_source(
        readings, observations, fallback, as_of, lookback_days, min_rows, max_age_hours, use_fallback, hourly
    )
    n_rows = rows.count()
    if n_rows == 0:
        raise ValueError("no training rows")
    coefs = ridge_fit(feat.design_matrix(rows), alpha, include_station_fe)
    save_model(
        coefs,
        model_path,
        features=feat.FEATURES,
        include_station_fe=include_station_fe,
        alpha=alpha,
        lookback_days=lookback_days,
        n_rows=n_rows,
        source=source,
    )
    log.info("trained on %d %s rows; model saved in %s", n_rows, source, model_path)
    saved = load_model(readings.sparkSession, model_path).coefficients
    out = saved.withColumn("source", F.lit(source)).withColumn("n_rows", F.lit(n_rows).cast("bigint"))
    return TrainingResult(out, model_path, source, n_rows)


def training_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = D.AS_OF,
    lookback_days: int = D.LOOKBACK_DAYS,
    alpha: float = D.ALPHA,
    include_station_fe: bool = True,
    use_fallback: bool = True,
    model_path: str | None = None,
) -> DataFrame:
    """The training job; returns the saved coefficients with their source and row count."""
    use_utc(spark)
    path = model_path or f"{run_dir(spark, 'training')}/model"
    return train_model(
        read_table(spark, data_dir, "station_readings"),
        read_table(spark, data_dir, "weather_observations"),
        read_table(spark, data_dir, "fallback_hourly"),
        path,
        as_of,
        lookback_days,
        alpha,
        include_station_fe,
        use_fallback,
    ).coefficients


def _snapshot_levels(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("station_id", F.col("available_bikes").cast("double").alias("p0"))


def starting_levels(snapshot: DataFrame, readings: DataFrame) -> DataFrame:
    """Starting level per station: the snapshot's bikes, or history's newest when the snapshot is empty."""
    if not snapshot.isEmpty():
        return _snapshot_levels(snapshot)
    newest = hist.latest_per_station(readings.select(*hist.READING_COLUMNS))
    return newest.select("station_id", F.col("available_bikes").cast("double").alias("p0"))


def forecast_stations(
    levels: DataFrame,
    model_intercept: float,
    model_betas: dict[str, float],
    effects: DataFrame,
    hourly_weather: DataFrame,
    start: TimeLike,
    hours: int,
    step_minutes: int,
    clamp: bool = True,
) -> DataFrame:
    """Hourly recursion per station, then the step grid.

    Station effects join by station_id; a station unseen in training gets 0.
    """
    stations = levels.join(effects, "station_id", "left").select(
        "station_id", "p0", F.coalesce(F.col("gamma"), F.lit(0.0)).alias("gamma")
    )
    hourly = fc.recursive_forecast(stations, hourly_weather, model_intercept, model_betas, hours, clamp)
    return fc.upsample_forecast(hourly, start, hours, step_minutes)


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = D.AS_OF,
    hours: int = D.FORECAST_HOURS,
    clamp: bool = True,
) -> DataFrame:
    """Hourly forecast per snapshot station with the fixed check coefficients and no station effects."""
    use_utc(spark)
    t0 = fc.floor_to_hour(start)
    wx_hours = wx.hourly_weather_forecast(read_table(spark, data_dir, "weather_forecasts"), t0, hours_after(t0, hours))
    stations = _snapshot_levels(read_table(spark, data_dir, "station_snapshot")).withColumn("gamma", F.lit(0.0))
    return fc.recursive_forecast(stations, wx_hours, FIXED_INTERCEPT, FIXED_BETAS, hours, clamp)


# Newest revision per (location, target hour); among revisions with the same
# generated_at the greatest row wins (NULL lowest), as in the Spark job.
CURRENT_FORECAST_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM weather_forecasts)
QUALIFY row_number() OVER (
  PARTITION BY location_key, forecast_time
  ORDER BY generated_at DESC, timezone_offset_seconds DESC NULLS LAST, temperature DESC NULLS LAST,
           feels_like DESC NULLS LAST, humidity DESC NULLS LAST, pressure DESC NULLS LAST,
           wind_speed DESC NULLS LAST, wind_deg DESC NULLS LAST, clouds DESC NULLS LAST,
           weather_main DESC NULLS LAST, weather_description DESC NULLS LAST, pop DESC NULLS LAST) = 1
"""

RECURSIVE_FORECAST_SQL = (
    "WITH RECURSIVE cur AS ("
    + CURRENT_FORECAST_SQL
    + """),
hw AS (
  SELECT date_trunc('hour', forecast_time) AS hour_ts, avg(wind_speed) AS w, avg(temperature) AS t,
         arg_max(weather_main, lower(strip_accents(weather_main))) AS m
  FROM cur
  WHERE forecast_time >= TIMESTAMPTZ '2026-02-23 00:00:00+00'
    AND forecast_time < TIMESTAMPTZ '2026-02-23 00:00:00+00' + INTERVAL 24 HOUR
  GROUP BY 1),
terms AS (
  SELECT hour_ts, row_number() OVER (ORDER BY hour_ts) AS k,
         2.0 - 0.05 * w + 0.1 * t - CASE WHEN lower(m) = 'rain' THEN 1.0 ELSE 0.0 END
           + 0.5 * sin(2 * pi() * hour(hour_ts) / 24) + 0.5 * cos(2 * pi() * hour(hour_ts) / 24) AS c
  FROM hw WHERE w IS NOT NULL AND t IS NOT NULL),
rec AS (
  SELECT station_id, 0 AS k, available_bikes::DOUBLE AS p, NULL::TIMESTAMPTZ AS hour_ts FROM station_snapshot
  UNION ALL
  SELECT r.station_id, r.k + 1, greatest(0.0, 0.8 * r.p + t.c), t.hour_ts
  FROM rec r JOIN terms t ON t.k = r.k + 1)
SELECT station_id, hour_ts AS forecast_time, p AS available_bike FROM rec WHERE k > 0
"""
)

UPSAMPLE_FORECAST_SQL = (
    "WITH hourly AS ("
    + RECURSIVE_FORECAST_SQL
    + """),
grid AS (
  SELECT s.station_id, g.slot
  FROM (SELECT DISTINCT station_id FROM hourly) s,
       generate_series(TIMESTAMPTZ '2026-02-23 00:00:00+00',
                       TIMESTAMPTZ '2026-02-23 23:55:00+00', INTERVAL 5 MINUTE) g(slot))
SELECT g.station_id, g.slot AS forecast_time, h.available_bike
FROM grid g ASOF JOIN hourly h ON g.station_id = h.station_id AND h.forecast_time <= g.slot
"""
)


def upsample_forecast(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = D.AS_OF,
    hours: int = D.FORECAST_HOURS,
    step_minutes: int = D.STEP_MINUTES,
) -> DataFrame:
    """The fixed-coefficient recursive forecast carried onto the 5-minute grid."""
    hourly = recursive_forecast(spark, data_dir, start, hours)
    return fc.upsample_forecast(hourly, fc.floor_to_hour(start), hours, step_minutes)


def predict(
    spark: SparkSession,
    model_path: str,
    levels: DataFrame,
    forecasts: DataFrame,
    start: TimeLike,
    hours: int = D.FORECAST_HOURS,
    step_minutes: int = D.STEP_MINUTES,
    clamp: bool = True,
) -> DataFrame:
    """Forecast rows from a saved model, stamped with the run time; fails when there is no station."""
    model = load_model(spark, model_path)
    if levels.isEmpty():
        raise ValueError("no stations to forecast")
    t0 = fc.floor_to_hour(start)
    wx_hours = wx.hourly_weather_forecast(forecasts, t0, hours_after(t0, hours))
    rows = forecast_stations(levels, model.intercept, model.betas, model.effects, wx_hours, t0, hours, step_minutes, clamp)
    return materialize(rows.withColumn("updated_at", F.current_timestamp()))


def store_forecasts(tables: StoredTables, rows: DataFrame) -> None:
    """Update the stored forecasts by station and time; only the days that ``rows`` covers are written."""
    rows = rows.withColumn("forecast_date", utc_date(F.col("forecast_time")))
    days = F.broadcast(rows.select("forecast_date").distinct())  # one row per day of the horizon
    touched = tables.read("forecast_store").join(days, "forecast_date", "left_semi")
    tables.replace_days("forecast_store", merge_by_key(touched, rows, ["station_id", "forecast_time"]))
    log.info("stored forecasts in %s", tables.database)


def forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = D.AS_OF,
    hours: int = D.FORECAST_HOURS,
    step_minutes: int = D.STEP_MINUTES,
    clamp: bool = True,
    model_path: str | None = None,
    tables: StoredTables | None = None,
    as_of: TimeLike = D.AS_OF,
) -> DataFrame:
    """The prediction job: forecast every station at 5-minute steps and store the result.

    Without ``model_path`` the model is trained first by the training job
    as of ``as_of``.  The stored forecasts are those of ``tables``.
    """
    use_utc(spark)
    tables = (tables or StoredTables.fresh(spark, "forecast")).load(data_dir, ["forecast_store"])
    readings = read_table(spark, data_dir, "station_readings")
    if model_path is None:
        model_path = f"{run_dir(spark, 'training')}/model"
        train_model(
            readings,
            read_table(spark, data_dir, "weather_observations"),
            read_table(spark, data_dir, "fallback_hourly"),
            model_path,
            as_of,
        )
    levels = starting_levels(read_table(spark, data_dir, "station_snapshot"), readings)
    rows = predict(spark, model_path, levels, read_table(spark, data_dir, "weather_forecasts"), start, hours, step_minutes, clamp)
    store_forecasts(tables, rows)
    return rows.select("station_id", "forecast_time", "available_bike")


def profile_cells(readings: DataFrame, as_of: TimeLike, lookback_days: int, hourly: DataFrame | None = None) -> DataFrame:
    """Recomputed profile cells stamped with the run time."""
    return (
        hist.weekly_profile(readings, as_of, lookback_days, hourly)
        .drop("readings")
        .withColumn("updated_at", F.current_timestamp())
    )


def refresh_profile(readings: DataFrame, profile: DataFrame, as_of: TimeLike, lookback_days: int, out_path: str) -> DataFrame:
    """Merge recomputed cells into the stored profile (others kept) and write it to ``out_path``."""
    cells = profile_cells(readings, as_of, lookback_days)
    merged = merge_by_key(profile.select(*PROFILE_STORE.fieldNames()), cells, ["station_id", "day", "hour"])
    write_table(merged, out_path)
    return readings.sparkSession.read.schema(PROFILE_STORE).parquet(out_path)


def profile_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = D.AS_OF,
    lookback_days: int = D.LOOKBACK_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Recompute the weekday x hour profile and merge it into the stored profile."""
    use_utc(spark)
    base = out_dir or run_dir(spark, "profile")
    return refresh_profile(
        read_table(spark, data_dir, "station_readings"),
        read_table(spark, data_dir, "profile_store"),
        as_of,
        lookback_days,
        f"{base}/profile_store",
    )


def analytics(
    tables: StoredTables,
    readings: DataFrame,
    snapshot: DataFrame,
    observations: DataFrame,
    forecasts: DataFrame,
    fallback: DataFrame,
    as_of: TimeLike = D.AS_OF,
    lookback_days: int = D.LOOKBACK_DAYS,
    alpha: float = D.ALPHA,
    include_station_fe: bool = True,
    use_fallback: bool = True,
    hours: int = D.FORECAST_HOURS,
    step_minutes: int = D.STEP_MINUTES,
) -> DataFrame:
    """Refresh the stored profile, train and save a model, update the stored forecasts; returns these."""
    spark = tables.spark
    hourly = materialize(hist.hourly_sums(readings, as_of, lookback_days))  # for the profile and the training rows
    cells = profile_cells(readings, as_of, lookback_days, hourly)
    tables.replace("profile_store", merge_by_key(tables.read("profile_store"), cells, ["station_id", "day", "hour"]))
    model = f"{run_dir(spark, 'training')}/model"
    train_model(
        readings, observations, fallback, model, as_of, lookback_days, alpha, include_station_fe, use_fallback, hourly=hourly
    )
    store_forecasts(tables, predict(spark, model, starting_levels(snapshot, readings), forecasts, as_of, hours, step_minutes))
    return tables.read("forecast_store").select(*FORECAST_STORE.fieldNames())


def analytics_run(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = D.AS_OF,
    tables: StoredTables | None = None,
    **settings,
) -> DataFrame:
    """The whole analytics batch over ``data_dir``; returns the stored forecast table after the run.

    ``settings`` are those of ``analytics``: lookback, penalty, station effects, stand-in rows, horizon and step.
    """
    use_utc(spark)
    tables = (tables or StoredTables.fresh(spark, "analytics")).load(data_dir, ["profile_store", "forecast_store"])
    names = ("station_readings", "station_snapshot", "weather_observations", "weather_forecasts", "fallback_hourly")
    return analytics(tables, *[read_table(spark, data_dir, x) for x in names], as_of, **settings)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts scored against the bikes later observed, per station and overall."""
    use_utc(spark)
    return fc.forecast_accuracy(read_table(spark, data_dir, "forecast_store"), read_table(spark, data_dir, "station_readings"))


FORECAST_ACCURACY_SQL = """
WITH r AS (SELECT DISTINCT * FROM station_readings),
p AS (
  SELECT f.station_id, f.forecast_time, any_value(f.available_bike) AS available_bike,
         avg(r.available_bikes)::DOUBLE AS actual
  FROM forecast_store f JOIN r
    ON r.station_id = f.station_id AND r.scraped_at >= f.forecast_time
   AND r.scraped_at < f.forecast_time + INTERVAL 5 MINUTE
  GROUP BY 1, 2),
e AS (SELECT *, available_bike - actual AS e FROM p),
per AS (
  SELECT station_id, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias,
         sum(e * e) AS sse, var_pop(actual) * count(*) AS sst
  FROM e GROUP BY ROLLUP (station_id))
SELECT station_id, n, mae, rmse, bias, CASE WHEN sst = 0 THEN NULL ELSE 1 - sse / sst END AS r2 FROM per
"""


def forecast_backtest(spark: SparkSession, data_dir: str, origin: TimeLike = D.BACKTEST_ORIGIN) -> DataFrame:
    """Train and forecast as of ``origin`` using only data up to it, then score against later readings."""
    use_utc(spark)
    base = run_dir(spark, "backtest")
    cut = ts(origin)
    readings = read_table(spark, data_dir, "station_readings")
    past = readings.where(F.col("scraped_at") <= cut)
    observations = read_table(spark, data_dir, "weather_observations").where(F.col("observed_at") <= cut)
    trained = train_model(past, observations, read_table(spark, data_dir, "fallback_hourly"), f"{base}/model", origin)
    newest = hist.latest_per_station(past.select(*hist.READING_COLUMNS))
    levels = newest.select("station_id", F.col("available_bikes").cast("double").alias("p0"))
    issued = read_table(spark, data_dir, "weather_forecasts").where(F.col("generated_at") <= cut)
    rows = predict(spark, trained.model_path, levels, issued, origin).drop("updated_at")
    return fc.forecast_accuracy(rows, readings)
