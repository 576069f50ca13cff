"""Saving and loading the forecast model as plain tables.

A saved model is a folder with two Parquet tables:

* ``coefficients`` -- term, station_id, coefficient (one row per fixed
  term, one per station effect);
* ``metadata`` -- one row: feature names, include_station_fe, alpha,
  trained_at, lookback_days, n_rows and the training source.

Station effects stay a table, so the model of a network with many
stations is never held by the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators.ridge import coefficients_from_rows


@dataclass
class SavedModel:
    coefficients: DataFrame
    intercept: float
    betas: dict[str, float]
    effects: DataFrame
    metadata: dict


def save_model(
    coefficients: DataFrame,
    path: str,
    *,
    features: tuple[str, ...],
    include_station_fe: bool,
    alpha: float,
    lookback_days: int,
    n_rows: int,
    source: str,
) -> None:
    """Write the coefficient table and a one-row metadata table under ``path``."""
    spark = coefficients.sparkSession
    coefficients.select("term", "station_id", "coefficient").write.mode("errorifexists").parquet(f"{path}/coefficients")
    meta = spark.createDataFrame(
        [(list(features), bool(include_station_fe), float(alpha), int(lookback_days), int(n_rows), source)],
        "feature_columns array<string>, include_station_fe boolean, alpha double, lookback_days int, n_rows bigint, source string",
    ).withColumn("trained_at", F.current_timestamp())
    meta.coalesce(1).write.mode("errorifexists").parquet(f"{path}/metadata")


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Read a saved model; fixed terms are collected, station effects stay a DataFrame."""
    coefs = spark.read.parquet(f"{path}/coefficients")
    meta = spark.read.parquet(f"{path}/metadata").first().asDict()
    intercept, betas, effects = coefficients_from_rows(coefs)
    ordered = {f: betas.get(f, 0.0) for f in meta["feature_columns"]}
    return SavedModel(coefs, intercept, ordered, effects, meta)
