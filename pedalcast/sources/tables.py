"""Readers for the stored tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files, optionally
partitioned by a date column).  Reads always use the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcast.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``data_dir`` with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table written by this library at ``path`` with the schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path)
