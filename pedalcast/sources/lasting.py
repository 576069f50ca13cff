"""Lasting tables: catalog tables that one run after another adds to.

Each table is a Parquet table of the session's catalog, most of them partitioned by a date.  Writing never
deletes or changes a file that is there: rows are appended to a day as new files; a changed day is written to a
new place, to which the catalog then points; an expired day is taken out of the catalog.  So a run that fails
leaves the tables as readers knew them, and days that a run does not touch keep their files.  Files that no
partition points to any more are left to the storage's own clean-up rules.

The catalog must outlive the session for tables to do so (on a cluster, a metastore).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.session import run_dir
from pedalcast.sources.tables import read_table

# Stored tables that are partitioned, by which date.
DATE_COLUMNS = {
    "station_readings": "scraped_date",
    "weather_observations": "obs_date",
    "weather_forecasts": "forecast_date",
    "forecast_store": "forecast_date",
}


class StoredTables:
    """The lasting tables of one catalog database, kept under one folder."""

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark, self.database, self.folder = spark, database, folder.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.folder}'")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> StoredTables:
        """New tables for one run of ``job``, under the shared folder."""
        folder = run_dir(spark, job)
        return cls(spark, f"{job}_{folder.rsplit('/', 1)[-1]}", folder)

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _new_folder(self, table: str) -> str:
        return f"{self.folder}/{table}/{uuid.uuid4().hex}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def create(self, table: str, rows: DataFrame) -> None:
        """Store ``rows`` as a new table; one that exists stays as it is."""
        if self.exists(table):
            return
        day = DATE_COLUMNS.get(table)
        writer = (rows.hint("rebalance", F.col(day)) if day else rows).write.option("path", self._new_folder(table))
        (writer.partitionBy(day) if day else writer).saveAsTable(self._name(table))

    def load(self, data_dir: str, names: Iterable[str]) -> StoredTables:
        """Start each missing table with the rows of the same name in ``data_dir``, which is only read."""
        for name in names:
            rows = read_table(self.spark, data_dir, name)
            if name == "forecast_store":
                rows = rows.withColumn("forecast_date", F.to_date("forecast_time"))
            self.create(name, rows)
        return self

    def append(self, table: str, rows: DataFrame) -> None:
        """Add ``rows``, which must not be read from the same table, next to those that are there."""
        day = DATE_COLUMNS.get(table)
        rows = rows.select(*self.read(table).columns)
        (rows.hint("rebalance", F.col(day)) if day else rows).write.insertInto(self._name(table))

    def days(self, table: str) -> list[dt.date]:
        """The dates that a partitioned table holds, from the catalog alone."""
        shown = self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()
        values = [r[0].split("=", 1)[1] for r in shown]
        return sorted(dt.date.fromisoformat(x) for x in values if not x.startswith("__"))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace a table that has no partitions; ``rows`` may be read from it."""
        folder = self._new_folder(table)
        rows.select(*self.read(table).columns).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self._name(table)} SET LOCATION '{folder}'")

    def replace_days(self, table: str, rows: DataFrame) -> None:
        """Replace the days that ``rows`` holds, each as a whole; ``rows`` may be read from the table."""
        day, folder = DATE_COLUMNS[table], self._new_folder(table)
        rows = rows.select(*self.read(table).columns)
        rows.hint("rebalance", F.col(day)).write.partitionBy(day).parquet(folder)
        held, written = set(self.days(table)), self.spark.read.schema(rows.schema).parquet(folder)
        for (x,) in written.select(day).distinct().orderBy(day).collect():  # one row per calendar day
            part = f"PARTITION ({day} = '{x}')"
            change = f"{part} SET LOCATION" if x in held else f"ADD {part} LOCATION"
            self.spark.sql(f"ALTER TABLE {self._name(table)} {change} '{folder}/{day}={x}'")

    def drop_days_before(self, table: str, first_kept: dt.date) -> list[dt.date]:
        """Take the days before ``first_kept`` out of the table; returns them."""
        expired = [x for x in self.days(table) if x < first_kept]
        if expired:
            parts = ", ".join(f"PARTITION ({DATE_COLUMNS[table]} = '{x}')" for x in expired)
            self.spark.sql(f"ALTER TABLE {self._name(table)} DROP IF EXISTS {parts}")
        return expired
