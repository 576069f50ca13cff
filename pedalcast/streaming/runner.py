"""Shared pieces of the streaming jobs: sources, update logs and the run loop.

Stateful results are published as *update logs*: every micro-batch
appends the rows it changed, tagged with its batch id, and readers take
the newest row per key.  Appends never remove earlier files, so a batch
replayed after a failure (same id, same rows) only adds identical copies,
which the reader collapses.  Progress lives in the query's checkpoint, so
a stopped query resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalcast.session import materialize
from pedalcast.sources.schemas import TABLES
from pedalcast.sources.store import path_exists
from pedalcast.sources.tables import table_path

# Batches between two summaries of an update log.
SUMMARY_BATCHES = 20

_STATE = "spark.sql.streaming.stateStore"
_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on local disks, with bounded memory, instead of in the heap.

    For state that grows with the rows read.  A stream that resumes keeps the kind of state it began with.
    """
    before = {key: spark.conf.get(key, None) for key in _ON_DISK}
    for key, value in _ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its files, with the declared schema.

    A table stored as a folder streams its part files; a table stored as a
    single file is read through its parent folder with a file-name filter.
    New files arriving later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files with the schema of table ``name`` as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def append_updates(rows: DataFrame, batch_id: int, path: str) -> None:
    """Append a micro-batch's changed rows to an update log, tagged with the batch id."""
    rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("append").parquet(path)


def _tagged(schema: StructType) -> StructType:
    return StructType([*schema.fields]).add("batch_id", "long")


def append_once(rows: DataFrame, batch_id: int, path: str) -> None:
    """Append a micro-batch's rows, except those that an earlier try of the same batch has written."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        written = spark.read.schema(_tagged(rows.schema)).parquet(path)
        rows = materialize(rows.exceptAll(written.where(F.col("batch_id") == int(batch_id)).drop("batch_id")))
    rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("append").partitionBy("batch_id").parquet(path)


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values, "batch_id"), F.col("batch_id"))
    return log.groupBy(*keys).agg(newest.alias("r")).select(*keys, "r.*")


def _current_log(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The newest summary of an update log and what came after it: near one row per key."""
    log = spark.read.schema(_tagged(schema)).parquet(path)
    last = log.agg(F.max("batch_id")).first()[0] or 0
    for k in range(last - last % SUMMARY_BATCHES, 0, -SUMMARY_BATCHES):
        if path_exists(spark, f"{path}_summary/{k}/_SUCCESS"):
            summary = spark.read.schema(log.schema).parquet(f"{path}_summary/{k}")
            return log.where(F.col("batch_id") > k).unionByName(summary)
    return log


def publish_updates(rows: DataFrame, batch_id: int, path: str, keys: list[str]) -> None:
    """Append a micro-batch's changed keys to an update log and, every ``SUMMARY_BATCHES`` batches, sum it up.

    A summary is a new folder with the newest row of every key, from which readers and the next summary start.
    """
    spark, schema = rows.sparkSession, rows.schema
    rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("append").partitionBy("batch_id").parquet(path)
    if batch_id and batch_id % SUMMARY_BATCHES == 0:
        _newest(_current_log(spark, path, keys, schema), keys).write.mode("append").parquet(f"{path}_summary/{batch_id}")


def latest_updates(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """Newest row per key of an update log with rows of ``schema``; no rows when nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _newest(_current_log(spark, path, keys, schema), keys).drop("batch_id")


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    trigger_once_available: bool = True,
):
    """Process everything available now through ``on_batch`` and stop; resumable from ``checkpoint``."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if trigger_once_available:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query
