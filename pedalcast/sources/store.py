"""Writers for stored tables: partitioned writes, keyed upserts, appends, JSON export.

Plain Parquet has no transactions and Spark rejects ``MERGE INTO`` on it,
so keyed writes are expressed as DataFrame operations:

* an *upsert* is ``existing LEFT ANTI JOIN incoming`` on the key, unioned
  with the incoming rows (the newest per key), written as a new table;
* an *append* keeps only incoming keys that the stored table lacks, so
  replaying a batch adds nothing.

Partitioned writes use dynamic partition overwrite: only the dates present
in the written rows are replaced, the other dates of the target folder are
left as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, date_col: str) -> None:
    """Write ``df`` partitioned by ``date_col``, replacing only the dates it contains.

    Rows are clustered by date first so each task writes few files per date; a date with many rows is
    split over several tasks.
    """
    (
        df.hint("rebalance", F.col(date_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write an unpartitioned table to a new folder."""
    df.write.mode("errorifexists").parquet(path)


def newest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_cols`` (then by the whole row, for determinism)."""
    others = [c for c in df.columns if c not in keys]
    ordered = [*order_cols, *[c for c in others if c not in order_cols]]
    best = F.max(F.struct(*[F.col(c) for c in ordered]))
    return df.groupBy(*keys).agg(best.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in others])


def first_arrival_per_key(df: DataFrame, keys: Sequence[str], arrival_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``arrival_col`` (first landed)."""
    others = [c for c in df.columns if c not in keys and c != arrival_col]
    first = F.min(F.struct(F.col(arrival_col), *[F.col(c) for c in others]))
    return df.groupBy(*keys).agg(first.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in [arrival_col, *others]])


def merge_by_key(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: incoming rows replace or add by key; other existing rows stay as they are."""
    kept = existing.join(incoming.select(*keys), list(keys), "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def not_yet_stored(incoming: DataFrame, stored: DataFrame, keys: Sequence[str], date_col: str | None = None) -> DataFrame:
    """Incoming rows whose key the stored table lacks.

    With ``date_col`` (a key column that partitions the stored table), the
    stored keys are first narrowed to the dates of the incoming rows by a
    semi-join with those dates.  The date list is one row per calendar day
    of the batch, so it is broadcast, and Spark prunes the stored table's
    partitions at run time: the check reads the days being appended, not
    the whole history.
    """
    candidates = stored.select(*keys)
    if date_col is not None:
        days = incoming.select(date_col).distinct()
        candidates = candidates.join(F.broadcast(days), date_col, "left_semi")
    return incoming.join(candidates, list(keys), "left_anti")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class DuplicateKeyError(ValueError):
    """Raised when an append finds keys that the stored table already holds."""


def append_new(
    incoming: DataFrame,
    stored: DataFrame,
    path: str,
    keys: Sequence[str],
    date_col: str,
    on_duplicate: str = "ignore",
) -> DataFrame:
    """Append rows to a date-partitioned history table at ``path``.

    ``on_duplicate="ignore"`` appends only keys the stored table lacks, so a
    replayed batch appends nothing; ``"error"`` refuses the whole batch when
    any key is already stored.  Returns the rows appended.
    """
    if on_duplicate not in ("ignore", "error"):
        raise ValueError("on_duplicate must be 'ignore' or 'error'")
    fresh = not_yet_stored(incoming, stored, keys, date_col if date_col in keys else None)
    if on_duplicate == "error":
        clash = incoming.join(stored.select(*keys), list(keys), "left_semi")
        if not clash.isEmpty():
            raise DuplicateKeyError("the batch holds keys that are already stored")
    fresh.write.mode("append").partitionBy(date_col).parquet(path)
    return fresh
