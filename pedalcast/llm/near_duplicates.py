"""Near-duplicate documents: fast similarity sketches, banding, and exact checks on full shingle sets.

A sketch has one cell for each of its coordinates.  In every round each shingle of a document is
hashed to a random cell with a random value, and a cell keeps the smallest value of the first round
that reached it.  After as many rounds as there are cells, a round serves one cell alone, so every cell
fills; most documents are done after one round.  Two documents agree in a cell with a probability equal
to their Jaccard similarity, with the concentration of independent samples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.llm.arrays import mix, slices, word_hashes
from pedalcast.llm.components import connected_components
from pedalcast.session import settle

ROWS = 4  # sketch cells in a band
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``words`` words of each text, sorted, and where each set starts.

    A text with fewer words has its whole sequence as its one shingle; one without words has none.
    """
    hashes, starts = word_hashes(texts)
    count = np.diff(starts)
    found = np.zeros(max(0, len(hashes)), np.uint64)
    for k in range(words):
        found[: len(hashes) - k] = mix(found[: len(hashes) - k] * np.uint64(3) + hashes[k:])
    sets = []
    for a, n in zip(starts.tolist(), count.tolist()):
        if n >= words:
            run = np.sort(found[a : a + n - words + 1])
            fresh = np.ones(len(run), bool)
            fresh[1:] = run[1:] != run[:-1]
            sets.append(run[fresh])
        elif n:
            whole = np.uint64([n])
            for x in hashes[a : a + n]:
                whole = mix(whole * np.uint64(3) + x)
            sets.append(whole)
        else:
            sets.append(found[:0])
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])


def sketch(items: np.ndarray, starts: np.ndarray, cells: int) -> np.ndarray:
    """The fast similarity sketch of each set: one row of ``cells`` values per set."""
    n = len(starts) - 1
    out = np.full(n * cells, _EMPTY)
    owner = np.repeat(np.arange(n), np.diff(starts))
    for turn in range(2 * cells):
        drawn = mix(items + np.uint64(0x9E3779B97F4A7C15 * (turn + 1) & 0xFFFFFFFFFFFFFFFF))
        cell = (drawn % np.uint64(cells)).astype(np.int64) if turn < cells else turn - cells
        at = owner * cells + cell
        value = (drawn >> np.uint64(8)) | np.uint64(min(turn, 254) << 56)
        fresh = out[at] == _EMPTY
        np.minimum.at(out, at[fresh], value[fresh])
        short = (out.reshape(n, cells) == _EMPTY).any(1)[owner]
        if not short.any():
            break
        items, owner = items[short], owner[short]
    return out.reshape(n, cells)


def bands_for(similarity: float, miss: float = 1e-5) -> int:
    """How many bands leave a pair of that similarity unmet with a probability below ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - similarity**ROWS))


def _signatures(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """Per document the size and a 128-bit digest of its shingle set, and the keys of its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            items, starts = shingle_sets(batch.column("text"), words)
            size = np.diff(starts)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items ^ np.uint64(seed)))]) for seed in (0x5851F42D, 0x14057B7E)]
            digest = [(x[starts[1:]] - x[starts[:-1]]).view(np.int64) for x in sums]
            values = sketch(items, starts, ROWS * bands).reshape(len(size), bands, ROWS)
            keys = np.tile(np.arange(bands, dtype=np.uint64), (len(size), 1))
            for k in range(ROWS):
                keys = mix(keys * np.uint64(3) + values[:, :, k])
            keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64()))
            columns = [batch.column("doc_id"), pa.array(size), *map(pa.array, digest), keys]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "key_a", "key_b", "bands"])

    return docs.mapInArrow(run, "doc_id long, n long, key_a long, key_b long, bands array<long>")


def _checked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have a Jaccard similarity of ``percent`` or more."""
    left, right = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    met = pairs.join(left, "a").join(right, "b")
    return met.where(both * 100 >= either * percent).select("a", "b")


def _differing_alike(member: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different components that may be linked, found by how they differ from a leader.

    ``member`` holds documents ``a`` with their leader ``b``, both sets, the size ``n`` and the component.
    Of d(a) and d(c) shingles in which two documents differ from the leader, they must share at least
    (d(a) + d(c) - t * (n(a) + n(c))) / 2 to be linked, with t = (100 - percent) / (100 + percent).  All members
    sort these shingles by how many of them have each, rare ones first.  Behind the first shingle that two
    members share, both must have as many left as they need to share.  The leader is linked with at most one of
    the two, so d exceeds t * (n + n(leader)) for the other: that bounds the number from one side alone, and
    members drop the common shingles at their end before they meet.
    """
    less, more = 100 - percent, 100 + percent
    apart = F.concat(F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a"))
    member = settle(member.select("b", "a", "n", "component", F.size("set_b").alias("size_b"), apart.alias("apart")))
    rows = member.select("b", "a", "n", "component", "size_b", F.size("apart").alias("d"), F.explode("apart").alias("shingle"))
    held = rows.groupBy("b", "shingle").agg(F.count("*").alias("held")).where("held > 1")
    last = Window.partitionBy("b", "a").orderBy(F.desc("held"), F.desc("shingle"))
    rows = rows.join(held, ["b", "shingle"]).withColumn("left", F.row_number().over(last))
    far = f"d * {more} > {less} * (n + size_b)"
    rows = rows.where(f"{2 * more} * left >= d * {more} - {less} * n + if({far}, -{less}, {less}) * size_b")
    rows = settle(rows.select("b", "shingle", "a", "n", "component", "d", "left"))
    other = rows.toDF("b", "shingle", "a2", "n2", "component2", "d2", "left2")
    met = rows.join(other, ["b", "shingle"]).where(
        f"a < a2 AND component <> component2 AND 100 * least(n, n2) >= {percent} * greatest(n, n2)"
        f" AND {2 * more} * least(left, left2) >= {more} * (d + d2) - {less} * (n + n2)"
    )
    return met.select("a", F.col("a2").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach) and kept (the document is that one).  Documents with equal sets go through as one.
    Those that share a band are compared with the most central of them; where that leaves a band in
    several groups, members that differ from it in the same shingles are compared too.  Nothing is
    capped.  A null or empty text has no shingles and is linked with nothing; rows that share a doc_id
    count as one document; an empty table gives no rows; other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    marks = settle(_signatures(docs, words, bands_for(percent / 100)))
    alike = marks.where("n > 0").groupBy("key_a", "key_b", "n").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    alike = settle(alike.select("key_a", "key_b", "n", "first.*"))
    rows = alike.select(F.explode("bands").alias("band"), F.col("doc_id").alias("a"), "n")
    shared = rows.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    rows = settle(rows.join(shared, "band"))
    # The centre of a group of copies shares most bands with most of them.
    common = rows.groupBy("a").agg(F.sum("members").alias("common"))
    rows = rows.join(common, "a")
    leader = rows.groupBy("band").agg(F.max(F.struct("common", (-F.col("a")).alias("first"))).alias("x"))
    rows = settle(rows.select("band", "a", "n").join(leader.select("band", (-F.col("x.first")).alias("b")), "band"))

    first = rows.where("a <> b").select("a", "b").distinct()
    wanted = rows.select(F.col("a").alias("doc_id")).distinct()
    sets = settle(_sets(docs.join(wanted, "doc_id"), words))
    near = settle(_checked(first, sets, percent))
    groups = connected_components(near)

    # Bands whose members are still in several groups.
    member = rows.join(groups.withColumnRenamed("id", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    split = member.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    member = member.where("a <> b").join(split.select("band"), "band").select("a", "b", "n", "component").distinct()
    member = member.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    more = settle(_checked(_differing_alike(member, percent), sets, percent))
    if more.take(1):
        groups = connected_components(near.union(more))

    component = F.coalesce("component", F.col("doc_id")).alias("component_id")
    found = alike.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("key_a", "key_b", "n", component)
    result = marks.select("doc_id", "n", "key_a", "key_b").join(found, ["key_a", "key_b", "n"], "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            items, starts = shingle_sets(batch.column("text"), words)
            sets = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(items.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "items"])

    return docs.mapInArrow(run, "doc_id long, items array<long>")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: three-word shingles, similarity of 85 % or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=85)
