"""A token store: ids in variable-length codes, each of which can be read on its own.

An id is cut into chunks of eight bits, lowest first.  Level 0 holds the first chunk of every id; a
bitmap marks the ids that go on, and level 1 holds the second chunks of just those, and so forth.
The place of an id's next chunk is the number of marked ids before it, which a directory of counts
for every 512 bits gives in constant time.  So any id is read without decoding its neighbours.

The store is a Parquet table in order of ``doc_id``.  A row, called a block, holds whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.llm.arrays import slices
from pedalcast.llm.tokens import encoder, tokenizer_file
from pedalcast.session import run_dir

LEVEL = pa.struct([("chunks", pa.binary()), ("continues", pa.binary()), ("ranks", pa.binary())])
BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("part_start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("levels", pa.list_(LEVEL)),
    ]
)
BLOCK_SQL = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "levels array<struct<chunks: binary, continues: binary, ranks: binary>>"
)
_WORD_BITS = 512


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a run of ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >= 256
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (_WORD_BITS // 8), np.uint8)])
        counts = np.bitwise_count(bits).reshape(-1, _WORD_BITS // 8).sum(1)
        ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else counts
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "continues": bits.tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        rest = rest[more] >> np.uint32(8)
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block, last level first."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["continues"], np.uint8), count=len(chunks), bitorder="little")
        chunks[more.view(bool)] |= ids << np.uint32(8)
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], index: int) -> int:
    """The id at ``index`` of a block, read through the rank directories alone."""
    value, shift = 0, 0
    for level in levels:
        value |= level["chunks"][index] << shift
        bits, byte, word = level["continues"], index // 8, index // _WORD_BITS
        if not bits[byte] >> (index % 8) & 1:
            break
        near = int.from_bytes(bits[word * _WORD_BITS // 8 : byte + 1], "little") & ((1 << (index % _WORD_BITS)) - 1)
        index = int.from_bytes(level["ranks"][4 * word : 4 * word + 4], "little") + near.bit_count()
        shift += 8
    return value


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_tokens: int = 1_000_000) -> None:
    """Write the ids of every document's ``text``, each followed by ``end_id``, to a new store at ``path``.

    Rows are put in order of ``doc_id`` by range, so each task writes one run of documents.  A null or
    empty text holds ``end_id`` alone; repeated rows are all written; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        texts: list[bytes] = []

        def block() -> pa.RecordBatch:
            nonlocal start
            lengths = [len(x) // 4 for x in texts]
            levels = encode_levels(np.frombuffer(b"".join(texts), "<u4"))
            row = {"part": part, "part_start": start, "n_tokens": sum(lengths), "doc_ids": doc_ids, "doc_tokens": lengths, "levels": levels}
            start += sum(lengths)
            return pa.RecordBatch.from_pylist([row], BLOCK)

        held = 0
        for batch in (part for whole in batches for part in slices(whole)):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist())):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= block_tokens:
                    yield block()
                    doc_ids, texts, held = [], [], 0
        if doc_ids:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCK_SQL).write.option("compression", "uncompressed").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids (32-bit)."""
    blocks = spark.read.schema(BLOCK_SQL).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # one row for each writing task
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 1) for whole in batches for k in range(whole.num_rows)):
            row = batch.to_pylist()[0]
            ids = decode_levels(row["levels"])
            ends = np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            columns = [
                pa.array([row["part"]] * len(ends), pa.int32()),
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(starts + row["part_start"], pa.int64()),
                pa.array(row["doc_tokens"], pa.int64()),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids"])

    docs = blocks.mapInArrow(run, "part int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` written to a new token store and read back: place, length and checksum of each one's ids."""
    path = run_dir(spark, "token_store")
    write_store(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
