"""Packing: token ids of documents laid into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.arrays import slices
from pedalcast.llm.tokens import encoder, tokenizer_file

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each length: longest first, each into the first bin with room.

    The room left in the bins is kept in a tournament tree, whose inner nodes hold the larger of
    their two children, so that the first bin with room is found by one walk from the root.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    placed = [(0, 0)] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        size, node = lengths[k], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        placed[k] = (node - leaves, capacity - room[node])
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return placed


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, sequence_length: int = 2048, group_tokens: int = 4_000_000
) -> DataFrame:
    """Pack the token ids of every document's ``text`` into sequences of ``sequence_length`` ids.

    Documents are dealt at random, by a hash of ``doc_id``, and each task packs groups of
    about ``group_tokens`` ids on its own.  A document longer than a sequence is cut into full
    sequences and a rest; each piece is one row with its ids (little-endian unsigned 32-bit), its
    start in the document and its place in a sequence.  ``end_id`` follows every document.  A null
    or empty text is a document of one id; repeated rows are packed each; an empty table gives no
    rows; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end, step = end_id.to_bytes(4, "little"), 4 * sequence_length
        next_id = TaskContext.get().partitionId() << 40
        group: list[tuple[int, int, bytes, int]] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            places = first_fit_decreasing([len(ids) // 4 for _, _, ids, _ in group], sequence_length)
            doc_ids, starts, ids, totals = zip(*group)
            columns = [doc_ids, starts, [len(x) // 4 for x in ids], ids, totals, [next_id + b for b, _ in places], [o for _, o in places]]
            next_id += max(b for b, _ in places) + 1
            types = [pa.binary() if k == 3 else pa.int64() for k in range(7)]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in (part for whole in batches for part in slices(whole)):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text").to_pylist())):
                ids += end
                group += [(doc_id, at // 4, ids[at : at + step], len(ids) // 4) for at in range(0, len(ids), step)]
                held += len(ids) // 4
                if held >= group_tokens:
                    yield packed()
                    group, held = [], 0
        if group:
            yield packed()

    dealt = docs.select(F.col("doc_id").cast("long"), "text").repartition(F.xxhash64("doc_id", F.lit("packing")))
    dealt = dealt.sortWithinPartitions("doc_id", "text")  # a repeated task must give the same sequences
    return dealt.mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 ids: one row per piece, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
