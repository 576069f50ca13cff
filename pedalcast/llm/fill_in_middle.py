"""Fill-in-middle examples: a text's middle moves to its end, so that a model learns to fill gaps.

The cuts are scanned on the text's bytes.  Sentinels go in at the cuts and two neighbouring blocks are
exchanged within the same byte array, by three reversals; the same exchange backwards restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pedalcast.llm.arrays import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
_ROWS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def exchange(data: bytearray, start: int, cut: int) -> None:
    """Swap ``data[start:cut]`` with all that follows, in place: reverse each block, then both together."""
    for a, b in ((start, cut), (cut, len(data)), (start, len(data))):
        data[a:b] = data[a:b][::-1]


def arrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text cut at two byte offsets, with a sentinel before each part, in the order of ``form``."""
    data = bytearray(text)
    if form == PLAIN:
        return data
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = mark
    exchange(data, first + len(PREFIX) if form == PSM else 0, second + len(PREFIX + MIDDLE))
    return data


def restore(output: bytes, form: str) -> bytearray:
    """The text that ``arrange`` was given."""
    data = bytearray(output)
    if form == PLAIN:
        return data
    start, cut = (data.find(SUFFIX), data.find(MIDDLE)) if form == PSM else (0, data.find(PREFIX))
    exchange(data, start, cut)
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = data.find(mark)
        del data[at : at + len(mark)]
    return data


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four unsigned 32-bit numbers that depend on the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One row per document: doc_id, n (code points), form, prefix_chars, middle_chars and ``output``.

    ``plain_percent`` of the documents stay as they are (form ``plain``, no cuts); ``spm_percent`` of the
    others start with the suffix, the rest with the prefix.  A null text counts as empty; an empty text, and
    one that holds a sentinel already, stays plain.  Cuts depend on ``seed`` and doc_id, so repeated rows
    are cut alike; rows without an id share one draw.  Long texts are read whole; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            data, ends = text_bytes(batch.column("text"))
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), ends, ends[1:]):
                text, places = data[a:b].tobytes(), np.append(np.flatnonzero((data[a:b] & 0xC0) != 0x80), b - a)
                n, (one, two, kind, order) = len(places) - 1, _draws(doc_id, seed)
                first, second = sorted((one % (n + 1), two % (n + 1)))
                if not n or kind % 100 >= 100 - plain_percent or any(x in text for x in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((doc_id, n, PLAIN, None, None, text))
                    continue
                form = SPM if order % 100 < spm_percent else PSM
                rows.append((doc_id, n, form, first, second - first, bytes(arrange(text, int(places[first]), int(places[second]), form))))
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds)]
            arrays[-1] = arrays[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ROWS)


def with_restored(examples: DataFrame) -> DataFrame:
    """``examples`` with one more column, ``restored``: each text rebuilt from its output and form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "output")):
            data, ends = text_bytes(batch.column("output"))
            texts = [bytes(restore(data[a:b].tobytes(), form)) for form, a, b in zip(batch.column("form").to_pylist(), ends, ends[1:])]
            yield batch.append_column("restored", pa.array(texts, pa.binary()).cast(pa.string()))

    return examples.mapInArrow(run, StructType([*examples.schema.fields]).add("restored", StringType()))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` as fill-in-middle examples: cuts, and checksums of the output and the restored text."""
    rows = with_restored(fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet")))
    digests = [F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
