"""Text quality by compression: how much better a text compresses with good examples at hand than with bad ones.

Two zstandard dictionaries are trained, one on good and one on bad labelled text.  A text is cut into small
pieces, so that the dictionaries matter as much at its end as at its start, and each piece is compressed with
both.  The difference of the two sizes, as a share of their sum, becomes a probability by logistic
calibration on labelled texts that no dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.arrays import slices, text_bytes

PIECE = 256  # bytes
LEVEL = 3


@dataclass
class QualityModel:
    """A dictionary per label (none: every text scores alike) and the line that turns a gap into log odds."""

    bad: bytes
    good: bytes
    slope: float
    bias: float


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; samples too few or too much alike to train on are used as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False)


def size_gaps(texts: pa.Array, bad: zstandard.ZstdCompressor, good: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text the compressed size by ``bad`` less that by ``good``, over their sum; 0 for an empty text."""
    data, ends = text_bytes(texts)
    data, gaps = data.tobytes(), np.zeros(len(texts))
    for k, (a, b) in enumerate(zip(ends, ends[1:])):
        pieces = [data[x : min(x + PIECE, b)] for x in range(a, b, PIECE)]
        x, y = (sum(len(c.compress(piece)) for piece in pieces) for c in (bad, good))
        gaps[k] = (x - y) / max(1, x + y)
    return gaps


def _calibrate(gap: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and bias of a logistic regression on the gap, by Newton steps with a weak penalty."""
    scale = gap.std() or 1.0
    x, w = np.stack([gap / scale, np.ones(len(gap))], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (p - y) + 0.1 * w)
    return float(w[0] / scale), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_pieces: int = 16_384, dictionary_bytes: int = 112_000) -> QualityModel:
    """Fit the classifier on documents with a 0/1 ``quality`` label.

    ``max_rows`` bounds the labelled rows used; half of them give the dictionaries at most ``max_pieces``
    pieces for each label, from all over their texts, and the other half calibrate the score.  Both are drawn by
    hash, so every run takes the same.  Rows without a label or text are left out; of repeated labels the
    highest counts.  Where a label has no text, all texts score by the share of good ones (0.5 to nothing known).
    """
    marked = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.expr("int(max(quality) > 0)").alias("quality"))
    share = min(1.0, max_rows / max(1, marked.count()))
    marked = marked.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select("doc_id", "text").where("text <> ''").join(F.broadcast(marked), "doc_id")  # bounded by max_rows
    order = F.xxhash64("doc_id", F.lit("half"))

    starts = F.explode(F.sequence(F.lit(0), F.octet_length("text") - 1, F.lit(PIECE))).alias("at")
    pieces = rows.where(order % 2 == 0).select("quality", "doc_id", starts, F.encode("text", "utf-8").alias("data"))
    pieces = pieces.select("quality", F.xxhash64("doc_id", "at").alias("order"), F.substring("data", F.col("at") + 1, F.lit(PIECE)).alias("piece"))
    held = []
    for label in (0, 1):
        chosen = pieces.where(F.col("quality") == label).orderBy("order", "piece").limit(max_pieces).select("piece").toPandas()
        held.append(train_dictionary([bytes(x) for x in chosen["piece"]], dictionary_bytes))
    if not all(held):
        good, known = rows.agg(F.coalesce(F.sum("quality"), F.lit(0)), F.count("*")).first()
        return QualityModel(b"", b"", 0.0, float(np.log((good + 0.5) / (known - good + 0.5))))

    def gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = [_compressor(x) for x in held]
        for batch in (part for whole in batches for part in slices(whole)):
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(size_gaps(batch.column("text"), *pair))], ["quality", "gap"])

    seen = rows.where(order % 2 != 0).select("quality", "text").mapInArrow(gaps, "quality int, gap double").toPandas()  # bounded by max_rows
    return QualityModel(*held, *_calibrate(seen["gap"].to_numpy(float), seen["quality"].to_numpy(float)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: doc_id and ``score``, the probability of good quality.

    Every whole text is compressed.  A null or empty text has no gap and gets the score of the bias alone; repeated
    rows are scored each; other columns are left out.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = [_compressor(x) for x in (model.bad, model.good)] if model.good else None
        for batch in (part for whole in batches for part in slices(whole)):
            gaps = size_gaps(batch.column("text"), *pair) if pair else np.zeros(batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(model.slope * gaps + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learnt from four fifths of ``labels``; the rest is marked ``held_out``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_quality(docs, fit_quality(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.expr("int(score >= 0.3)").alias("predicted"))
