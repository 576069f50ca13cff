"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Features are the distinct 3- to 5-character runs of a text in lower case, hashed to 2^20 cells.  The
log-count ratio of a cell compares how often toxic and clean documents hold it; a logistic regression
over those ratios then weighs the cells that tell the two apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.arrays import slices
from pedalcast.session import materialize

ORDERS = (3, 4, 5)
CELL_BITS = 20


@dataclass
class ToxicityModel:
    """Weights by feature cell; ``weight`` is log-count ratio times coefficient."""

    weight: np.ndarray
    bias: float


def text_cells(text: str | None) -> np.ndarray:
    """The hashed cell of every 3- to 5-character run, in order and with repeats."""
    letters = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found, run = [], letters
    for n in range(2, max(ORDERS) + 1):
        run = run[:-1] * np.uint32(0x01000193) + letters[n - 1 :] if len(run) > 1 else run[:0]
        if n in ORDERS:
            found.append((run * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - CELL_BITS))
    return np.concatenate(found)


def _sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` labelled ids, chosen by a hash so that every run takes the same."""
    rows = labelled.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 20)) < int(share * (1 << 20)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_cells: int = 4096, min_gap: float = 6.0) -> ToxicityModel:
    """Fit the classifier on documents with a 0/1 ``toxic`` label.

    ``max_rows`` bounds the labelled rows used, which are drawn by hash; ``max_cells`` the feature
    cells with a weight: those whose share differs most between toxic and clean documents, by
    ``min_gap`` standard errors at least, so that mislabelled rows teach it nothing.  Rows
    without a label or text, and labels without a document, are left out.  Without both toxic and
    clean rows, the model scores every text by the share of toxic ones (0.5 to nothing known).
    """
    marked = F.broadcast(_sample(labels, max_rows))  # bounded by max_rows
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(marked, "doc_id").select("toxic", "text")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = [np.unique(text_cells(x)).astype(np.int32) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "cells"])

    rows = materialize(rows.withColumn("toxic", F.expr("int(toxic > 0)")).mapInArrow(cells, "toxic int, cells array<int>"))
    total = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    pos, neg = total.get(1, 0), total.get(0, 0)
    weight = np.zeros(1 << CELL_BITS, np.float32)
    if not pos or not neg:
        return ToxicityModel(weight, float(np.log((pos + 0.5) / (neg + 0.5))))

    counts = rows.select("toxic", F.explode("cells").alias("cell")).groupBy("cell").agg(F.sum("toxic").alias("p"), F.count("*").alias("n"))
    gap = F.abs(F.col("p") / pos - (F.col("n") - F.col("p")) / neg)
    spread = F.sqrt((F.col("n") + 1) / (pos + neg) * (1 / pos + 1 / neg))
    apart = counts.withColumn("gap", gap / spread).where(F.col("gap") >= min_gap)
    top = apart.orderBy(F.desc("gap"), "cell").limit(max_cells).toPandas()
    if top.empty:
        return ToxicityModel(weight, float(np.log(pos / neg)))
    p, q = top["p"].to_numpy(float) + 1, (top["n"] - top["p"]).to_numpy(float) + 1
    ratio = np.log((p / (pos + 2)) / (q / (neg + 2)))
    chosen = top["cell"].to_numpy()

    order = np.argsort(chosen)
    keep = chosen[order]

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("cells")
            values, ends = np.asarray(column.flatten()), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
            at = np.minimum(np.searchsorted(keep, values), len(keep) - 1)
            hit = keep[at] == values
            ends = np.concatenate([[0], np.cumsum(hit)])[ends]
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(order[at[hit]], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), found], ["toxic", "cells"])

    sample = rows.mapInArrow(select, "toxic int, cells array<int>").toPandas()  # bounded by max_rows and max_cells
    coefficient, bias = _logistic([np.asarray(x, np.int64) for x in sample["cells"]], sample["toxic"].to_numpy(float), ratio)
    weight[chosen] = ratio * coefficient
    return ToxicityModel(weight, bias)


def _logistic(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, penalty: float = 0.2, steps: int = 300) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression on binary features scaled by ``ratio``, by accelerated gradient steps."""
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    cell = np.concatenate(rows) if len(row) else np.zeros(0, np.int64)
    scale = ratio[cell]
    norm = float(np.bincount(row, scale**2, len(rows)).mean()) + 1.0
    w, bias = np.zeros(len(ratio)), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    ahead_w, ahead_b, t = w, bias, 1.0
    for _ in range(steps):
        margin = np.bincount(row, scale * ahead_w[cell], len(rows)) + ahead_b
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
        new_w = ahead_w - 4 / norm * (np.bincount(cell, scale * error[row], len(ratio)) + penalty * ahead_w)
        new_b = ahead_b - 4 / norm * error.sum()
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead_w, ahead_b = new_w + (last - 1) / t * (new_w - w), new_b + (last - 1) / t * (new_b - bias)
        w, bias = new_w, new_b
    return w, float(bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id and ``score``, from 0 to 1.

    Every whole text is read.  A null or empty text gets the score of a text without any known
    feature; repeated rows are scored each; other columns are left out.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.weight, model.bias))  # 2^20 weights at any input size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = shared.value
        used = weight != 0
        for batch in (part for whole in batches for part in slices(whole)):
            margins = []
            for text in batch.column("text").to_pylist():
                cells = text_cells(text)
                margins.append(weight[np.unique(cells[used[cells]])].sum(dtype=float) + bias)
            scores = 1 / (1 + np.exp(-np.clip(np.array(margins), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from four fifths of ``labels``; the rest is marked ``held_out``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))
