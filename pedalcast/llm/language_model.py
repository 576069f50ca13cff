"""Language-model scores from a log-frequency Bloom filter.

The filter holds quantised counts: an n-gram with level q, the logarithm of its count, is stored under
each of the levels 1 to q, and its count is read back by probing level after level until one is absent.
The filter has room for every n-gram of the training text.  It is cut into segments: workers get all of
them while they are small enough to send, and else n-grams are sent to the segment that holds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.arrays import mix, slices, word_hashes
from pedalcast.session import materialize, settle

END = np.uint64(0x5BD1E9955BD1E995)  # the token after the last word of a text
BASE = 2.0  # counts are kept as powers of it
PROBES = 6
BITS_AN_ENTRY = 10


@dataclass
class LogFrequencyFilter:
    """The bits, cut into ``segments`` parts by the n-gram's hash.

    ``ends`` holds the bit after each part; without it all parts are equal.
    """

    bits: np.ndarray
    segments: int
    ends: np.ndarray | None = None

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 for an n-gram that is not stored.

        Some keys get too high a level, but none too low a one.  Each distinct key is read once.
        """
        distinct, at = np.unique(keys, return_inverse=True)
        ends = np.arange(1, self.segments + 1) * (len(self.bits) * 8 // self.segments) if self.ends is None else self.ends
        part = (distinct % np.uint64(self.segments)).astype(np.int64)
        sizes = np.diff(ends, prepend=0)
        first, size = (ends - sizes)[part], sizes.astype(np.uint64)[part]
        level, found, left = 1, np.zeros(len(distinct), np.int64), np.arange(len(distinct))
        while len(left):
            probe, step = _probes(distinct[left], level)
            for _ in range(PROBES):
                bit = first[left] + (probe % size[left]).astype(np.int64)
                held = np.flatnonzero((self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool))
                left, step = left[held], step[held]
                probe = probe[held] + step
            found[left] = level
            level += 1
        return found[at]


def _probes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The first probe of each key under ``level``, and the step from one to the next."""
    first = mix(keys + np.uint64(0x9E3779B97F4A7C15 * level & 0xFFFFFFFFFFFFFFFF))
    return first, mix(first) | np.uint64(1)


def segment_bits(keys: np.ndarray, counts: np.ndarray, size: int = 64) -> np.ndarray:
    """One segment holding all of the given n-grams, with ``size`` bits or as many more as they need."""
    levels = 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64)
    size = -(-max(size, int(levels.sum()) * BITS_AN_ENTRY) // 8) * 8
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        probe, step = _probes(keys[levels >= level], level)
        for _ in range(PROBES):
            bits[(probe % np.uint64(size)).astype(np.int64)] = True
            probe = probe + step
    return np.packbits(bits, bitorder="little")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every text with ``END`` after each, and where each text starts."""
    words, starts = word_hashes(texts)
    return np.insert(words, starts[1:], END), starts + np.arange(len(starts))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before it; the first token of a text follows an end."""
    before = np.concatenate([[END], tokens[:-1]])
    return mix(before * np.uint64(3) + tokens)


def _counted(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(parts), return_counts=True)


def _runs(batches: Iterator[pa.RecordBatch], run_tokens: int = 1_000_000) -> Iterator[list[np.ndarray]]:
    """The tokens of a task in runs of bounded size."""
    run, held = [], 0
    for batch in (part for whole in batches for part in slices(whole)):
        run.append(_tokens(batch.column("text"))[0])
        held += len(run[-1])
        if held >= run_tokens:
            yield run
            run, held = [], 0
    if run:
        yield run


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in ``text``: columns token (a 64-bit hash) and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            tokens, n = _counted(run)
            for k in range(0, len(tokens), 100_000):
                yield pa.RecordBatch.from_arrays([tokens[k : k + 100_000].view(np.int64), n[k : k + 100_000]], ["token", "n"])

    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _by_segment(keys: np.ndarray, segments: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each segment that some of the keys belong to, with their positions."""
    segment = (keys % np.uint64(segments)).astype(np.int64)
    order = np.argsort(segment)
    held, starts = np.unique(segment[order], return_index=True)
    yield from zip(held.tolist(), np.split(order, starts[1:]))


def count_filter(docs: DataFrame, frequent: np.ndarray, segments: int) -> DataFrame:
    """The filter of all two-word runs and of all words but the ``frequent`` ones (sorted hashes).

    A row for each segment that holds any: segment and bits.  Each is filled by one task from the counts of
    its n-grams, which tasks sum up before they send them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            words, n = _counted(run)
            rare = ~np.isin(words, frequent)
            pairs, m = _counted([_pairs(x) for x in run])
            keys, n = np.concatenate([words[rare], pairs]), np.concatenate([n[rare], m]).astype(np.uint32)
            for k, part in _by_segment(keys, segments):
                row = [[k], [keys[part].tobytes()], [n[part].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["segment", "keys", "counts"])

    def fill(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
        n = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32)
        keys, at = np.unique(keys, return_inverse=True)
        bits = segment_bits(keys, np.bincount(at, n, len(keys)))
        return pa.table({"segment": table.column("segment")[:1], "bits": [bits.tobytes()]})

    counts = docs.select("text").mapInArrow(count, "segment long, keys binary, counts binary")
    return settle(counts.groupBy("segment").applyInArrow(fill, "segment long, bits binary"))


def _whole(filled: DataFrame, segments: int) -> LogFrequencyFilter:
    """All segments as one filter, fetched one partition after another to hold them in memory once."""
    sizes = np.full(segments, 8)
    for row in filled.select("segment", F.length("bits").alias("size")).collect():
        sizes[row["segment"]] = row["size"]
    ends = np.cumsum(sizes)
    bits = np.zeros(ends[-1], np.uint8)
    for row in filled.toLocalIterator():
        bits[ends[row["segment"]] - len(row["bits"]) : ends[row["segment"]]] = np.frombuffer(row["bits"], np.uint8)
    return LogFrequencyFilter(bits, segments, ends * 8)


Levels = Callable[[np.ndarray], np.ndarray]


def _with_segments(
    texts: DataFrame, filled: DataFrame, segments: int, ngrams: Callable[[pa.Array], np.ndarray],
    run: Callable[[pa.RecordBatch, Levels], pa.RecordBatch], schema: str, docs_a_group: int = 4096,
) -> DataFrame:
    """``run`` on all ``texts``, with levels read where the segments are.

    Groups of texts send each of their distinct n-grams to its segment once, and get the levels back.
    """
    groups = F.lit(texts.count() // docs_a_group + 1)
    texts = texts.withColumn("part", F.pmod(F.xxhash64(*texts.columns), groups))

    def ask(table: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([ngrams(x.column("text")) for b in table.to_batches() for x in slices(b)]))
        rows = [(k, keys[part].tobytes()) for k, part in _by_segment(keys, segments)]
        part = pa.array([table.column("part")[0].as_py()] * len(rows), pa.int64())
        return pa.table({"part": part, "segment": pa.array([k for k, _ in rows], pa.int64()), "keys": pa.array([x for _, x in rows], pa.binary())})

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = asked.column("keys").to_pylist()
        keys = np.frombuffer(b"".join(rows), np.uint64)
        bits = np.frombuffer(held.column("bits")[0].as_py(), np.uint8) if held.num_rows else np.zeros(8, np.uint8)
        levels = LogFrequencyFilter(bits, 1).levels(keys).astype(np.uint8).tobytes()
        ends = np.cumsum([len(x) // 8 for x in rows], dtype=np.int64).tolist()
        found = [levels[a:b] for a, b in zip([0, *ends], ends)]
        return pa.table({"part": asked.column("part"), "keys": asked.column("keys"), "levels": pa.array(found, pa.binary())})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(answers.column("keys").to_pylist()), np.uint64)
        found = np.frombuffer(b"".join(answers.column("levels").to_pylist()), np.uint8).astype(np.int64)
        order = np.argsort(keys)
        keys, found = keys[order], found[order]
        return pa.Table.from_batches([run(x, lambda asked: found[np.searchsorted(keys, asked)]) for b in table.to_batches() for x in slices(b)])

    asked = texts.select("part", "text").groupBy("part").applyInArrow(ask, "part long, segment long, keys binary")
    answers = asked.groupBy("segment").cogroup(filled.groupBy("segment")).applyInArrow(answer, "part long, keys binary, levels binary")
    return texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(finish, schema)


def _weights(level: np.ndarray, ratio: np.ndarray, n: np.ndarray, classes: int = 64) -> np.ndarray:
    """Per level of the word before, the weight of pair counts that makes the tokens likeliest.

    ``n`` tokens each share a level and a ratio of the pair's probability to the word's own.
    """
    weight = np.full(classes, 0.1)
    for _ in range(30):
        share = weight[level] * ratio / (1 - weight[level] + weight[level] * ratio)
        weight = (np.bincount(level, n * share, classes) + 0.1) / (np.bincount(level, n, classes) + 1)
    return weight


def score_texts(
    docs: DataFrame, training: DataFrame, frequent_words: int = 1 << 18, megabytes: int = 128, docs_a_segment: int = 4096
) -> DataFrame:
    """Score every document's ``text`` with a model learnt from ``training``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that the training text holds),
    train_tokens, base_score (log10 probability with add-one word counts) and score (log10 probability
    of the model: pair counts mixed with word counts, all read from the filter but those of the
    ``frequent_words`` most frequent words, which workers hold exactly).  The mix is fitted by
    leaving one out on all training tokens.  A filter of up to ``megabytes`` is sent to all
    workers; the scores are the same for a larger one.  Null and empty texts hold an end alone.
    Repeated rows are scored each, with one sum for rows that share a doc_id.  Other columns are left
    out; without training text all tokens are unknown.
    """
    spark = docs.sparkSession
    counts = materialize(word_counts(training))
    n_train, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(counts, frequent_words).toPandas()
    order = np.argsort(top["token"].to_numpy(np.int64).view(np.uint64))
    frequent, held = top["token"].to_numpy(np.int64).view(np.uint64)[order], top["n"].to_numpy(np.int64)[order]
    segments = 1 << max(5, (training.count() // docs_a_segment).bit_length())
    filled = count_filter(training, frequent, segments)
    small = filled.agg(F.coalesce(F.sum(F.length("bits")), F.lit(0))).first()[0] <= megabytes << 20
    model = spark.sparkContext.broadcast((_whole(filled, segments) if small else None, frequent, held))  # bounded by parameters
    total = n_train + n_words + 1

    def ngrams(texts: pa.Array) -> np.ndarray:
        tokens = _tokens(texts)[0]
        return np.concatenate([tokens[~np.isin(tokens, model.value[1])], _pairs(tokens)])

    def over(texts: DataFrame, run: Callable[[pa.RecordBatch, Levels], pa.RecordBatch], schema: str) -> DataFrame:
        """``run`` on all ``texts``, a slice at a time, with the function that reads the filter."""
        if not small:
            return _with_segments(texts, filled, segments, ngrams, run, schema)
        return texts.mapInArrow(lambda batches: (run(x, model.value[0].levels) for whole in batches for x in slices(whole)), schema)

    def parts(tokens: np.ndarray, seen: int, levels: Levels):
        """Per token: its exact count (-1: not frequent), the level of the one before, and the ratio of
        its probability after that one to its own; ``seen`` is 1 where the tokens were counted."""
        _, frequent, held = model.value
        at = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
        exact = np.where(frequent[at] == tokens, held[at], -1) if len(frequent) else np.full(len(tokens), -1)
        count = exact.astype(float)
        rare = exact < 0
        level = levels(tokens[rare])
        count[rare] = np.where(level > 0, BASE ** (level - 1.0), 0)
        upper = np.where(exact < 0, count * BASE, count)
        before = np.roll(upper, 1)  # the last token is an end, as is the one before the first
        level = levels(_pairs(tokens))
        pair = np.where(level > 0, BASE ** (level - 1.0), 0)
        own = (np.maximum(count - seen, 0) + 1) / total
        after = np.minimum(np.maximum(pair - seen, 0) / np.maximum(before - seen, 1), 1)
        return exact, np.log2(np.maximum(before, 1)).astype(np.int64), after / own, (count + 1) / total

    def mixed(batch: pa.RecordBatch, levels: Levels) -> pa.RecordBatch:
        """How many tokens have each level and each step of the ratio (16 for a doubling), and the sum of their ratios."""
        _, level, ratio, _ = parts(_tokens(batch.column("text"))[0], 1, levels)
        step = np.floor(np.log2(np.maximum(ratio, 2.0**-99)) * 16).astype(np.int64)
        keys = level << 12 | step + (1 << 11)
        n, ratios = np.bincount(keys), np.bincount(keys, ratio)
        held = np.flatnonzero(n)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (held, n[held], ratios[held])], ["key", "n", "ratios"])

    steps = over(training.select("text"), mixed, "key long, n long, ratios double").groupBy("key").agg(F.sum("n").alias("n"), F.sum("ratios").alias("ratios"))
    steps = steps.orderBy("key").toPandas()  # a row for each level and step: thousands for any table
    n = steps["n"].to_numpy(float)
    weight = _weights(steps["key"].to_numpy(np.int64) >> 12, steps["ratios"].to_numpy(float) / n, n)

    def score(batch: pa.RecordBatch, levels: Levels) -> pa.RecordBatch:
        """A row of sums for each document, and rows of its tokens that are not frequent."""
        tokens, starts = _tokens(batch.column("text"))
        exact, level, ratio, own = parts(tokens, 0, levels)
        doc = np.repeat(np.arange(batch.num_rows), np.diff(starts))
        likely = np.log10(own * (1 - weight[level] + weight[level] * ratio))
        known = exact >= 0
        base = np.where(known, np.log10((np.maximum(exact, 0) + 1) / total), 0)
        sums = [np.bincount(doc, x, batch.num_rows) for x in (known, base, likely)]
        ids = np.asarray(batch.column("doc_id").fill_null(-1))
        rare, n = _rare(doc, tokens, ~known)
        m = len(n)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([ids, ids[rare[0]]])),
                pa.array(np.concatenate([mix(ids.astype(np.uint64)).view(np.int64), rare[1]])),
                pa.array(np.concatenate([np.diff(starts), n])),
                pa.array(np.concatenate([sums[0].astype(np.int64), np.zeros(m, np.int64)])),
                pa.array(np.concatenate([sums[1], np.zeros(m)])),
                pa.array(np.concatenate([sums[2], np.zeros(m)]), mask=np.arange(len(ids) + m) >= len(ids)),
            ],
            ["doc_id", "token", "n", "known", "base", "score"],
        )

    rows = over(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, token long, n long, known long, base double, score double")
    looked_up = rows.join(counts.withColumnRenamed("n", "c"), "token", "left").withColumn("c", F.coalesce("c", F.lit(0)))
    is_doc = F.col("score").isNotNull()  # such a row has a random token, so that no task gets them all
    known = F.when(is_doc, F.col("known")).when(F.col("c") > 0, F.col("n")).otherwise(0)
    base = F.when(is_doc, F.col("base")).otherwise(F.col("n") * F.log10((F.col("c") + 1) / F.lit(float(total))))
    sums = looked_up.groupBy("doc_id").agg(
        F.sum(F.when(is_doc, F.col("n")).otherwise(0)).alias("n_tokens"),
        F.sum(known).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        F.sum(base).alias("base_score"),
        F.sum("score").alias("score"),
    )
    return sums


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The most frequent tokens, ``limit`` at most: all above a count that keeps within it."""
    step = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # 16 for each doubling
    held, least = 0, float("inf")
    for row in steps:
        held += row["count"]
        if held > limit:
            break
        least = row["step"]
    return counts.where(step >= least)


def _rare(doc: np.ndarray, tokens: np.ndarray, rare: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """The distinct (document, token) pairs among the ``rare`` tokens, and how often each occurs."""
    doc, tokens = doc[rare], tokens[rare]
    order = np.lexsort((tokens, doc))
    doc, tokens = doc[order], tokens[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (tokens[1:] != tokens[:-1])
    at = np.flatnonzero(fresh)
    return (doc[at], tokens[at].view(np.int64)), np.diff(np.append(at, len(doc)))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents`` by a model of six sevenths of them; the others are marked ``held_out``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
