"""Scores, personal data and search: brute force where results are exact, held-out accuracy elsewhere."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pedalcast.llm import language_model
from pedalcast.llm import top_k as search
from pedalcast.llm.language_model import score_texts, segment_bits, LogFrequencyFilter
from pedalcast.llm.personal_data import find_personal_data
from pedalcast.llm.secret_scan import candidates, fit_scanner, scan
from pedalcast.llm.top_k import cover_tree, top_k
from pedalcast.llm.toxicity import fit_toxicity, score_toxicity

from .conftest import prose


def test_filter_reads_back_quantised_counts():
    keys, counts = np.arange(1, 400, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.arange(1, 400)
    held = LogFrequencyFilter(segment_bits(keys, counts, 1 << 16), 1)
    assert (held.levels(keys) >= [int(math.log2(c)) + 1 for c in counts]).all()
    assert (held.levels(keys + np.uint64(1)) == 0).mean() > 0.95


def test_segment_grows_with_its_ngrams():
    keys, counts = np.arange(1, 5000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.arange(1, 5000)
    held = LogFrequencyFilter(segment_bits(keys, counts, 1 << 12), 1)
    assert (held.levels(keys) >= [int(math.log2(c)) + 1 for c in counts]).all()
    assert (held.levels(keys + np.uint64(1)) == 0).mean() > 0.95


def test_filter_reads_repeated_ngrams_once(monkeypatch):
    keys, counts = np.arange(1, 400, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.arange(1, 400)
    parts = [keys % np.uint64(4) == k for k in range(4)]
    filled = [segment_bits(keys[x], counts[x]) for x in parts]
    held = LogFrequencyFilter(np.concatenate(filled), 4, np.cumsum([len(x) * 8 for x in filled]))
    alone = np.concatenate([LogFrequencyFilter(bits, 1).levels(keys[x]) for bits, x in zip(filled, parts)])
    order = np.concatenate([np.flatnonzero(x) for x in parts])
    read, mix = [], language_model.mix
    monkeypatch.setattr(language_model, "mix", lambda x: read.append(len(x)) or mix(x))
    assert (held.levels(np.repeat(keys[order], 50)) == np.repeat(alone, 50)).all()
    assert max(read) == len(keys)
    assert len(held.levels(keys[:0])) == 0


def test_scores_do_not_depend_on_where_the_filter_is(odd_docs):
    training = odd_docs.where("doc_id % 3 <> 0")
    sent, kept = (
        sorted(tuple(r) for r in score_texts(odd_docs, training, frequent_words=20, megabytes=m).collect()) for m in (128, 0)
    )
    assert len(sent) == len(kept) == odd_docs.count()
    for a, b in zip(sent, kept):
        assert a[:4] == b[:4] and np.allclose(a[4:], b[4:], rtol=1e-9)


def test_base_scores_equal_plain_counts(odd_docs, no_docs):
    tokens = {r.doc_id: (r.text or "").lower().split() + [None] for r in odd_docs.collect()}
    counts = Counter(x for k, words in tokens.items() if k % 3 for x in words)
    total = sum(counts.values()) + len(counts) + 1
    rows = score_texts(odd_docs, odd_docs.where("doc_id % 3 <> 0"), frequent_words=20).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(words), sum(x in counts for x in words))
        assert math.isclose(r.base_score, sum(math.log10((counts[x] + 1) / total) for x in words), rel_tol=1e-9)
        assert r.score < 0
    assert score_texts(no_docs, odd_docs).count() == 0


def test_scores_learn_from_every_training_text(spark):
    # Other ids leave the scores as they are, as no choice of rows by id takes part in the fit.
    texts = spark.createDataFrame([(k, prose(k % 60, 5 + k % 9)) for k in range(5000)], "doc_id long, text string")
    moved = texts.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    first, second = ({r.doc_id % 1_000_000: r.score for r in score_texts(x, x).collect()} for x in (texts, moved))
    assert first.keys() == second.keys() and all(math.isclose(first[k], second[k], rel_tol=1e-9) for k in first)


def test_toxicity_on_held_out_rows(spark, odd_docs, no_docs):
    # Made-up labels: a text is toxic if it holds the made-up insult "grumblefink".
    rows = [(k, prose(k) + (" you grumblefink" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(rows.drop("toxic"), rows.select("doc_id", "toxic").where("doc_id < 300"))
    scores = score_toxicity(rows.where("doc_id >= 300").drop("toxic"), model).join(rows, "doc_id")
    assert scores.where("(score >= 0.5) <> (toxic = 1)").count() == 0
    assert score_toxicity(odd_docs, model).where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert score_toxicity(no_docs, fit_toxicity(no_docs, rows)).count() == 0


def test_personal_data_spans(spark, no_docs):
    # Made-up addresses and numbers.
    text = "mail a.b@host.example.com or 10.0.0.1 or +1 (555) 010-9999, card 4111 1111 1111 1111 999.1.1.1"
    rows = [(1, text), (2, None), (3, ""), (4, "@ +1 1.2.3"), (5, "card 4111111111111111 5500005555555559")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = [(x.kind, text[x.start : x.end]) for x in found[1].plain]
    assert spans == [(0, "a.b@host.example.com"), (1, "10.0.0.1"), (3, "+1 (555) 010-9999")]
    assert [len(found[k].plain) for k in (2, 3, 4, 5)] == [0, 0, 0, 0]
    assert [x.kind for x in found[5].added] == [2, 2]
    assert find_personal_data(no_docs).count() == 0


def test_top_k_equals_brute_force(spark):
    values = random.Random(2)
    rows = [(k, [values.randint(-9, 9) for _ in range(4)]) for k in range(300)] + [(300 + k, [3, 3, 3, 3]) for k in range(100)]
    rows += [(1000, None), (1001, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(vectors, F.col("vec_id") % 50 == 0, k=3, block=64).collect()}
    data = [(k, v) for k, v in rows if v]
    for q, v in data:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), k) for k, w in data if k != q)[:3]
            assert [got[q, n] for n in (1, 2, 3)] == [(k, -s) for s, k in best]


def test_vectors_far_apart_share_a_leaf():
    # Near-orthogonal vectors: a node for each of them would take as many passes over the rows.
    random_rows = np.rint(np.random.default_rng(3).normal(size=(3000, 64)) * 32)
    assert not cover_tree(random_rows).children
    groups = np.repeat(random_rows[:5] * 20, 600, axis=0) + random_rows
    assert len(cover_tree(groups).children) == 5


def test_top_k_takes_ties_and_copies_in_order(spark, monkeypatch):
    monkeypatch.setattr(search, "TILE", (3, 7))
    rows = [(k, [k % 3, 1]) for k in range(200)] + [(k, [1 << 20, k]) for k in range(200, 230)]
    for size in (16, 1000):
        found = top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, block=size).collect()
        for q, v in rows[::20]:
            best = sorted((-sum(a * b for a, b in zip(v, w)), k) for k, w in rows if k != q)[:5]
            assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) == [(n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0).count() == 0


def test_secret_scan_learns_from_findings(spark, no_docs):
    # Made-up findings and credentials.
    hexes = ["%040x" % random.Random(k).getrandbits(160) for k in range(300)]
    findings = [(h, "token = " if k % 2 else "in commit ", "", "", k % 2) for k, h in enumerate(hexes)]
    model = fit_scanner(spark.createDataFrame(findings, "word string, before string, after string, path string, is_secret int"))
    docs = [(1, f"set token = {'9f' * 20} now", "a"), (2, f"see commit {'1c' * 20} now", None), (3, None, "a"), (4, "", "a")]
    found = scan(spark.createDataFrame(docs, "doc_id long, text string, source string"), model).collect()
    assert {r.doc_id: r.is_secret for r in found} == {1: True, 2: False}
    assert scan(no_docs.withColumn("source", F.lit("x")), model).count() == 0


def test_every_value_is_a_candidate(spark):
    # Made-up credentials: behind a long name, second in a line of JSON, short, and assigned with spaces.
    long, other = "wJalrXUtnFEMIK7MDENG" + "bPxRfiCYEX", "9f" * 10
    texts = [f"aws_secret_access_key={long}", f'{{"id":"{other}","token":"{long}"}}', "password=hunter22 x", "set password = hunter22 now", "one password two", None]
    docs = spark.createDataFrame([(k, x, None) for k, x in enumerate(texts)], "doc_id long, text string, source string")
    found = {(r.doc_id, r.word) for r in candidates(docs, "source").collect()}
    assert found == {(0, "aws_secret_access_key"), (0, long), (1, other), (1, long), (2, "hunter22"), (3, "hunter22")}
