"""Fill-in-middle examples against plain string slicing, and quality scores on held-out rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from pedalcast.llm.fill_in_middle import PLAIN, PSM, SPM, arrange, fill_in_middle, fill_in_middle_documents, restore, with_restored
from pedalcast.llm.quality import fit_quality, score_quality, train_dictionary

from .conftest import prose


def _plain_example(doc_id: int, text: str, seed: int = 1) -> tuple:
    digest, n = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest(), len(text)
    one, two, kind, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not n or kind % 100 >= 90 or any(x in text for x in ("<P>", "<S>", "<M>")):
        return n, PLAIN, None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return n, SPM, a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, PSM, a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("form", [PLAIN, PSM, SPM])
def test_arranged_text_is_restored(form):
    values = random.Random(1)
    for _ in range(300):
        text = "".join(values.choice("<PSM>a") for _ in range(values.randrange(12))).encode()
        if form == PLAIN or not any(x in text for x in (b"<P>", b"<S>", b"<M>")):
            a, b = sorted(values.randrange(len(text) + 1) for _ in range(2))
            assert restore(bytes(arrange(text, a, b, form)), form) == text


def test_examples_equal_string_slicing(spark, odd_docs, no_docs):
    # Made-up texts with a sentinel of their own, letters of one to four bytes, and repeated rows.
    extra = [(k, "".join(map(chr, (0x61 + k % 9, 0xE9, 0x20AC, 0x1F600))) * (k % 7), "x") for k in range(100, 160)]
    extra += [(200, "a <P> b", "x"), (201, "<", None), (1, prose(1), "x")]
    docs = odd_docs.union(spark.createDataFrame(extra, odd_docs.schema)).withColumnRenamed("n", "output")
    found = with_restored(fill_in_middle(docs)).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(found) == docs.count()
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain_example(r.doc_id, texts[r.doc_id])
        assert r.restored == texts[r.doc_id]
    assert {r.form for r in found} == {PLAIN, PSM, SPM}
    assert with_restored(fill_in_middle(no_docs)).count() == 0


def test_examples_of_a_whole_table(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = fill_in_middle_documents(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = _plain_example(r.doc_id, texts[r.doc_id])
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (want[-1], texts[r.doc_id])]
        assert tuple(r) == (r.doc_id, *want[:-1], *digests)


def test_quality_on_held_out_rows(spark, odd_docs, no_docs):
    # Made-up labels: good texts are made of words, bad ones of the same words with marks between all letters.
    rows = [(k, prose(k) if k % 3 else "*".join(prose(k)), int(k % 3 > 0)) for k in range(600)]
    rows += [(600, None, 1), (601, prose(5), None), (602, "", 0)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = rows.select("doc_id", "quality").where("doc_id < 400 OR doc_id >= 600")
    model = fit_quality(rows.withColumnRenamed("quality", "gap"), labels.union(labels))
    scores = score_quality(rows.where("doc_id >= 400").drop("quality"), model).join(rows, "doc_id")
    assert scores.where("doc_id < 600 AND (score >= 0.5) <> (quality = 1)").count() == 0
    assert score_quality(odd_docs, model).where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert score_quality(no_docs, model).count() == 0


def test_quality_with_one_label_or_none(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (2, 1), (None, 0)], "doc_id long, quality int")
    scores = {r.score for r in score_quality(odd_docs, fit_quality(odd_docs, labels)).collect()}
    assert len(scores) == 1 and 0.5 < scores.pop() < 1
    assert {r.score for r in score_quality(odd_docs, fit_quality(odd_docs, labels.where("false"))).collect()} == {0.5}


def test_dictionary_of_few_samples():
    assert train_dictionary([b"abc", b"de"], 4) == b"abcd"
    assert train_dictionary([], 4) == b""
