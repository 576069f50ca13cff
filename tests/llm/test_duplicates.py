"""Near duplicates, line classes and benchmark leaks against brute force on made-up rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from pedalcast.llm.decontamination import drop_leaks, leaked_items
from pedalcast.llm.line_dedup import drop_repeated_lines, line_classes, within_edits
from pedalcast.llm.near_duplicates import near_duplicates

from .conftest import prose


def _components(nodes, linked):
    root = {x: x for x in nodes}
    for a in sorted(nodes):
        for b in sorted(nodes):
            if root[a] != root[b] and linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = {x: low if r == high else r for x, r in root.items()}
    return root


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    # A chain: each text changes one more word of the one before, so only neighbours are close.
    chain, words = [], prose(50, 80).split()
    for k in range(12):
        words = [f"new{k}" if i == 6 * k + 3 else w for i, w in enumerate(words)]
        chain.append((100 + k, " ".join(words), "x"))
    docs = odd_docs.union(spark.createDataFrame(chain, odd_docs.schema))
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    want = _components(sets, lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=3, percent=85).collect()}
    assert got == {k: (len(sets[k]), want[k], want[k] == k) for k in sets}
    assert near_duplicates(no_docs).count() == 0


def test_banded_distance_equals_levenshtein(spark):
    texts = ["", "a", "abcabc", "abcbc", "xabcabc", "abcabcab", "bacbac", "cbacba", "abc" * 30, "abc" * 29 + "ab", "b" + "abc" * 29]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts if a and b], "a string, b string")
    for edits in (1, 2, 3):
        assert pairs.where(within_edits("a", "b", edits) != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_line_classes_and_kept_lines(spark, no_docs):
    long = "the harbour lamp was lit before the winter storm came"
    rows = [(1, f"{long}\nown line one"), (2, f"{prose(3)}\n{long}.\nown line one"), (3, f"{long}\n\n{long}!"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    got = {(r.doc_id, r.line): tuple(r["class"]) for r in line_classes(docs).collect()}
    assert got == {(1, 0): (1, 0), (1, 1): (1, 1), (2, 0): (2, 0), (2, 1): (1, 0), (2, 2): (1, 1), (3, 0): (1, 0), (3, 2): (1, 0)}
    kept = {r.doc_id: (r.text, r.n_chars) for r in drop_repeated_lines(docs).collect()}
    assert kept == {1: (rows[0][1], len(rows[0][1])), 2: (prose(3), len(prose(3))), 3: ("", 0), 4: (None, None), 5: ("", 0)}
    assert line_classes(no_docs).count() == 0
    # Columns that share a name with those of the job, and a row that occurs twice.
    extra = docs.union(docs.where("doc_id = 3")).selectExpr("*", "doc_id AS repeated_lines", "'x' AS source")
    kept = sorted((r.doc_id, r.text or "", r.repeated_lines, r.source) for r in drop_repeated_lines(extra).collect())
    assert kept == [(k, t or "", k, "x") for k, t in ((1, rows[0][1]), (2, prose(3)), (3, ""), (3, ""), (4, None), (5, ""))]


def test_only_near_copies_keep_repeated_lines(spark):
    shared, last = f"{prose(5, 40)}\n{prose(6, 40)}", prose(7, 30)
    texts = [f"{shared}\n{last}", f"{shared}\n{prose(8, 30)}", f"{shared}\n{last} Again", f"{prose(9, 30)}\n{shared}\n{last}", f"{prose(10, 9)}\n{shared}\n{last}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert kept == {0: texts[0], 1: prose(8, 30), 2: texts[2], 3: prose(9, 30), 4: texts[4]}
    left = near_duplicates(docs.sparkSession.createDataFrame(list(kept.items()), docs.schema)).where("kept").collect()
    assert {r.doc_id for r in left} == {0, 1, 3}


def test_many_lines_with_a_common_half(spark):
    """Made-up lines: one changed, lost or added letter, or a changed word, at every place of the same line."""
    base = "a grey heron stood by the old mill and watched the water"
    lines = {base} | {base[:k] + base[k + 1 :] for k in range(0, 56, 9)} | {base[:k] + "#" + base[k:] for k in range(0, 56, 11)}
    lines |= {f"{base[:k]}{x}{base[k + 4 :]}" for k in range(0, 52, 4) for x in ("QRST", "QRSU", "VWXYZ", "VWXY", "JKLM", "MLKJ")}
    lines = sorted(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    near = spark.createDataFrame([(a, b, x, y) for a, x in enumerate(lines) for b, y in enumerate(lines) if a < b], "a int, b int, x string, y string")
    linked = {(r.a, r.b) for r in near.where(F.levenshtein("x", "y") <= 1).collect()}
    want = _components(range(len(lines)), lambda a, b: (min(a, b), max(a, b)) in linked)
    assert {r.doc_id: r["class"].doc_id for r in line_classes(docs).collect()} == want


def test_many_versions_of_one_text(spark):
    """Made-up versions of one text with some words changed: most are near only a few of the others."""
    words = prose(70, 60).split()
    texts = []
    for k in range(70):
        spots = {(k * 7) % 60, (k // 2 * 13) % 60, (k // 3 * 29) % 60}
        texts.append(" ".join(f"v{k % 4}" if i in spots else w for i, w in enumerate(words)))
    sets = [{tuple(t.split()[i : i + 3]) for i in range(58)} for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for percent in (75, 80):
        want = _components(range(70), lambda a, b: 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
        assert 1 < len(set(want.values())) < 70
        assert {r.doc_id: r.component_id for r in near_duplicates(docs, words=3, percent=percent).collect()} == want


def test_leaks_with_other_numbers_and_names(spark, no_docs):
    item = "if Anna walks 12 km in the morning and Anna walks 3 km at night how far does she walk in a day"
    changed = item.replace("Anna", "Boris").replace("12", "40").replace(" km", " miles")
    mixed = changed.replace("Boris", "Clara", 1)
    rows = [(1, f"{prose(1)} {item} {prose(2)}"), (2, f"{prose(3)} {changed}"), (3, f"{prose(4)} {mixed}"), (4, prose(5)), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in leaked_items(docs, benchmark).collect()}
    assert found == {(1, 7): 0, (2, 7): 3}
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert leaked_items(no_docs, benchmark).count() == 0


def test_leaks_with_a_word_more_or_less(spark):
    """Made-up questions with one word inserted, dropped or changed in the middle are found as well."""
    item = "the old ferry leaves the north pier at 9 and reaches the small island before the tide turns at 11"
    texts = [item.replace("reaches", "slowly reaches"), item.replace("and reaches", "reaches"), item.replace("reaches", "finds"), item[:40]]
    docs = spark.createDataFrame([(k, f"{prose(k)} {text} {prose(k + 9)}") for k, text in enumerate(texts)], "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.changed) for r in found.collect()) == [(0, 0), (1, 0), (2, 0)]
