"""Personal data in whole tables against plain patterns."""

from __future__ import annotations

import hashlib
import random
import re

from pedalcast.llm.personal_data import KINDS, personal_data_spans, plain_spans, proposed_spans


def _luhn(digits: str) -> bool:
    values = [int(d) * (1 + k % 2) for k, d in enumerate(digits[::-1])]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def plain_patterns(text: str) -> list[tuple[int, str, int]]:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(x.lstrip("0")) < 4 and int(x[-4:]) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    spans = [(m.start(), k, m.end()) for k, (p, valid) in enumerate(patterns.values()) for m in re.finditer(p, text) if valid(m)]
    return [(a, KINDS[k], b) for a, k, b in sorted(spans)]


def test_plain_spans_of_random_text():
    values = random.Random(4)
    for _ in range(3000):
        text = "".join(values.choice("0125+@.- (a%") for _ in range(values.randrange(40)))
        assert [(a, KINDS[k], b) for a, k, b in plain_spans(text)] == plain_patterns(text), text


def test_very_long_numbers():
    # Made-up numbers of thousands of digits.
    assert plain_spans("1." + "5" * 5000 + ".1.1") == []
    assert plain_spans("0" * 5000 + ".1.1.1") == [(0, 1, 5006)]


def test_proposed_spans_touch_no_plain_one():
    text = "10.0.0.1 or 300.1.1.1, 555-010-9999 " * 50
    plain = plain_spans(text)
    found = proposed_spans(text, plain)
    assert found and not any(a < end and start < b for start, _, end, _ in found for a, _, b in plain)


def test_counts_and_digest_of_a_whole_table(spark, odd, small):
    for folder in (odd, small):
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = personal_data_spans(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            spans = plain_patterns(texts[r.doc_id])
            assert [r[f"n_{k}"] for k in KINDS] == [sum(x == k for _, x, _ in spans) for k in KINDS]
            listed = [f"{k}:{a}:{b}" for a, k, b in spans]
            assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
            assert set(listed) <= set(r.spans.split(",")) | ({""} if not listed else set())
