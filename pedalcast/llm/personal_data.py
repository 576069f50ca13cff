"""Personal data: patterns for the plain cases, and a classifier trained by weak supervision for the rest.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers.  They miss spans that run into
a neighbour (two card numbers with a space between them, say) or are written out ("name [at] host").
Wider patterns propose such spans; labelers that look at the form, a checksum, the words before it and
its neighbours vote on each; expectation-maximisation estimates how reliable every labeler is; and a
logistic classifier, trained on the labels that follow, decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.arrays import slices
from pedalcast.session import materialize

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PROPOSED = {
    "email": re.compile(r"[\w.%+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]+)+", re.IGNORECASE),
    "ip": re.compile(r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}
# Words that announce a span of each kind, and words that announce some other number.
_ANNOUNCES = {
    "email": {"email", "e-mail", "mail", "contact", "correo", "courriel"},
    "ip": {"ip", "host", "server", "address", "client", "login"},
    "card": {"card", "visa", "mastercard", "amex", "carte", "karte", "tarjeta"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "telephone"},
}
_OTHER_NUMBER = {"version", "isbn", "order", "invoice", "release", "section", "page", "id", "no"}
VOTERS = 4
_SEPARATORS = "( -."


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0") or "0"  # a number of any length can stand between two points
    return len(value) < 4 and int(value) <= 255


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the plain patterns find, from left to right for each kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        host = _DOMAIN.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            spans.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _votes(text: str, kind: str, start: int, end: int) -> list[int]:
    """1 for, -1 against, 0 no opinion: form, checksum or range, words before, neighbours."""
    found, digits = text[start:end], _digits(text[start:end])
    if kind == "email":
        form, check = "." in found or "dot" in found.lower(), 0
    elif kind == "ip":
        form, check = True, 1 if all(int(x) <= 255 for x in found.split(".")) else -1
    elif kind == "card":
        form, check = 13 <= len(digits) <= 16, 1 if _luhn(digits) else -1
    else:
        form, check = found[0] in "+(", -1 if digits[-10] in "01" and found[0] != "+" else 1
    before = {x.strip(".,:;()#").lower() for x in text[max(0, start - 40) : start].split()[-3:]}
    named = 1 if before & _ANNOUNCES[kind] else -1 if before & _OTHER_NUMBER else 0
    around = text[start - 1 : start] + text[end : end + 1]
    return [1 if form else -1, check, named, -1 if re.search(r"[\w/=_-]", around) else 1]


def _shape(found: str) -> int:
    """What a span looks like: its digits (15 at most, by number) and the first of ``_SEPARATORS`` in it."""
    separator = next((k for k, x in enumerate(_SEPARATORS) if x in found), len(_SEPARATORS))
    return min(15, len(_digits(found))) * (len(_SEPARATORS) + 1) + separator


def proposed_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, pattern) of spans that only the wider patterns find: votes in base three, then the shape."""
    found = []
    starts, reach = [a for a, _, _ in plain], [0, *accumulate((b for _, _, b in plain), max)]
    for k, kind in enumerate(KINDS):
        for m in _PROPOSED[kind].finditer(text):
            if reach[bisect_left(starts, m.end())] <= m.start():  # no plain span that starts before its end reaches it
                votes = _votes(text, kind, m.start(), m.end())
                pattern = sum((v + 1) * 3**i for i, v in enumerate(votes))
                found.append((m.start(), k, m.end(), pattern + 3**VOTERS * _shape(m[0])))
    return sorted(found)


def _unpacked(votes: np.ndarray) -> np.ndarray:
    return votes[:, None] // 3 ** np.arange(VOTERS) % 3 - 1


def labeler_reliability(votes: np.ndarray, weight: np.ndarray, turns: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right, and the probability that each vote pattern marks personal data."""
    right, prior = np.full(votes.shape[1], 0.75), 0.5
    for _ in range(turns):
        odds = np.log(prior / (1 - prior)) + votes @ np.log(right / (1 - right))
        p = 1 / (1 + np.exp(-odds))
        agrees = np.where(votes > 0, p[:, None], 1 - p[:, None]) * (votes != 0) * weight[:, None]
        right = np.clip((agrees.sum(0) + 3) / (((votes != 0) * weight[:, None]).sum(0) + 4), 0.55, 0.99)
        prior = np.clip((p @ weight + 1) / (weight.sum() + 2), 0.05, 0.95)
    return right, p


def _classifier(features: np.ndarray, target: np.ndarray, weight: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Coefficients of a logistic regression on soft labels."""
    w, weight = np.zeros(features.shape[1]), weight / max(1.0, weight.sum())
    for _ in range(steps):
        w -= 1.0 * (features.T @ (weight * (1 / (1 + np.exp(-features @ w)) - target)) + 1e-4 * w)
    return w


def _features(kind: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """Kind, votes, and the span's own digits and separator, apart for each kind."""
    kinds, (digits, separator) = np.eye(len(KINDS))[kind], np.divmod(pattern // 3**VOTERS, len(_SEPARATORS) + 1)
    shape = np.concatenate([np.eye(len(_SEPARATORS) + 1)[separator], digits[:, None] / 15], axis=1)
    return np.concatenate([kinds, _unpacked(pattern), (kinds[:, :, None] * shape[:, None, :]).reshape(len(kind), -1)], axis=1)


def find_personal_data(docs: DataFrame, certainty: float = 0.8) -> DataFrame:
    """Per row of ``docs``: doc_id, ``plain`` and ``added`` spans, each an array of (start, kind, end).

    Offsets count code points of the whole text and ends are exclusive; ``kind`` is a place in
    ``KINDS``.  Added spans never touch a plain one and have a probability of ``certainty`` or more.
    The classifier learns from the votes on all proposed spans and their shapes, summed by pattern.  A null or empty text
    has no spans; repeated rows are read each; other columns are left out.
    """
    span = "array<struct<start: int, kind: int, end: int, votes: int>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(x, pa.int32()) for x in ("start", "kind", "end", "votes")]))
        names = ("start", "kind", "end", "votes")
        for batch in (part for whole in batches for part in slices(whole)):
            plain, proposed = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                some = re.search(r"[0-9@]|[\[(]at[\])]", text, re.IGNORECASE)
                found = plain_spans(text) if some else []
                plain.append([dict(zip(names, (*x, 0))) for x in found])
                proposed.append([dict(zip(names, x)) for x in proposed_spans(text, found)] if some else [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(plain, kind), pa.array(proposed, kind)], ["doc_id", "plain", "proposed"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = materialize(docs.mapInArrow(scan, f"doc_id long, plain {span}, proposed {span}"))
    seen = rows.select(F.explode("proposed").alias("x")).groupBy("x.kind", "x.votes").count().toPandas()  # at most 4 x 81 x 80 rows
    chosen: list[int] = []
    if len(seen):
        kind, votes, weight = (seen[c].to_numpy() for c in ("kind", "votes", "count"))
        _, label = labeler_reliability(_unpacked(votes), weight.astype(float))
        features = _features(kind, votes)
        sure = 1 / (1 + np.exp(-features @ _classifier(features, label, weight.astype(float)))) >= certainty
        chosen = [int(v) * len(KINDS) + int(k) for k, v in zip(kind[sure], votes[sure])]
    added = F.filter("proposed", lambda x: (x["votes"] * len(KINDS) + x["kind"]).isin(chosen))
    return rows.select("doc_id", "plain", added.alias("added"))


def _listed(spans) -> F.Column:
    """kind:start:end of each span, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def _count(kind: int) -> F.Column:
    return F.size(F.filter("plain", lambda x: x["kind"] == kind))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``: plain spans counted by kind, their digest, and the list of all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [_count(k).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"), _listed(F.concat("plain", "added")).alias("spans"))
