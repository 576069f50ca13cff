"""The conversation trie against rebuilt conversations held in memory."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pedalcast.llm import conversation_trie as trie


def _head(conv_id: int) -> int:
    return zlib.crc32(str(conv_id).encode()) % 6


def plain_trie(rows: list[tuple]) -> list[tuple]:
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(v)] for c, v in own.items()}
    built = {c: tuple(own.get(c - c % 100, [])[: _head(c)] + v[_head(c) :]) for c, v in own.items()}
    members, children, below = defaultdict(list), defaultdict(list), {}
    for c, turns in sorted(built.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        shared = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves = sum(below[x][0] for x in children[node]) or 1
        below[node] = leaves, shared + sum(below[x][1] for x in children[node])
    found = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if built[c] == node)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((ids[0], len(node), parent, len(ids), len(children[node]), *below[node], digest))
    return sorted(found, key=lambda r: r[:2])


@pytest.fixture()
def turns(spark):
    # Made-up turns: shared openings, a long conversation, a repeated one, absent bases, ties, nulls and repeated rows.
    rows = [(c, t, "ab"[t % 2], "hello" if t < c % 4 else f"text {c % 7} {t}") for c in [*range(0, 40), 100, 205, 206] for t in range(c % 9)]
    rows += [(7, t, "a", f"line {t % 3}") for t in range(10, 60)] + [(300 + c, t, "a", "same") for c in range(30) for t in range(4)]
    rows += [(50, None, None, None), (50, 1, "b", "y"), (50, 1, "a", "z"), (50, 1, "a", "z"), (51, None, "a", ""), (None, 1, "a", "lost")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def _built(turns) -> list[tuple]:
    conv_id = F.col("conv_id")
    nodes = trie.conversation_trie(turns, conv_id - conv_id % 100, F.crc32(conv_id.cast("string")) % 6)
    return sorted((tuple(r) for r in nodes.collect()), key=lambda r: r[:2])


def test_trie_equals_rebuilt_conversations(turns, monkeypatch):
    want = plain_trie([tuple(r) for r in turns.collect()])
    monkeypatch.setattr(trie, "_BLOCK_BITS", 2)  # long conversations span many blocks
    monkeypatch.setattr(trie, "_ID_BITS", 2)
    assert _built(turns.withColumns({"depth": F.lit("x"), "f0": F.lit("x"), "block": F.lit(1)})) == want


def test_equal_hashes_of_different_turns_are_noticed(turns, monkeypatch):
    strong = trie.turn_hashes
    weak = [F.length("text").cast("long").alias(c) for c in ("hash_a", "hash_b")]
    monkeypatch.setattr(trie, "turn_hashes", lambda seed: strong(seed) if seed else weak)
    few = turns.where("conv_id < 10")
    assert _built(few) == plain_trie([tuple(r) for r in few.collect()])


def test_no_turns_give_no_nodes(turns):
    assert _built(turns.where("false")) == []


def test_trie_of_a_whole_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    found = trie.shared_conversation_prefixes(spark, odd).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[:2]) == plain_trie([tuple(r) for r in rows])
