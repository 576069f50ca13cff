"""Token ids, the token store and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import random
import struct
import unicodedata

import numpy as np
import pytest

from pedalcast.llm.packing import first_fit_decreasing, pack
from pedalcast.llm.token_store import decode_levels, encode_levels, read_store, token_at, write_store
from pedalcast.llm.tokens import Encoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = ["", "  ", " a\n\n b", "It's we'll __a__b* 12", "<|endoftext|> hi", "x" + chr(0xA0) + " y", chr(0x1C) + "!" + chr(0x1C), chr(0x391) + chr(0x3A3) + " x", "e" + chr(0x301)]


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_the_library(name):
    encoder = Encoder(tokenizer_file(name), max_words=3)
    for _ in range(2):
        for text in ODD:
            ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert encoder.encode([text]) == [struct.pack(f"<{len(ids)}I", *ids)], repr(text)
    assert encoder.encode([None]) == [b""]


def test_levels_round_trip_and_give_any_token():
    values = random.Random(3)
    ids = [values.choice([values.randrange(256), values.randrange(60_000), values.randrange(1 << 31)]) for _ in range(3000)]
    levels = encode_levels(np.array(ids, np.uint32))
    assert decode_levels(levels).tolist() == ids
    assert [token_at(levels, k) for k in range(len(ids))] == ids
    assert decode_levels(encode_levels(np.zeros(0, np.uint32))).tolist() == []


def test_store_and_packing_keep_every_id(spark, odd_docs, no_docs, scratch):
    path = tokenizer_file(FILES[0])
    encoder = Encoder(path)
    want = {r.doc_id: encoder.encode([r.text])[0] + struct.pack("<I", 2) for r in odd_docs.collect()}
    write_store(odd_docs, f"{scratch}/store", path, end_id=2, block_tokens=500)
    start = 0
    for row in read_store(spark, f"{scratch}/store").orderBy("doc_id").collect():
        assert (row.start, bytes(row.ids)) == (start, want[row.doc_id])
        start += row.n_tokens
    pieces = pack(odd_docs, path, end_id=2, sequence_length=256).collect()
    for doc_id, ids in want.items():
        assert b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == doc_id) == ids
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 256
    assert pack(no_docs, path, end_id=2).count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    values = random.Random(5)
    for n in (0, 1, 2, 50):
        lengths, room, want = [values.randint(1, 100) for _ in range(n)], [100] * n, {}
        for k in sorted(range(n), key=lambda k: (-lengths[k], k)):
            b = next(b for b in range(n) if room[b] >= lengths[k])
            want[k] = (b, 100 - room[b])
            room[b] -= lengths[k]
        assert first_fit_decreasing(lengths, 100) == [want[k] for k in range(n)]


@pytest.mark.parametrize("name", FILES)
def test_encoder_knows_every_code_point(name):
    encoder, wrong = Encoder(tokenizer_file(name)), []
    unassigned = [k for k in (0x558, 0x1C89, 0xA7CB, 0x105C0, 0x1E5D0) if unicodedata.category(chr(k)) == "Cn"]
    for k in [*(k for k in range(0x110000) if unicodedata.category(chr(k)) not in ("Cs", "Co", "Cn")), *unassigned]:
        text = f"b{chr(k)} 1"
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        if encoder.encode([text]) != [struct.pack(f"<{len(ids)}I", *ids)]:
            wrong.append(hex(k))
    assert not wrong


def test_sequences_do_not_depend_on_the_order_of_rows(odd_docs):
    docs = odd_docs.union(odd_docs.where("doc_id < 5"))
    orders = [docs.repartition(1), docs.orderBy("text", ascending=False).coalesce(1)]
    first, second = (sorted(tuple(r) for r in pack(x, tokenizer_file(FILES[0]), end_id=2, sequence_length=128).collect()) for x in orders)
    assert first == second
