"""Small made-up documents with odd rows: nulls, empty texts, repeats, and a column with a clashing name."""

from __future__ import annotations

import pytest

WORDS = "river stone lamp garden winter copper violet engine meadow paper silver window candle forest harbour"


def prose(seed: int, words: int = 60) -> str:
    """Made-up text without meaning, the same for the same seed."""
    known = WORDS.split()
    return " ".join(f"{known[(seed * 7 + k * k * (seed + 3)) % len(known)]}{(seed * 31 + k * 17) % 23}" for k in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(k, prose(k), "x") for k in range(1, 20)]
    rows += [(20, None, "x"), (21, "", None), (22, "   ", "x"), (23, prose(1), "x"), (24, prose(2) + " end", None), (25, "one", "x")]
    rows += [(26, " ".join(prose(k, 400) for k in range(30, 45)), "x"), (27, "One\\n\\nOne\\ttwo", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
