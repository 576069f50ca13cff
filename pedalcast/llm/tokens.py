"""Token ids of texts, by a public tokenizer file."""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import unicodedata

import regex

# How a byte-level tokenizer without a pattern of its own cuts text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Capitals whose lower case depends on their neighbours or on the library: sigma and dotted I.
_CASED_BY_PLACE = re.compile("[" + chr(0x3A3) + chr(0x130) + "]")
# White space beyond ASCII, and control characters that only some definitions count as white space.
_OTHER_SPACE = re.compile(
    "[" + "".join(map(chr, [*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]"
)

# Byte-level vocabularies write each byte as one letter: itself if it prints, else the next one from U+0100 on.
_UNPRINTED = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = {byte: 0x100 + k for k, byte in enumerate(_UNPRINTED)}
_ABOVE = re.compile(f"[{chr(0x10000)}-{chr(0x10FFFF)}]")


def _unassigned(first: int, last: int) -> re.Pattern:
    """The code points in this range that have no meaning yet; other programs may know newer letters."""
    ranges, start = [], None
    for k in range(first, last + 2):
        free = k <= last and unicodedata.category(chr(k)) == "Cn"
        if free and start is None:
            start = k
        elif not free and start is not None:
            ranges.append(f"{re.escape(chr(start))}-{re.escape(chr(k - 1))}")
            start = None
    return re.compile(f"[{''.join(ranges)}]")


def tokenizer_file(name: str) -> str:
    """The path of ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of words seen before.

    A tokenizer's model sees one word at a time, as its split pattern cuts them, so a text's ids are
    those of its words in a row, and each new word goes through the tokenizer's model once.  Texts
    with unusual white space, special tokens or unassigned code points are encoded whole.  ``max_words`` bounds the memory,
    not the result.
    """

    def __init__(self, path: str, max_words: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        spec = json.loads(self.tokenizer.to_str())
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        patterns = [x["pattern"]["Regex"] for x in steps if x["type"] == "Split"]
        self.split = regex.compile(patterns[0] if patterns else BYTE_LEVEL_WORDS).findall
        self.normalizer = self.tokenizer.normalizer
        known = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        self.lower_case = known == ["NFC", "Replace", "Lowercase"]
        # Two patterns: one set is looked up at once only below U+10000.
        self.unassigned, self.unassigned_above = _unassigned(0, 0xFFFF), _unassigned(0x10000, 0x10FFFF)
        self.max_words = max_words
        self.words: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))
        return struct.pack(f"<{len(tokens)}I", *[x.id for x in tokens])

    def _is_plain(self, text: str) -> bool:
        if text.isascii():
            return not _OTHER_SPACE.search(text)
        if _OTHER_SPACE.search(text) or self.unassigned.search(text):
            return False
        return not (_ABOVE.search(text) and self.unassigned_above.search(text))

    def _normal(self, text: str) -> str:
        if self.lower_case and not _CASED_BY_PLACE.search(text):
            return unicodedata.normalize("NFC", text).lower()
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        if len(self.words) > self.max_words:
            self.words = {}
        words, found = self.words, []
        for text in texts:
            text = text or ""
            if not self._is_plain(text) or any(x in text for x in self.special):
                found.append(self._whole(text))
                continue
            cut = self.split(self._normal(text))
            try:
                found.append(b"".join(map(words.get, cut)))
            except TypeError:  # a word not seen before
                words.update((x, self._word(x)) for x in set(cut).difference(words))
                found.append(b"".join(map(words.get, cut)))
        return found


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker, kept between tasks."""
    return Encoder(path)
