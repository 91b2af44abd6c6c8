"""Splitting texts into units that a byte-level BPE vocabulary encodes independently.

The vocabulary's own pattern always ends a token before white space that
precedes another word, and between a word and the punctuation after it, so a
text may be cut there: a unit is a word with the blank before it, what follows
the word up to the next white space, or a run of white space. Units repeat far
more often than texts, so each is encoded once.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable

import numpy as np

# Unicode white space, without the ASCII separators 0x1C-0x1F that Python's \s adds.
_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Letters and digits that any version of Unicode takes for such, and ASCII punctuation.
_PLAIN = "0-9A-Za-z" + "".join(f"{chr(a)}-{chr(b)}" for a, b in [(0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x2AF)])
_SIGNS = re.escape(string.punctuation)
_UNITS = re.compile(f" ?[{_PLAIN}]++(?=[{_SIGNS}{_SPACE}]|$)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall


def vocabulary_text(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file as text: ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class UnitSplitter:
    """Cuts texts into units; strings of added tokens, such as an end-of-text mark, are units of their own."""

    def __init__(self, vocabulary: str):
        added = sorted((x["content"] for x in json.loads(vocabulary)["added_tokens"]), key=len, reverse=True)
        self.added = added
        self._cut = re.compile("(" + "|".join(map(re.escape, added)) + ")").split if added else None

    def __call__(self, text: str | None) -> list[str]:
        if not text:
            return []
        if not any(mark in text for mark in self.added):
            return _UNITS(text)
        out: list[str] = []
        for i, part in enumerate(self._cut(text)):
            out += [part] if i % 2 else _UNITS(part)
        return out


class UnitCodes(dict):
    """Numbers distinct units: those of ``first``, then others as they are looked up; ``new`` collects those not yet taken.

    ``UnitCodes(islice(codes, n))`` keeps the ``n`` units seen first, which are
    mostly the frequent ones.
    """

    def __init__(self, first: Iterable[str]):
        super().__init__({unit: i for i, unit in enumerate(first)})
        self.new: list[str] = []

    def __missing__(self, unit: str) -> int:
        self[unit] = code = len(self)
        self.new.append(unit)
        return code

    def take_new(self) -> list[str]:
        new, self.new = self.new, []
        return new

    def of(self, units: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, units), np.int64, len(units))
