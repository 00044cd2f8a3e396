"""Encoding texts through a bounded cache of their words."""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from struct import pack
from unicodedata import normalize

_SPACES = re.compile(r"\s\s")
_GAP = re.compile(r"(?<=\S) (?=\S)")


class _Units(dict):
    """Ids of text units as packed bytes, encoded when first asked for.

    A full dictionary becomes the older generation, from which units that turn up
    again come back; those that do not are forgotten with the next change.
    """

    def __init__(self, lead: str, encode: Callable[[str], list[int]], dtype: str, limit: int):
        super().__init__()
        self.lead, self.encode, self.letter, self.limit = lead, encode, "H" if dtype == "<u2" else "I", limit
        self.older: dict[str, bytes] = {}
        #: Units with nothing before them.
        self.starts = self

    def __missing__(self, unit: str) -> bytes:
        ids = self.older.get(unit)
        if ids is None:
            lines = unit.split("\n")
            if len(lines) > 1 and all(lines) and not _SPACES.search(unit):
                # A line end between visible characters is a token of its own, or dropped.
                line_end = self.starts["\n"]
                return self[lines[0]] + b"".join(line_end + self.starts[line] for line in lines[1:])
            core = unit.rstrip(string.punctuation)
            if core != unit and core and normalize("NFC", core[-1].lower())[-1].isalnum():
                # Letters and digits never share a token with punctuation after them. Some letters
                # become a letter and a mark in lower case or composed form, and marks may share one.
                ids = self[core] + self.starts[unit[len(core) :]]
            else:
                ids = self._packed(self.lead + unit)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        if len(unit) <= 64:
            self[unit] = ids
        return ids

    def _packed(self, text: str) -> bytes:
        ids = self.encode(text)
        return pack(f"<{len(ids)}{self.letter}", *ids)


class WordEncoder:
    """Encodes whole texts by encoding each distinct word once.

    It holds for tokenizers whose tokens never reach across a single space that
    stands between two visible characters, the space belonging to what follows
    it (or being dropped), treat a line end between visible characters likewise as
    a token of its own, and never join a letter or digit with punctuation after
    it. Then the ids of a text are those of its units, one after another.
    About twice ``limit`` units are remembered; the rest are encoded again.
    """

    def __init__(self, encode: Callable[[str], list[int]], n_ids: int, limit: int = 400_000):
        self.dtype = "<u2" if n_ids <= 1 << 16 else "<u4"
        self._first = _Units("", encode, self.dtype, limit // 8)
        self._next = _Units(" ", encode, self.dtype, limit)
        self._next.starts = self._first

    def forget(self) -> None:
        """Free the remembered units."""
        for units in (self._first, self._next):
            units.clear()
            units.older = {}

    def packed(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian numbers of ``dtype``."""
        units = _GAP.split(text) if _SPACES.search(text) else text.split(" ")
        return self._first[units[0]] + b"".join(map(self._next.__getitem__, units[1:]))
