"""Bounded memory of per-word results inside a Python worker.

Natural text repeats its words, and none of the supported pre-tokenisers lets a
token reach from one space-separated piece into the next. So a piece is encoded
once per worker and looked up afterwards. The memory is emptied when full,
which costs time but never changes a result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

MEMO_ENTRIES = 400_000

# Unicode white space as the tokenisers see it: str.isspace() without 0x1C-0x1F.
_WS, _SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"

#: Pieces with the white space kept; one space goes with the word after it.
SPACED_PIECES = re.compile(rf" ?{_SOLID}+|{_WS}+(?!{_SOLID})|{_WS}+")
_ALNUM, _OTHER = r"[^\W_]", r"(?:[^\w\s]|[_\x1c-\x1f])"
_FINE = re.compile(
    rf" ?{_ALNUM}+(?:'{_ALNUM}+)*|'{_ALNUM}+(?:'{_ALNUM}+)*| ?{_OTHER}+|{_WS}+(?!{_SOLID})|{_WS}+"
)
#: Words alone, for tokenisers that drop white space.
BARE_PIECES = re.compile(rf"{_SOLID}+")


def byte_level_pieces(text: str) -> list[str]:
    """Pieces that byte-level tokenisers encode apart: letters and digits leave their punctuation.

    A text that may hold special strings is cut at white space only.
    """
    return (SPACED_PIECES if "<|" in text else _FINE).findall(text)


class Memo:
    """``get(pieces)`` gives one result per piece, encoding the unknown ones together."""

    def __init__(self, encode: Callable[[list[str]], Iterable], entries: int = MEMO_ENTRIES):
        self.encode, self.entries, self.known = encode, entries, {}

    def learn(self, pieces: Iterable[str]) -> None:
        new = [p for p in set(pieces) if p not in self.known]
        if len(self.known) + len(new) > self.entries:
            self.known.clear()
            new = list(set(pieces))
        if new:
            self.known.update(zip(new, self.encode(new), strict=True))

    def get(self, pieces: list[str]) -> list:
        found = list(map(self.known.get, pieces))
        if None in found:
            self.learn(pieces)
            found = list(map(self.known.__getitem__, pieces))
        return found
