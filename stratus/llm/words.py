"""Shared text helpers: ASCII case folding, stable folds of ids, and per-word encoding caches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space that separates words and is stripped from lines.
ASCII_SPACE = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Texts of ASCII alone take the fast built-in."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of an id: the CRC-32 of its decimal text modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def slices(texts: Iterable[str | None], size: int = 2_000_000) -> Iterator[list[str]]:
    """Cut a batch into runs of about ``size`` characters, so word lists stay small. Null is empty."""
    part: list[str] = []
    held = 0
    for text in texts:
        part.append(text or "")
        held += len(part[-1])
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


class WordCache(dict):
    """Maps each distinct word to some bytes once, and a document to its words' bytes joined.

    ``encode`` turns one new word into ``bytes``. Words live in two
    generations of ``limit`` entries: when the younger is full, the older
    goes and only words met again move on. So memory stays bounded whatever
    the corpus, and frequent words stay.
    """

    def __init__(self, encode: Callable[[object], bytes], limit: int = 400_000):
        super().__init__()
        self.encode, self.limit, self.old = encode, limit, {}

    def __missing__(self, word: object) -> bytes:
        found = self.old.get(word)
        if found is None:
            found = self.encode(word)
        self[word] = found
        return found

    def join(self, words: list) -> bytes:
        if len(self) > self.limit:
            self.old = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, words))
