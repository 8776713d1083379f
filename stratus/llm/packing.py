"""Pack tokenised documents into training sequences of a fixed length.

Documents are encoded, closed with an end token and cut only when they are
longer than a sequence. The pieces then go through a bounded-space online
best-fit packer: a fixed number of bins stays open, a bitset says which
amounts of free space some open bin has, and a piece goes to the bin it
leaves fullest. When a new bin would exceed the number, the fullest closes.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.words import WordCache

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"


class BestFit:
    """Online best-fit over at most ``open_bins`` open bins of ``capacity`` tokens."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.by_free: dict[int, list[int]] = {}
        self.spaces = 0  # bit f is set while some open bin has f tokens free
        self.held = self.made = 0

    def _take(self, space: int) -> int:
        bins = self.by_free[space]
        found = bins.pop()
        if not bins:
            self.spaces ^= 1 << space
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin that takes ``length`` tokens and the offset there."""
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            target = self._take(free)
        else:
            if self.held == self.open_bins:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
                self.held -= 1
            target, free = self.made, self.capacity
            self.made += 1
            self.held += 1
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(target)
            self.spaces |= 1 << left
        else:
            self.held -= 1
        return target, self.capacity - free


class TokenWords:
    """Splits texts into the words that are encoded apart, special tokens among them.

    A special token counts only as written, so it is found before words are
    lower-cased; it is told from a word by its type.
    """

    def __init__(self, special: list[str]):
        self.pattern = re.compile(b"(" + b"|".join(re.escape(t.encode()) for t in sorted(special, key=len, reverse=True)) + b")") if special else None

    def __call__(self, text: bytes) -> list[bytes | str]:
        if not self.pattern or not self.pattern.search(text):
            return text.lower().split()
        words: list[bytes | str] = []
        for k, part in enumerate(self.pattern.split(text)):
            words += [part.decode()] if k % 2 else part.lower().split()
        return words


@functools.lru_cache(maxsize=1)
def _cache(path: str) -> tuple[TokenWords, WordCache]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {t.content: k for k, t in tokenizer.get_added_tokens_decoder().items() if t.special}
    tokenizer.encode_special_tokens = True  # lower-cased words can look like them
    model = tokenizer.model
    # Byte-level vocabularies write each byte as one printable character.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    written = {b: 256 + k for k, b in enumerate(others)}

    def merged(letters: str) -> list[int]:
        return [t.id for t in model.tokenize(letters.lower().encode().decode("latin-1").translate(written))]

    marks = {mark: merged(mark) for mark in ".,"}
    # Lower-cased, a letter can become one with a separate accent, where the tokenizer splits the word.
    plain = lambda letters: letters.isalpha() and letters.lower().isalpha()

    def encode(word: bytes | str) -> bytes:
        """Words of Latin letters, with a full stop or comma at most, go straight to the merge table."""
        if isinstance(word, str):
            return array("I", [special[word]]).tobytes()
        text = word.decode()
        if plain(text) and max(text) < "\u0250":
            ids = merged(text)
        elif text[-1] in marks and plain(text[:-1]) and max(text) < "\u0250":
            ids = merged(text[:-1]) + marks[text[-1]]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    return TokenWords(list(special)), WordCache(encode)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of each document (``doc_id``, ``text``): its place, length and the CRC-32 of its ids.

    ``tokenizer`` is the path of a tokenizer file that lower-cases its input and
    joins nothing across white space, so that words can be encoded apart. Null text is empty: one piece that holds the end
    token alone. Repeated rows are packed as often as they come.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, cache = _cache(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                raw = cache.join(words(text.as_buffer().to_pybytes())) + end
                for k, at in enumerate(range(0, len(raw), 4 * capacity)):
                    part = raw[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield _batch(rows, 5)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, PIECES)


def _batch(rows: list[tuple], width: int) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5][:width]
    names = [x.split()[0] for x in PACKED.split(", ")][:width]
    columns = zip(*rows, strict=True) if rows else [[]] * width
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def pack(pieces: DataFrame, capacity: int = 4096, open_bins: int = 16_384) -> DataFrame:
    """Give every piece a sequence and its offset there; sequences have no gaps.

    Pieces are dealt out evenly by a hash; each task packs its share in one
    pass, each Arrow batch longest first, and holds ``open_bins`` bins at
    most. A task leaves about one sequence part filled, so the number of
    sequences hardly depends on the number of tasks.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            order = np.argsort(-batch.column("length").to_numpy(), kind="stable")
            batch = batch.take(pa.array(order))
            placed = [packer.place(n) for n in batch.column("length").to_pylist()]
            bins, offsets = zip(*placed, strict=True) if placed else ((), ())
            yield pa.record_batch(
                [*batch.columns, pa.array([first + b for b in bins], pa.int64()), pa.array(offsets, pa.int64())],
                names=[x.split()[0] for x in PACKED.split(", ")],
            )

    dealt = pieces.repartition(F.xxhash64("doc_id", "piece")).sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece")
    return dealt.mapInArrow(place, PACKED)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` and pack them; an empty table gives an empty result."""
    return pack(token_pieces(docs, tokenizer, capacity, end_id), capacity)
