"""Sub-word encoding and decoding that keeps every piece's place in the original text.

A text is first normalised through the model's compiled character map: at
each position the longest entry of the map's prefix trie that matches is
replaced, and each output byte remembers the source bytes it came from.
Pieces of the normalised text then project back to spans of the original.
No piece of a supported vocabulary holds a space after another character, so
each run of spaces with the word after it is encoded once and cached.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.words import WordCache

MARK = "▁"  # stands for a space inside pieces
SEGMENT = re.compile(" +[^ ]*")
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string"


class CharacterMap:
    """The compiled character map of a model: a double-array prefix trie and its replacement texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.texts = compiled[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[int, int]:
        """Length and replacement offset of the longest entry at ``at``; (0, 0) if none matches."""
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, found = step(self.units[0]), (0, 0)
        for k in range(at, len(source)):
            node ^= source[k]
            unit = self.units[node]
            if unit & 0x800000FF != source[k]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                found = (k + 1 - at, self.units[node] & 0x7FFFFFFF)
        return found

    def normalise(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each the source offset it starts from (one more entry closes the last)."""
        if not self.units:
            return source, np.arange(len(source) + 1)
        out, places, at = bytearray(), [], 0
        while at < len(source):
            length, text = self.longest(source, at)
            if length:
                new = self.texts[text : self.texts.index(0, text)]
            else:
                first = source[at]
                length = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
                new = source[at : at + length]
            out += new
            places += [at] * len(new)
            at += length
        return bytes(out), np.array([*places, at])


class PieceCodec:
    """Encodes texts to ids with source spans, and decodes ids."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        rules = spec.normalizer_spec
        if rules.remove_extra_whitespaces or not rules.add_dummy_prefix or any(MARK in p.piece.lstrip(MARK) for p in spec.pieces):
            raise ValueError(f"{path}: words of this vocabulary cannot be encoded apart")
        self.characters = CharacterMap(rules.precompiled_charsmap)
        # Words are normalised already, so the model that encodes them must not do it again.
        rules.precompiled_charsmap = b""
        self.words = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.cache = WordCache(lambda word: array("I", self.words.encode(word[1:]) or [self.blank]).tobytes())
        self.blank = self.model.piece_to_id(MARK)
        self.begin, self.end = self.model.bos_id(), self.model.eos_id()
        pieces = range(self.model.get_piece_size())
        if not any(map(self.model.is_byte, pieces)):
            raise ValueError(f"{path}: the vocabulary has no bytes to spell unknown characters with")
        self.sizes = np.array([1 if self.model.is_byte(k) else len(self.model.id_to_piece(k).encode()) for k in pieces])

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text, and the byte offsets in its UTF-8 at which each piece starts and ends.

        Every piece covers as many bytes of the normalised text as it is long
        (a space is one there and three inside a piece), and each of these
        remembers where it came from. A piece that is only the space put
        before the text has an empty span.
        """
        if not text:
            return np.zeros(0, "<u4"), np.zeros((0, 2), "<u4")
        normal, places = self.characters.normalise(text.encode())
        ids = np.frombuffer(self.cache.join(SEGMENT.findall(" " + normal.decode().replace(MARK, " "))), "<u4")
        ends = np.cumsum(self.sizes[ids])
        plain = np.frombuffer(b" " + normal, np.uint8)
        shown = np.cumsum(np.where(plain == 32, 3, 1))
        after = places[np.searchsorted(shown, ends, "right") - 1]
        return ids, np.column_stack([np.append(0, after[:-1]), after]).astype("<u4")

    def encode(self, text: str) -> np.ndarray:
        """All ids, with the begin and end ids."""
        return self.closed(self.align(text)[0])

    def closed(self, ids: np.ndarray) -> np.ndarray:
        return np.concatenate([[self.begin], ids, [self.end]]).astype("<u4")

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(id, start, end) of each piece, begin and end ids left out: byte offsets into the text's UTF-8."""
        ids, spans = self.align(text)
        return [(k, a, b) for k, (a, b) in zip(ids.tolist(), spans.tolist(), strict=True)]

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@functools.lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    """The codec of a model file, loaded once per process."""
    return PieceCodec(path)


def encode_spans(text: Column, model: str) -> Column:
    """Column of ``array<struct<id, start, end>>``: each piece with its byte span in the text. Null stays null."""

    @F.pandas_udf("array<struct<id:int,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        names = ("id", "start", "end")
        one = lambda t: None if t is None else [dict(zip(names, s, strict=True)) for s in codec(model).spans(t)]
        return texts.map(one)

    return spans(text)


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (``doc_id``, ``text``); count the ids and digest the results.

    ``spans_sha256`` is that of each piece's start and end in the text's
    bytes, as little-endian unsigned 32-bit integers.
    Null text is empty: the begin and end ids alone. Rows stay one to one,
    repeated ones too. An empty table gives an empty result.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids, spans = pieces.align(text.as_py())
                ids = pieces.closed(ids)
                results = (ids.tobytes(), pieces.decode(ids.tolist()).encode(), spans.tobytes())
                rows.append((len(ids), *(hashlib.sha256(r).hexdigest() for r in results)))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int64(), *[pa.string()] * 3)
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=[x.split()[0] for x in DIGESTS.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(digest, DIGESTS)
