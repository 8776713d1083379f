"""Token counts of a document's fields or sections, from one encoding of the whole document.

Encoding sections apart gives counts that do not add up, because a token may
cross a boundary. Here the whole document is encoded once; the byte span of
each token is then joined to the interval of the section it falls in, and a
token that crosses a boundary is given to one section by a stated rule.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this kind cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COUNTS = "doc_id long, section int, start long, length long, n_tokens long, n_crossing long"


@functools.lru_cache(maxsize=1)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    widths = np.zeros(max(ranks.values()) + 1, np.int64)
    widths[list(ranks.values())] = [len(piece) for piece in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), widths


def attribute(sizes: np.ndarray, widths: np.ndarray, rule: str = "most") -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them cross a boundary.

    ``sizes`` are the sections' lengths and ``widths`` the tokens', in the
    same unit and with the same sum. ``rule`` names the section that gets a
    crossing token: ``first``, ``last``, or the one that holds ``most`` of
    it (the earliest of equals).
    """
    ends, token_ends = np.cumsum(sizes), np.cumsum(widths)
    owner = np.searchsorted(ends, token_ends - widths, "right")
    last = np.searchsorted(ends, token_ends, "left")
    crossing = np.flatnonzero(owner != last)
    if rule == "last":
        owner = last
    elif rule == "most":
        for k in crossing.tolist():
            inner = ends[owner[k] : last[k]]
            parts = np.diff(np.concatenate([[token_ends[k] - widths[k]], inner, [token_ends[k]]]))
            owner[k] += int(np.argmax(parts))
    n = len(sizes)
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def count_tokens(docs: DataFrame, sections: Column, ranks_file: str, rule: str = "most") -> DataFrame:
    """One row per section of each document: its place in characters, its tokens and those that cross a boundary.

    ``sections`` is an array of strings whose concatenation is the document,
    such as ``lines(text)`` or ``array(title, lit("\\n"), body)``. A null
    array has no sections and gives no row; a null section is empty. Counts
    of a document add up to the tokens of its whole text.
    """
    if rule not in ("first", "last", "most"):
        raise ValueError(f"unknown rule {rule!r}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, widths = _encoding(ranks_file)
        names = [x.split()[0] for x in COUNTS.split(", ")]
        for batch in batches:
            found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * len(names)]
            for row, parts in enumerate(batch.column(1)):
                parts = [p or "" for p in parts.as_py()]
                if not parts:
                    continue
                tokens = encoding.encode_ordinary("".join(parts))
                counts, crossing = attribute(np.array([len(p.encode()) for p in parts]), widths[tokens], rule)
                length = np.array([len(p) for p in parts])
                found.append([np.full(len(parts), row), np.arange(len(parts)), np.cumsum(length) - length, length, counts, crossing])
            rows, *values = (np.concatenate(c) for c in zip(*found, strict=True))
            kinds = (pa.int32(), *[pa.int64()] * 4)
            yield pa.record_batch([batch.column(0).take(pa.array(rows)), *(pa.array(v, k) for v, k in zip(values, kinds, strict=True))], names=names)

    known = docs.select(F.col("doc_id").cast("long"), sections.alias("sections"))
    return known.where("sections is not null").mapInArrow(count, COUNTS)


def lines(text: Column) -> Column:
    """The lines of a text, each with its line feed; null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "(?<=\n)")
