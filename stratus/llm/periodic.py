"""Find and collapse stretches of text that repeat the same few words over and over.

A word that is part of such a run occurs at least ``min_repeats`` times in
it. So words that are rarer than that within their segment split the
segment, which makes other words rare in the parts, and so on until nothing
splits any more. Prose falls to pieces at once; what survives is scanned for
the lag at which its words recur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.llm.words import slices

RUNS = "array<struct<start:long,length:long,period:long>>"


def surviving_words(words: np.ndarray, segment: np.ndarray, min_repeats: int, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions left when rare words have split every segment as far as they can, and the segment of each."""
    at = np.arange(len(words))
    while len(at):
        _, which, times = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        keep = (times[which] >= min_repeats) & (np.bincount(segment)[segment] >= min_length)
        if keep.all():
            break
        at, old = at[keep], segment[keep]
        segment = np.cumsum((np.diff(at, prepend=-1) != 1) | (np.diff(old, prepend=-1) != 0))
    return at, segment


def scan_lags(words: np.ndarray, at: np.ndarray, segment: np.ndarray, min_repeats: int, min_length: int) -> np.ndarray:
    """Rows of start, length and period of every run, in any order.

    Windows of 1, 2, 4, ... words are looked up one after the other. In a
    run whose period is at most one window long and over half of it, a window
    comes again after exactly one period, and nowhere before. So each
    unbroken stretch of windows with the same distance to their next copy is
    a run at its full length, and no other lag needs a look.
    """
    found = [np.zeros((0, 3), np.int64)]
    n = len(at)
    _, name = np.unique(segment * (words.max(initial=0) + 1) + words[at], return_inverse=True)
    width, longest = 1, np.bincount(segment).max(initial=0)
    while n and width // 2 < longest // min_repeats:
        live = np.flatnonzero(name >= 0)
        order = live[np.argsort(name[live], kind="stable")]
        again = name[order[1:]] == name[order[:-1]]
        lag = np.zeros(n, np.int64)
        lag[order[:-1][again]] = np.diff(order)[again]
        fits = np.flatnonzero((lag > width // 2) & (lag <= width))
        if len(fits):
            first = np.flatnonzero((np.diff(fits, prepend=-2) != 1) | (np.diff(lag[fits], prepend=-1) != 0))
            start, period = fits[first], lag[fits[first]]
            length = np.diff(first, append=len(fits)) - 1 + width + period
            long = length >= np.maximum(min_length, min_repeats * period)
            found.append(np.stack([at[start[long]], length[long], period[long]], axis=1))
        # Only windows that have a copy can be part of a longer period's run.
        copied = lag > 0
        copied[order[1:][again]] = True
        pair = np.flatnonzero(copied[: max(n - width, 0)])
        pair = pair[copied[pair + width] & (segment[pair + width] == segment[pair])]
        if not len(pair):
            break
        _, ids = np.unique(name[pair] * (name.max() + 1) + name[pair + width], return_inverse=True)
        name = np.full(n, -1)
        name[pair] = ids
        width *= 2
    return np.concatenate(found)


def collapse(texts: pa.Array, min_repeats: int, min_length: int) -> pa.StructArray:
    """Runs of each text, and its words without the repeats."""
    pieces = pc.ascii_split_whitespace(texts)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())])
    words = pieces.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    bounds = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])[ends]
    words = words.filter(full)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    runs = scan_lags(codes, *surviving_words(codes, text, min_repeats, min_length), min_repeats, min_length)
    start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    steps = np.zeros(len(codes) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    kept = np.cumsum(steps[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[bounds]
    left = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept)))
    owner = text[start]
    columns = [start - bounds[owner], length, period]
    each = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
    per_text = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(per_text, each), pc.binary_join(left, " ")], ["runs", "text"])


def collapse_runs(text: Column, min_repeats: int = 4, min_length: int = 6) -> Column:
    """Column of ``struct<runs, text>``: periodic runs of words, and the text with each run cut to its first period.

    Words are separated by ASCII white space and numbered from 0. A run is a
    stretch that its smallest ``period`` fits at least ``min_repeats`` times,
    has at least ``min_length`` words and can't be extended. ``runs`` lists
    start, length and period by start, then period. In ``text`` the kept words
    are joined by one space. Null, empty and blank texts have no runs and
    become the empty text. Texts of any length are read whole.
    """

    @F.arrow_udf(f"struct<runs:{RUNS},text:string>")
    def find(texts: pa.Array) -> pa.Array:
        parts = [collapse(pa.array(part, pa.string()), min_repeats, min_length) for part in slices(texts.to_pylist())]
        return pa.concat_arrays(parts) if parts else collapse(pa.array([], pa.string()), min_repeats, min_length)

    return find(text)
