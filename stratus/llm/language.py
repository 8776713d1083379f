"""Language identification that labels spans, so mixed-language texts are seen as such.

Each word's script narrows the languages it can belong to; character n-grams
score it under those; and a Viterbi pass over the words, which charges for
each switch, labels the spans. A document's language is the one that most of
its letters are labelled with.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.words import WordCache

WORD = re.compile(r"[^\W\d_]+")
#: First code point of blocks of letters, and the script each belongs to.
SCRIPTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0900: "indic", 0x0E00: "thai", 0x0E80: "lao", 0x0F00: "tibetan", 0x1000: "burmese",
    0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic", 0x1780: "khmer", 0x1E00: "latin",
    0x1F00: "greek", 0x2C00: "other", 0x3040: "kana", 0x3100: "other", 0x3400: "han", 0xA000: "other",
    0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "latin", 0xFB50: "arabic", 0xFE00: "other",
}
_STARTS, _NAMES = list(SCRIPTS), list(SCRIPTS.values())


def script(word: str) -> str:
    return _NAMES[bisect(_STARTS, ord(word[0])) - 1]


def has_letter(word: str) -> bool:
    """False for fractions, Roman numerals and other numbers that count as word characters."""
    return word.isalpha() or any(map(str.isalpha, word))


def grams(word: str) -> list[str]:
    """Pairs and triples of characters, word ends included."""
    w = f" {word} "
    return [w[k : k + 2] for k in range(len(w) - 1)] + [w[k : k + 3] for k in range(len(w) - 2)]


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels that maximise the sum of ``scores`` (words x labels) less ``penalty`` per switch."""
    totals = scores.sum(0)
    best = int(totals.argmax())
    if len(totals) == 1:
        return np.zeros(len(scores), int)
    # No span can leave the overall best label with gain if even the best rival of each word
    # never makes up for the switches it would take: one at either end, two inside.
    gain = np.cumsum(np.delete(scores, best, 1).max(1) - scores[:, best])
    low = np.minimum.accumulate(np.append(0.0, gain))[:-1]
    if gain.max() <= penalty and gain[-1] - low[-1] <= penalty and (gain - low).max() <= 2 * penalty:
        return np.full(len(scores), best)
    labels = range(scores.shape[1])
    value, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(value)
        source, switched = value.index(top), top - penalty
        back.append([k if value[k] >= switched else source for k in labels])
        value = [max(value[k], switched) + row[k] for k in labels]
    path = [value.index(max(value))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


@dataclass
class LanguageModel:
    """Log-probabilities of character n-grams per language, and the languages written in each script."""

    languages: list[str]
    log_probs: dict[str, list[float]]
    unseen: list[float]
    by_script: dict[str, list[int]]
    penalty: float = 12.0
    _cache: WordCache | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_cache": None}

    def word_row(self, word: str) -> bytes:
        """The word's length and its score under each language; those that do not use its script score far less.

        Nothing for a word without letters.
        """
        if not has_letter(word):
            return b""
        # Plain sums: for the few rows of one word they take an eighth of the time that arrays do.
        scores = [sum(column) for column in zip(*[self.log_probs.get(g, self.unseen) for g in grams(word)], strict=True)]
        fits = self.by_script.get(script(word))
        if fits:
            outside = min(scores) - 10 * len(word)
            scores = [s if k in fits else outside for k, s in enumerate(scores)]
        top = max(scores)
        return array("f", [len(word), *(s - top for s in scores)]).tobytes()

    def label(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Label and length of each word."""
        self._cache = self._cache or WordCache(self.word_row)
        rows = np.frombuffer(self._cache.join(WORD.findall(text.lower())), "f4").reshape(-1, len(self.languages) + 1)
        return (viterbi(rows[:, 1:].astype(float), self.penalty) if len(rows) else np.zeros(0, int)), rows[:, 0]

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and its share of the letters; ``und`` and 0 without letters or without a learned language."""
        if not text or not self.languages:
            return "und", 0.0
        labels, sizes = self.label(text)
        if not len(labels):
            return "und", 0.0
        letters = np.bincount(labels, weights=sizes)
        best = int(letters.argmax())
        return self.languages[best], float(letters[best] / letters.sum())

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(language, start, end) of each span, in characters of the lower-cased text."""
        places = [m.span() for m in WORD.finditer(text.lower()) if has_letter(m[0])]
        out: list[tuple[str, int, int]] = []
        for k, (start, end) in zip(self.label(text)[0].tolist(), places, strict=True):
            name = self.languages[k]
            start = out.pop()[1] if out and out[-1][0] == name else start
            out.append((name, start, end))
        return out


def fit_languages(docs: DataFrame, sample: int = 1000, max_grams: int | None = None, groups: int = 50) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang``.

    Counts n-grams in about ``sample`` documents of each language, chosen
    by a hash of ``doc_id`` (the same number from each of ``groups``). Keeps all
    of them, or the ``max_grams`` most frequent of each language.
    Without any labelled text the model knows no language.
    """
    # A language may hold most of the documents, so its share is drawn in several groups.
    by_group = Window.partitionBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(groups))).orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang")
    chosen = known.withColumn("rank", F.row_number().over(by_group)).where(F.col("rank") <= -(-sample // groups))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for word, n in Counter(filter(has_letter, WORD.findall(text.as_py().lower()))).items():
                    found[lang, "\0" + script(word)] += n
                    for g in grams(word):
                        found[lang, g] += n
        langs, keys = zip(*found, strict=True) if found else ((), ())
        yield pa.record_batch([pa.array(langs, pa.string()), pa.array(keys, pa.string()), pa.array(found.values(), pa.int64())], names=["lang", "gram", "n"])

    texts = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = (
        texts.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")  # sample x languages ids at most
        .select("lang", "text")
        .mapInArrow(count, "lang string, gram string, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    if max_grams:
        most = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
        counts = counts.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= max_grams)
    counts = counts.select("lang", "gram", "n").collect()
    languages = sorted({r.lang for r in counts})
    at = {lang: k for k, lang in enumerate(languages)}
    table = {}
    for r in counts:
        table.setdefault(r.gram, np.zeros(len(languages)))[at[r.lang]] += r.n
    scripts = {g[1:]: n for g, n in table.items() if g[0] == "\0"}
    table = {g: n for g, n in table.items() if g[0] != "\0"}
    total = sum(table.values(), np.zeros(len(languages))) + 0.5 * (len(table) + 1)
    letters = sum(scripts.values(), np.zeros(len(languages)))
    return LanguageModel(
        languages,
        {g: np.log((n + 0.5) / total).tolist() for g, n in table.items()},
        np.log(0.5 / total).tolist(),
        {name: np.flatnonzero(n >= 0.001 * letters).tolist() for name, n in scripts.items()},
    )


def identify(text: Column, model: LanguageModel) -> Column:
    """Column of ``struct<language, share>``: the language of each text and its share of the letters."""

    @F.pandas_udf("language string, share double")
    def name(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.identify(t) for t in texts], columns=["language", "share"])

    return name(text)


def language_spans(text: Column, model: LanguageModel) -> Column:
    """Column of ``array<struct<language, start, end>>``; null for null text."""

    @F.pandas_udf("array<struct<language:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        names = ("language", "start", "end")
        return texts.map(lambda t: None if t is None else [dict(zip(names, s, strict=True)) for s in model.spans(t)])

    return spans(text)
