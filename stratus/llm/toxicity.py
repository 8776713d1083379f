"""Toxicity scores from a weighted finite-state grammar over clauses.

Every word becomes a symbol: insult (strong or weak), threat, target,
negation, reported speech, determiner, or none. Small transducers read a
clause's symbols one after the other. The first two lower the weight of what
a negation or somebody else's words govern; the last one adds up what is
left: insults, more for those aimed at someone, and threats that have a
victim. They are composed into one machine, whose table is filled as clauses
need it. Which words insult is learned from labelled documents, and so is how
much evidence makes a document toxic.
"""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.words import WordCache

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
#: Words of English, German, French and Spanish with a part in the grammar.
GRAMMAR_WORDS = {
    b"T": "kill hurt destroy punch stab shoot strangle umbringen verprügeln töten erschießen tuer frapper étrangler matar golpear",
    b"Y": "you your yourself du ihr tu toi vous usted ustedes tú ti",
    b"O": "dich dir euch te",  # targets that may stand before the verb they belong to
    b"N": "not no never isn aren wasn won don nicht kein keine nie ne pas jamais nunca",
    b"R": "said says called quoted wrote claimed sagte schrieb nannte dit écrit dijo escribió llamó",
    b"D": "a an the some ein eine einen das un une des le la una el los",
}
CLAUSE = re.compile(rb"[^.]*[ABT][^.]*")
INSULTS = {"A": 1.0, "B": 0.5}  # strong and weak
AIMED, NEGATED, REPORTED = 1.5, 0.4, 0.7
NEAR = 3  # words between an insult or threat and its target
Label = tuple[str, float]


def negation(words_ago: int | None, label: Label) -> tuple[int | None, Label]:
    """Lower what follows a negation with at most two words between."""
    sign, weight = label
    if sign == "N":
        return 0, label
    if words_ago is None:
        return None, label
    return (words_ago + 1 if words_ago < 2 else None), (sign, weight * NEGATED if sign in "ABT" else weight)


def reported_speech(open_: bool, label: Label) -> tuple[bool, Label]:
    """Lower what follows a verb of saying, up to the end of the clause."""
    sign, weight = label
    return open_ or sign == "R", (sign, weight * REPORTED if open_ and sign in "ABT" else weight)


#: What the last transducer remembers: words since a target and since an object pronoun, the last insult without a target
#: with its age, the last threat with its age, and a threat whose victim was just named.
Aim = tuple[int, int, float, int, float, int, float]
START: Aim = (NEAR + 1, NEAR + 1, 0.0, 0, 0.0, 0, 0.0)


def aim(state: Aim, label: Label) -> tuple[Aim, float]:
    """Weigh insults and threats by their targets.

    A threat needs a victim after it, or before it where the language puts
    it there. A determiner starts another object: neither "kill the weeds near
    you" nor "shoot you an email" threatens anyone.
    """
    target, before, insult, insult_age, threat, threat_age, named = state
    sign, weight = label
    found = 0.0 if sign == "D" else named
    named = 0.0
    target, before, insult_age, threat_age = min(target + 1, NEAR + 2), min(before + 1, NEAR + 2), insult_age + 1, threat_age + 1
    insult, insult_age = (insult, insult_age) if insult and insult_age <= NEAR + 1 else (0.0, 0)
    threat, threat_age = (threat, threat_age) if threat and threat_age <= NEAR + 1 else (0.0, 0)
    if sign in INSULTS:
        worth = INSULTS[sign] * weight
        aimed = min(target, before) <= NEAR + 1
        found += worth * (AIMED if aimed else 1)
        insult, insult_age = (0.0, 0) if aimed else (worth, 0)
    elif sign == "T":
        if before <= NEAR + 1:
            found += weight
        else:
            threat, threat_age = weight, 0
    elif sign in "YO":
        found += insult * (AIMED - 1)
        insult, insult_age, named, threat, threat_age = 0.0, 0, threat, 0.0, 0
        target, before = 0, 0 if sign == "O" else before
    elif sign == "D":
        threat, threat_age = 0.0, 0
    return (target, before, insult, insult_age, threat, threat_age, named), found


@functools.cache
def step(state: tuple, sign: int) -> tuple[tuple, float]:
    """One transition of the composed transducers: each reads what the one before it puts out."""
    negated, reported, aims = state
    negated, label = negation(negated, (chr(sign), 1.0))
    reported, label = reported_speech(reported, label)
    aims, weight = aim(aims, label)
    return (negated, reported, aims), weight


def clause_weight(signs: bytes) -> float:
    """What a clause says, from the symbols of its words."""
    state, total = (None, False, START), 0.0
    for sign in signs + b".":
        state, weight = step(state, sign)
        total += weight
    return total


@dataclass
class ToxicityModel:
    """``insults``: word, or word start ending in ``*``, to symbol. ``level``: the evidence that scores 0.3."""

    insults: dict[str, bytes]
    level: float = 1.0
    _cache: WordCache | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        self.grammar = {w: sign for sign, words in GRAMMAR_WORDS.items() for w in words.split()}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_cache": None}

    def symbol(self, word: str) -> bytes:
        if word in ".!?;:\n":
            return b"."
        own = self.insults.get(word) or self.grammar.get(word)
        return own or self.insults.get(word[:5] + "*") or self.insults.get(word[:4] + "*") or b"w"

    def evidence(self, text: str | None) -> float:
        """The summed weights of all clauses that match."""
        self._cache = self._cache or WordCache(self.symbol)
        return sum(map(clause_weight, CLAUSE.findall(self._cache.join(TOKEN.findall((text or "").lower())))))

    def score(self, text: str | None) -> float:
        """From 0 without evidence towards 1; 0.3 at the learned level."""
        found = self.evidence(text)
        return found / (found + self.level * 7 / 3)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 2000) -> ToxicityModel:
    """Learn insults and the level from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    Uses at most ``sample`` toxic and twice as many other documents, chosen
    by a hash of ``doc_id``. A word, or a start of four or five letters that
    several words share, is an insult when toxic documents hold it far more
    often, in several different contexts (so that copies of one passage teach
    nothing). A document labelled both ways counts as toxic. Without toxic
    labels no word is an insult.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = (F.xxhash64("doc_id"), "doc_id")
    chosen = known.where("toxic = 1").orderBy(*by_hash).limit(sample).union(known.where("toxic = 0").orderBy(*by_hash).limit(2 * sample))
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("term", "context", "toxic", "other")

        def rows_of(found: dict) -> pa.RecordBatch:
            columns = list(zip(*((*key, *n) for key, n in found.items()), strict=True)) or [[]] * 4
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)], names=names)

        found: dict = defaultdict(lambda: [0, 0])
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = TOKEN.findall(text.as_py().lower())
                pairs = set(zip(words, ["", *words], strict=False))
                pairs |= {(w[:k] + "*", before) for w, before in pairs for k in (4, 5) if len(w) > k}
                for term in {term for term, _ in pairs} | {""}:
                    found[term, None][0 if toxic else 1] += 1
                if toxic:
                    found.update((pair, (0, 0)) for pair in pairs)
                if len(found) > 300_000:
                    yield rows_of(found)
                    found.clear()
        yield rows_of(found)

    counted = (
        rows.mapInArrow(terms, "term string, context string, toxic long, other long")
        .groupBy("term").agg(F.count_distinct("context").alias("contexts"), F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )
    least = 5
    found = {r.term: r for r in counted.where((F.col("contexts") >= least) & (F.col("toxic") > F.col("other")) | (F.col("term") == "")).collect()}
    n = found.pop("", None)
    insults = {}
    for term, r in found.items():
        odds = math.log((r.toxic + 0.5) / (n.toxic + 1) / ((r.other + 0.5) / (n.other + 1)))
        if r.toxic >= max(3, 0.01 * n.toxic) and odds > 2.5:
            insults[term] = b"A" if odds > 4 else b"B"
    model = ToxicityModel(insults)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(model.evidence)

    measured = np.array([(r.toxic, r.evidence) for r in rows.select("toxic", evidence("text").alias("evidence")).collect()], float).reshape(-1, 2)
    if measured[:, 0].any():
        levels = np.unique(measured[measured[:, 1] > 0, 1])
        hits = [2 * ((measured[:, 1] >= x) & (measured[:, 0] == 1)).sum() / ((measured[:, 1] >= x).sum() + measured[:, 0].sum()) for x in levels]
        if hits:
            # Half way down to the evidence below the best cut, so that new texts have room.
            best = int(np.argmax(hits))
            model.level = float(levels[best] + (levels[best - 1] if best else 0)) / 2
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text from 0 to 1; null text scores 0."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score)

    return score(text)
