"""Learned operators on held-out rows, and nearest neighbours against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import language, neighbours, ppm, queries, toxicity
from stratus.llm.words import fold


def test_languages_of_held_out_documents(spark, sf001, texts, nothing):
    found = queries.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    model = language.fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert model.identify(None) == model.identify(" 12 \n") == model.identify("½ ² ① Ⅷ") == ("und", 0.0)
    assert model.spans("½ the Ⅷ") == [("en", 2, 5)]
    assert language.fit_languages(nothing.withColumn("lang", F.lit("en"))).identify("word") == ("und", 0.0)


def test_spans_of_mixed_text_and_scripts(spark):
    # Sentences made up for this test.
    rows = [(1, "en", "the house of the king was with the people and that is what they say"),
            (2, "de", "das haus und die straße ist nicht auf dem berg und der hund schläft"),
            (3, "ru", "дом стоит на горе и собака спит у двери")]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    model.penalty = 3.0
    text = "that is the house of the people und der hund ist nicht auf dem berg собака спит"
    assert [s[0] for s in model.spans(text)] == ["en", "de", "ru"]
    spans = spark.createDataFrame([(text,), (None,)], "text string").select(language.language_spans(F.col("text"), model).alias("s")).collect()
    assert [x.language for x in spans[0].s] == ["en", "de", "ru"] and spans[1].s is None


def test_languages_with_few_documents_stay_in_the_model(spark):
    # Sentences made up for this test.
    rows = [(k, "en", "the house of the king was with the people and that is what they say") for k in range(40)] + [(40, "ru", "дом стоит на горе")]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"), max_grams=30)
    assert model.identify("дом на горе")[0] == "ru" and model.identify("the people")[0] == "en"


def test_viterbi_equals_all_paths():
    from itertools import product

    random = np.random.default_rng(5)
    for _ in range(40):
        scores = random.normal(size=(6, 3)) * 3
        worth = lambda path: sum(scores[k, x] for k, x in enumerate(path)) - 2 * sum(a != b for a, b in zip(path, path[1:], strict=False))
        assert worth(language.viterbi(scores, 2).tolist()) == pytest.approx(max(map(worth, product(range(3), repeat=6))))


def test_toxicity_of_held_out_documents(spark, sf001, nothing):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.toxic_documents(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert all(r.predicted == 0 for r in rows if r.toxic == 0)
    assert sum(r.predicted for r in rows) >= 0.6 * sum(r.toxic for r in rows)
    assert toxicity.fit_toxicity(nothing, labels).score("anything") == 0


def test_clauses_weigh_targets_negations_and_quotes():
    # Insults made up for this test.
    model = toxicity.ToxicityModel({"zorp": b"A", "blem*": b"B"})
    plain = model.evidence("what a zorp")
    assert model.evidence("you are a zorp") > plain > model.evidence("he is not zorp")
    assert plain > model.evidence("somebody said the word zorp") > model.evidence("nothing here. at all") == 0
    assert model.evidence("a zorp. a zorp") == 2 * plain > model.evidence("a blemish") > 0
    assert model.evidence("i will kill you") > 0 == model.evidence("how to kill weeds")
    assert model.score(None) == model.score("") == 0 and model.score("zorp zorp") < 1


def test_negation_and_reported_speech_govern_only_their_part():
    # Insults and threats made up for this test.
    model = toxicity.ToxicityModel({"zorp": b"A"})
    threat = model.evidence("i will kill you")
    assert threat > model.evidence("he said i will kill you") > model.evidence("i will not kill you") > 0
    assert model.evidence("ich werde dich umbringen") == model.evidence("je vais te tuer") == threat
    assert model.evidence("shoot you an email") == model.evidence("how do you kill weeds") == model.evidence("kill the weeds near you") == 0
    one, other = model.evidence("a zorp"), model.evidence("not a zorp")
    assert model.evidence("this one is not a zorp but that one surely is a zorp") == one + other and other < one
    assert model.evidence("what a zorp you are") == model.evidence("you are a zorp") > one
    assert model.evidence("a zorp was here, he said") == one > model.evidence("he said a zorp was here")


def test_base_scores_and_counts_equal_a_count_by_hand(spark, texts, nothing):
    training = fold(F.col("doc_id"), 7) != 2
    rows = texts.where("doc_id is not null").select("doc_id", "text", training.alias("t")).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), b"\n"]
    counts = Counter(w for r in rows if r.t for w in tokens(r.text))
    size = counts.total() + len(counts) + 1
    expected = sorted((r.doc_id, len(tokens(r.text)), sum(w in counts for w in tokens(r.text)), sum(math.log10((counts[w] + 1) / size) for w in tokens(r.text))) for r in rows)
    for frequent in (0.2, 0.0):  # with most words joined, and with all at hand
        got = sorted(ppm.score_texts(texts.where("doc_id is not null"), training, frequent=frequent).collect())
        assert [(r.doc_id, r.n_tokens, r.n_known) for r in got] == [x[:3] for x in expected]
        assert [r.base_score for r in got] == pytest.approx([x[3] for x in expected])
        assert all(r.score < 0 and r.train_tokens == counts.total() for r in got)
    assert ppm.score_texts(nothing, training).count() == 0


def test_every_context_gives_every_byte_a_share():
    texts = [b"abracadabra", b"abrakadabra abra", b""]
    (run, starts), = ppm.padded_runs(texts, 3)
    paths, inside = ppm.paths_of(run, starts, 3)
    model = ppm.ByteModel(3).learn(*np.unique(paths[inside], return_counts=True), 3)
    contexts = np.append(np.unique(paths & np.uint64(0xFFFFFF)), np.frombuffer(b"xyz\0\0\0\0\0zab\0\0\0\0\0", "<u8"))
    every = contexts[:, None] | np.arange(256, dtype=np.uint64) << np.uint64(24)
    chance = model.chance(every.ravel()).reshape(-1, 256)
    assert (chance > 0).all() and chance.sum(1) == pytest.approx(np.ones(len(contexts)))


def code_length(text: bytes, training: list[bytes], order: int) -> float:
    """log10 probability of a text and its end, straight from the definition."""
    follows = defaultdict(Counter)
    padded = [b"\n" * order + t + b"\n" for t in training]
    for t in padded:
        for at in range(order, len(t)):
            for k in range(order + 1):
                follows[t[at - k : at]][t[at]] += 1

    def chance(context: bytes, byte: int) -> float:
        seen = follows.get(context)
        shorter = (lambda b: chance(context[1:], b)) if context else (lambda b: 1 / 256)
        if not seen:
            return shorter(byte)
        if byte in seen:
            return seen[byte] / (seen.total() + len(seen))
        return len(seen) / (seen.total() + len(seen)) * shorter(byte) / (1 - sum(map(shorter, seen)))

    whole = b"\n" * order + text + b"\n"
    return sum(math.log10(chance(whole[at - order : at], whole[at])) for at in range(order, len(whole)))


@pytest.mark.parametrize("order", [3, 5])
def test_scores_follow_the_definition(spark, texts, order):
    docs = texts.where("doc_id <> 8")
    training = F.col("doc_id") % 3 != 0
    rows = [(r.doc_id, b" ".join((r.text or "").encode().lower().split())) for r in docs.collect()]
    known = [t for k, t in rows if k % 3]
    expected = sorted((k, code_length(t, known, order)) for k, t in rows)
    for share in (0.0, 0.01, 1.0):  # with all paths at hand, with some, and with all looked up
        got = sorted((r.doc_id, r.score) for r in ppm.score_texts(docs, training, order, frequent_paths=share).collect())
        assert [r[0] for r in got] == [r[0] for r in expected]
        assert [r[1] for r in got] == pytest.approx([r[1] for r in expected], rel=1e-5)


def test_rare_passages_are_learned_in_a_large_corpus(spark, nothing):
    # Texts made up for this test: a passage that makes up a millionth of the training text.
    passage = "quick foxes jump"
    rows = [(k, "0123456789 " * 50_000) for k in range(20)] + [(k, passage) for k in range(20, 30)] + [(30, passage)]
    scored = ppm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 30)
    assert scored.where("doc_id = 30").first().score > -0.1 * len(passage) - 7


def test_neighbours_equal_brute_force(spark, sf001, nothing):
    random = np.random.default_rng(4)
    rows = [(k, random.normal(size=8).tolist()) for k in range(600)]
    rows += [(k, rows[3][1]) for k in range(600, 660)] + [(700, None), (701, [0.0] * 8), (702, [float("nan")] * 8), (703, [1.0]), (704, [None] * 8), (5, rows[5][1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    sound = dict(r for r in frame.collect() if r[0] < 700)
    ids = np.array(sorted(sound))
    matrix = np.array([sound[k] for k in ids], float)
    expected = []
    for q in ids[ids % 20 == 0]:
        score = sum(matrix[:, d] * matrix[ids == q][0, d] for d in range(8))
        order = [k for k in np.lexsort([ids, -score]) if ids[k] != q][:20]
        expected += [(q, n + 1, ids[k], score[k]) for n, k in enumerate(order)]
    got = sorted(tuple(r) for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, block=10).collect())
    assert [r[:3] for r in got] == [tuple(x[:3]) for x in expected]
    assert [r[3] for r in got] == pytest.approx([x[3] for x in expected], abs=1e-12)
    few = neighbours.nearest(frame.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in sorted(few, key=lambda r: r["rank"])] == [1, 2, 3, 4]
    assert neighbours.nearest(frame.where("false"), F.col("vec_id") == 0).count() == 0


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
