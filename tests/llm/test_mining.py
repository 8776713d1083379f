"""Hard negatives, shards and periodic runs on small rows, odd ones included."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratus.llm import negatives, periodic, sharding
from stratus.session import new_run_folder
from stratus.sources.sinks import Warehouse

NAN = float("nan")


@pytest.fixture(scope="module")
def vectors(spark, texts):
    draw = random.Random(4)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(4)], i % 3) for i in range(300)]
    rows += [(i + 300, v, (k + 1) % 3) for i, v, k in rows[:40]]  # equal vectors under other labels
    rows += [(900, None, 1), (901, [1.0, None, 0.0, 0.0], 1), (902, [NAN, 0.0, 0.0, 0.0], 1), (903, [1.0], 1), (None, rows[0][1], 1),
             (904, rows[0][1], None), rows[5], (905, [0.0] * 4, 0), (906, [], 0)]
    return spark.createDataFrame([(*r, "x", -1) for r in rows], "vec_id long, embedding array<double>, label int, block string, anchor int")


def plain_negatives(rows, anchors, positives, wanted):
    used = {r.vec_id: (r.label, [int(256 * x // 1) for x in r.embedding]) for r in rows
            if None not in (r.vec_id, r.label, r.embedding) and len(r.embedding) == 4 and all(x is not None and x == x for x in r.embedding)}
    found = []
    for a in filter(anchors, used):
        order = sorted((-sum(x * y for x, y in zip(used[a][1], v)), i) for i, (_, v) in used.items() if i != a)
        for top, p in [x for x in order if used[x[1]][0] == used[a][0]][:positives]:
            fits = [(s, i) for s, i in order if used[i][0] != used[a][0] and 30 * -top <= 100 * -s <= 90 * -top]
            found += [(a, p, k, i, -top, -s) for k, (s, i) in enumerate(fits[:wanted], 1)]
    return sorted(found)


@pytest.mark.parametrize(("block", "positives", "wanted"), [(7, 5, 10), (4096, 2, 3), (50, 400, 400)])
def test_negatives_are_those_of_a_full_comparison(vectors, block, positives, wanted):
    got = negatives.mine_negatives(vectors, F.col("vec_id") % 5 == 0, positives, wanted, block=block).collect()
    expected = plain_negatives(vectors.collect(), lambda i: i % 5 == 0, positives, wanted)
    assert sorted(tuple(r) for r in got) == expected and expected
    assert negatives.mine_negatives(vectors.where("false"), F.col("vec_id") % 5 == 0).count() == 0


def test_shards_are_even_and_gapless(spark, texts, nothing):
    maps = Warehouse(spark, new_run_folder(spark, "test-shards"))
    made_up = spark.range(20_000).select("id", F.repeat(F.lit("é"), (F.col("id") * 7919 % 400).cast("int")).alias("text"))
    docs = made_up.select(F.col("id").alias("doc_id"), "text", F.lit(1).alias("shard"), F.lit(2).alias("slot")).unionByName(
        texts.select("doc_id", "text", F.lit(1).alias("shard"), F.lit(2).alias("slot")))
    rows = sharding.shard_documents(docs, maps, shards=8, slots=1000).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    load = Counter()
    for r in rows:
        load[r.shard] += r.size
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values()) / 8
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    empty = Warehouse(spark, new_run_folder(spark, "test-shards"))
    assert sharding.shard_documents(nothing, empty).count() == 0


def test_rebalancing_edits_the_map_and_keeps_its_versions(spark):
    maps = Warehouse(spark, new_run_folder(spark, "test-shards"))
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    measured = sharding.measure(docs, 500)
    place = lambda table: {r.virtual_slot: r.shard for r in table.collect()}
    first = place(sharding.rebalance(measured, maps, 9))
    assert place(sharding.rebalance(measured, maps, 9)).keys() == first.keys()
    grown = place(sharding.rebalance(measured, maps, 10))
    moved = [s for s in first if grown[s] != first[s]]
    assert set(grown.values()) == set(range(10)) and len(moved) < 0.25 * len(first)
    shrunk = place(sharding.rebalance(measured, maps, 4))
    assert set(shrunk.values()) == set(range(4))
    assert [v.number for v in maps.versions(sharding.MAP_TABLE)] == [1, 2, 3, 4]
    assert place(maps.read(sharding.MAP_TABLE, maps.versions(sharding.MAP_TABLE)[0])) == first


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[i : end + q]
            if end > i and len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((i, len(run), q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_are_those_of_a_full_scan(spark, texts, nothing):
    draw, made_up = random.Random(5), []
    for _ in range(1500):
        words = [draw.choice("abcde"[: draw.choice([1, 2, 3, 5])]) for _ in range(draw.randrange(40))]
        for _ in range(draw.randrange(3)):
            words += words[-draw.randint(1, 7) :] * draw.randint(2, 6) + [draw.choice("abcde")]
        made_up.append(words)
    docs = spark.createDataFrame([(k, draw.choice([" ", "\n\t", "\x0b "]).join(w), 0) for k, w in enumerate(made_up)], "doc_id int, text string, runs int")
    got = docs.select("doc_id", periodic.collapse_runs(F.col("text")).alias("found")).collect()
    total = 0
    for r in got:
        words, runs = made_up[r.doc_id], [tuple(x) for x in r.found.runs]
        assert runs == plain_runs(words)
        repeats = {i for a, length, q in runs for i in range(a + q, a + length)}
        assert r.found.text == " ".join(w for i, w in enumerate(words) if i not in repeats)
        total += len(runs)
    assert total > 1000
    odd = {r.doc_id: r.found for r in texts.select("doc_id", periodic.collapse_runs(F.col("text")).alias("found")).collect()}
    assert odd[4] == odd[5] == odd[6] == ([], "") and odd[8] == ([(0, 30_000, 1)], "word")
    assert nothing.select(periodic.collapse_runs(F.col("text"))).count() == 0
