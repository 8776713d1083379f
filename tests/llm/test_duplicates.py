"""Line, exact and near-duplicate removal against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import components, exact_dedup, line_dedup, simhash

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_repeated_lines_stay_in_the_first_document_only(spark, texts, sf001, nothing):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(texts.select(F.col("doc_id") - 100, "text"))
    rows = docs.collect()
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[key(line)].add(doc_id)
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(key(x)) < 10 or doc_id == min(holders[key(x)])]
        expected.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = [tuple(r) for r in line_dedup.dedup_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[3] for r in got) > 0
    assert line_dedup.dedup_lines(nothing).count() == 0
    kept = line_dedup.dedup_lines(texts, max_documents=99)
    assert kept.agg(F.sum("n_dropped")).first()[0] == 0 and kept.select("row.h").distinct().count() == texts.count()


@pytest.mark.parametrize("at_hand", [0, 4_000_000])
def test_equal_texts_keep_the_largest_id(spark, texts, sf001, nothing, at_hand):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(texts.where("doc_id is not null").select(F.col("doc_id") - 100, "text"))
    groups = defaultdict(list)
    for doc_id, text in docs.collect():
        groups[(text or "").translate(LOWER)].append(doc_id)
    expected = {}
    for text, ids in groups.items():
        for doc_id in ids:
            expected[doc_id, hashlib.sha256(text.encode()).hexdigest()] = (max(ids), len(ids))
    got = exact_dedup.dedup_texts(docs, 6, at_hand).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size) for r in got} == expected
    assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.dedup_texts(nothing).count() == 0


def test_filters_merge_without_loss(spark):
    values = spark.range(3000).select(F.xxhash64(F.col("id") % 1000).alias("f")).where("f % 3 != 0 or f % 2 = 0")
    found = exact_dedup.repeated_fingerprints(exact_dedup.build_filters(values.repartition(7), 5), 5)
    expected = values.groupBy("f").count().where("count > 1")
    assert {r[0] for r in found.collect()} == {r.f for r in expected.collect()}


def test_codewords_meet_for_words_one_bit_apart():
    random = np.random.default_rng(1)
    words = random.integers(0, 1 << 23, 5000)
    near = words ^ (1 << random.integers(0, 23, 5000))
    first, every = simhash.codewords(words)[:, 0], simhash.codewords(near)
    assert (first >= 0).all() and (every == first[:, None]).any(axis=1).all()


def test_near_pairs_equal_brute_force(spark):
    random = np.random.default_rng(2)
    seeds = random.integers(0, 2**63, 60, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, (60, 20, 3)).astype(np.uint64), axis=2)
    values = np.unique(np.concatenate([(seeds[:, None] ^ flips).ravel(), seeds, np.array([0, 1, 2**64 - 1], np.uint64)]))
    signed = np.sort(values.view(np.int64))
    frame = spark.createDataFrame([(int(v),) for v in signed], "fingerprint long")
    close = np.bitwise_count(signed.view(np.uint64)[:, None] ^ signed.view(np.uint64)[None]) <= 3
    expected = {(int(signed[a]), int(signed[b])) for a, b in zip(*np.nonzero(np.triu(close, 1)), strict=True)}
    assert {tuple(r) for r in simhash.near_pairs(frame).collect()} == expected


def test_near_pairs_broadcast_no_keys(spark):
    frame = spark.range(2000).select(F.xxhash64("id").alias("fingerprint"))
    found = simhash.near_pairs(frame)
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_components_reach_over_long_chains(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(7, 3), (3, 9), (9, 7), (5, 5), (200, 150)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert found == {k: 100 for k in [*range(100, 161), 200]} | {3: 3, 7: 3, 9: 3}


def test_near_copies_share_a_component(spark, texts, nothing):
    from xxhash import xxh64_intdigest

    def fingerprint(text):
        words = text.translate(LOWER).encode().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.near_duplicates(texts).collect()
    assert sorted((str(r.doc_id), r.fingerprint) for r in got) == sorted((str(r.doc_id), f"{fingerprint(r.text or ''):016x}") for r in texts.collect())
    assert {r.component_id for r in got if r.doc_id in (4, 5, 6)} == {4}
    assert simhash.near_duplicates(nothing).count() == 0
