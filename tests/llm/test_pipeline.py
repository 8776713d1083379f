"""Every stage of the corpus pipeline on rows with nulls, empty texts, repeats and clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

NAMES = ["text", "doc_id", "row", "h", "label", "key", "copy", "kept", "score", "lang", "n_chars"]


@pytest.fixture(scope="module")
def docs(spark, texts, sf001):
    """Documents of a data folder with the odd ones, all with columns named like those the stages work with."""
    stored = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", "n_chars")
    odd = texts.select(F.col("doc_id") + 1_000_000, "text", F.lit(None).cast("string"), F.lit(None).cast("long"))
    rows = stored.union(odd)
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(c).alias(c) for c in NAMES]).persist()


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_and_take_empty_tables(spark, docs, sf001, stage):
    got = stage(spark, docs, sf001)
    assert got.columns == NAMES and 0 < got.count() <= docs.count()
    assert got.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
    assert got.where("row <> 'row' or h <> 'h' or label <> 'label' or key <> 'key' or score <> 'score'").isEmpty()
    assert stage(spark, docs.where("false"), sf001).count() == 0


def test_toxic_documents_go_and_others_stay(spark, docs, sf001):
    kept = {r.doc_id for r in pipeline.drop_toxic(spark, docs, sf001).select("doc_id").collect()}
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert {i for i, toxic in labels.items() if not toxic} <= kept
    # A third of the documents labelled toxic hold no insult at all; those that do go.
    insults = docs.where(r"lower(text) rlike '\\b(worthless|clown|scum|moron|loser|idiot|pathetic)\\b'")
    insulting = {r.doc_id for r in insults.select("doc_id").collect()} & {i for i, toxic in labels.items() if toxic}
    assert len(insulting) > 20 and not insulting & kept


def test_only_wanted_languages_stay(spark, docs, sf001):
    kept = pipeline.keep_wanted_languages(spark, docs, sf001)
    clean = docs.where("lang is not null and text is not null and text rlike '[a-zA-Z]'")
    assert clean.select("doc_id").exceptAll(kept.select("doc_id")).isEmpty()
    assert kept.where("text is null or text = ''").isEmpty()
    german = pipeline.keep_wanted_languages(spark, docs, sf001, wanted=["de"]).where("lang is not null")
    found = {r.lang: r["count"] for r in german.groupBy("lang").count().collect()}
    assert found["de"] > 0.97 * sum(found.values()) and found["de"] > 0.95 * docs.where("lang = 'de'").count()


def test_lines_and_copies(spark, docs, texts, sf001):
    odd = docs.where("doc_id >= 1000000 or doc_id is null")
    lines = {(r.doc_id, r.text) for r in pipeline.drop_repeated_lines(spark, odd, sf001).collect()}
    assert (1_000_003, "") not in lines and (1_000_003, "end") in lines and (1_000_002, "something else entirely, here\nshort") in lines
    alone = pipeline.keep_one_of_near_copies(spark, odd, sf001).where("doc_id is not null").collect()
    ids = [r.doc_id for r in alone]
    assert ids.count(1_000_007) == 1 and sum(i in ids for i in (1_000_004, 1_000_005, 1_000_006)) == 1


def test_the_whole_pipeline_packs_what_is_left(spark, sf001):
    packed = pipeline.run(spark, sf001)
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * 1000 < kept < 1000
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 4096
